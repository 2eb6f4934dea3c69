"""Streaming state that never expires, persisted in a table instead of Spark's state store.

Rows are keyed by an offset or time bucket (``stretch``) that any later matching row also has.
A batch mostly touches recent buckets, so the files and row groups of other buckets are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerfline.sinks.folder_table import Combine, FolderTable, MergeTable

# Fall back to a full scan of the state table when a batch has more buckets than this.
_BUCKET_COUNT_THRESHOLD = 10_000


class StateStore:
    """State bucketed by a bigint ``stretch`` column and reduced by ``combine`` on merge."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        combine: Combine = lambda df: df,
    ) -> None:
        self._table = MergeTable(
            FolderTable(spark, folder, schema),
            lambda df: combine(df).sortWithinPartitions("stretch"),
        )

    def has(self, label: str) -> bool:
        """Return whether the batch with this ``label`` has been added."""
        return self._table.files.has(label)

    def is_blank(self) -> bool:
        """Return True if no batch has been added yet."""
        return self._table.files.version() == 0

    def add(self, df: DataFrame, label: str) -> None:
        """Merge a batch into the state. Idempotent for a given ``label``."""
        self._table.merge(df, label)

    def recall(self, df: DataFrame) -> DataFrame:
        """Return the stored rows for the buckets in ``df``; other buckets may be included too."""
        if self.is_blank():
            return self._table.read().limit(0)
        buckets = df.select("stretch").distinct().take(_BUCKET_COUNT_THRESHOLD + 1)
        if len(buckets) > _BUCKET_COUNT_THRESHOLD:
            return self._table.read()
        buckets_sql = ", ".join(f"{bucket}L" for (bucket,) in buckets)
        return self._table.read().filter(
            f"stretch IN ({buckets_sql})" if buckets_sql else "false"
        )
