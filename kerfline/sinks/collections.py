"""Document collections: rows of ``doc_id``, ``doc_text`` (JSON) and ``log_time``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.sinks import database_rows
from kerfline.sinks.folder_table import FolderTable
from kerfline.sources.tables import DOCUMENT_SCHEMA
from kerfline.workspace import cached, session_setting, stage

COLUMNS = ["doc_id", "doc_text", "log_time"]

_MONGODB_SCHEMES = ("mongodb://", "mongodb+srv://")
_UPSERT = "upsert"


class Collection(Protocol):
    """Interface for a document store. Every write is a bulk write from the executors."""

    def insert(self, documents: DataFrame, label: str) -> None:
        """Insert documents with new ids. Idempotent for a given ``label``."""

    def upsert(self, documents: DataFrame) -> None:
        """Insert documents, replacing any with the same ``doc_id``."""

    def remove(self, ids: DataFrame) -> None:
        """Delete the documents whose ``doc_id`` is in ``ids``."""

    def replace(self, documents: DataFrame) -> None:
        """Overwrite the collection with ``documents``, losing none of them if interrupted."""

    def read(self) -> DataFrame:
        """Read all documents."""


class FolderCollection:
    """A collection backed by a directory of Parquet files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = FolderTable(spark, folder, f"{DOCUMENT_SCHEMA}, version bigint")

    def insert(self, documents: DataFrame, label: str) -> None:
        """Insert documents with new ids. Idempotent for a given ``label``."""
        self.table.append(_with_version(documents, 0), label)

    def upsert(self, documents: DataFrame) -> None:
        """Append ``documents`` as a new version that supersedes those with the same ids."""
        version = self.table.version()
        self.table.write(_with_version(documents, version), f"{_UPSERT}.{version}")

    def remove(self, ids: DataFrame) -> None:
        """Rewrite the collection, excluding the documents whose ``doc_id`` is in ``ids``."""
        self.replace(self.read().join(ids, "doc_id", "left_anti"))

    def replace(self, documents: DataFrame) -> None:
        """Atomically overwrite the collection with ``documents``."""
        self.table.write(_with_version(documents, 0), replacing=self.table.commits())

    def read(self) -> DataFrame:
        """Read the latest version of every document."""
        df = self.table.read()
        if self.table.has(f"{_UPSERT}.1"):
            upserts_by_id = df.filter("version > 0").groupBy("doc_id")
            latest_versions = upserts_by_id.agg(F.max("version").alias("newest"))
            df = df.join(latest_versions, "doc_id", "left").filter(
                "version = coalesce(newest, 0)"
            )
        return df.select(*COLUMNS)


@dataclass(frozen=True)
class DatabaseCollection:
    """A collection backed by the MongoDB Spark connector, with document fields at the top level.

    The connector cannot delete, so a removed document is replaced by a tombstone with ``_id`` and
    the date ``_removed_at``. Reads skip tombstones, and a TTL index on that field purges them.
    """

    spark: SparkSession
    connector: str
    options: Mapping[str, str] = field(repr=False)

    def insert(self, documents: DataFrame, label: str) -> None:
        """Insert documents idempotently by upserting on id."""
        self.upsert(documents)

    def upsert(self, documents: DataFrame) -> None:
        """Insert documents, replacing any with the same ``doc_id``."""
        # JSON keys that differ only in case are distinct fields.
        with (
            cached(database_rows.with_members(documents.select(*COLUMNS))) as parsed_df,
            session_setting(parsed_df.sparkSession, "spark.sql.caseSensitive", "true"),
        ):
            self._save(database_rows.members_to_columns(parsed_df))

    def remove(self, ids: DataFrame) -> None:
        """Soft-delete the documents whose ``doc_id`` is in ``ids``."""
        self._save(
            database_rows.build_tombstones(stage(ids.select("doc_id"), "removed-ids"))
        )

    def replace(self, documents: DataFrame) -> None:
        """Upsert ``documents`` first, then soft-delete all others."""
        documents = stage(documents.select(*COLUMNS), "new-content")
        self.upsert(documents)
        self.remove(self.read().join(documents, "doc_id", "left_anti"))

    def read(self) -> DataFrame:
        """Read all documents in full, including those written by other clients."""
        options = {**database_rows.READ_OPTIONS, **self.options}
        reader = self.spark.read.format(self.connector).options(**options)
        return database_rows.documents(reader.load(schema=database_rows.READ_SCHEMA))

    def _save(self, df: DataFrame) -> None:
        options = {**database_rows.WRITE_OPTIONS, **self.options}
        df.write.format(self.connector).options(**options).mode("append").save()


def open_collection(spark: SparkSession, store: str, name: str) -> Collection:
    """Open collection ``name`` in ``store``: a MongoDB URI with a database, or a directory."""
    if store.startswith(_MONGODB_SCHEMES):
        return DatabaseCollection(
            spark, "mongodb", {"connection.uri": store, "collection": name}
        )
    return FolderCollection(spark, f"{store}/{name}")


def _with_version(documents: DataFrame, version: int) -> DataFrame:
    return documents.selectExpr(*COLUMNS, f"{version}L AS version")
