"""In-memory source for records given as lists of cells."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerfline.sources.tables import SCHEMAS


def create_cell_records(
    spark: SparkSession, records: Iterable[Sequence[str | None] | None]
) -> DataFrame:
    """Create a small DataFrame of records, indexed from 0, in the schema ``bind_cells`` expects."""
    return spark.createDataFrame(list(enumerate(records)), SCHEMAS["call_records"])
