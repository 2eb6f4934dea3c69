"""Read and write Parquet files that are globally sorted when read in file name order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Spark pads part numbers to five digits; with more files, names would no longer sort in order.
MAX_FILES = 99_999


def sort_across_files(
    df: DataFrame, sort_cols: Sequence[str], files: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``sort_cols``, with one partition per output file.

    ``files`` defaults to ``spark.sql.shuffle.partitions`` and is capped at ``MAX_FILES``.
    Subsequent projections, filters and ``explode`` preserve the sort order.
    """
    files = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(
        min(files, MAX_FILES), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def write_sorted(df: DataFrame, path: str) -> None:
    """Write the result of ``sort_across_files`` to a new directory, one file per partition."""
    df.write.mode("errorifexists").option("maxRecordsPerFile", 0).parquet(path)


def read_sorted(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_sorted``, adding each row's global position as ``row_index``."""
    df = spark.read.parquet(path).withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            "row_index": F.col("_metadata.row_index"),
        }
    )
    # One row per file, so at most MAX_FILES rows are sorted in a single task and broadcast.
    file_offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    offsets_df = (
        df.groupBy("_file").count().select("_file", file_offset.alias("_start"))
    )
    return (
        df.join(F.broadcast(offsets_df), "_file")
        .withColumn("row_index", F.col("_start") + F.col("row_index"))
        .drop("_file", "_start")
    )
