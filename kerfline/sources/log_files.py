"""Read log lines from UTF-8 text files in ``dt=YYYY-MM-DD`` partition directories."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from kerfline import storage
from kerfline.functions.json_text import build_string_schema
from kerfline.sources.tables import LOG_LINE_SCHEMA

_DAY_FOLDER_PATTERN = re.compile(r"dt=(\d{4}-\d\d-\d\d)")


def read_log_files(
    spark: SparkSession, location: str, file_pattern: str = "*"
) -> DataFrame:
    """Read all lines under ``location``: a log directory, a date partition, a file or a glob.

    ``dt`` and ``file_name`` come from the path; ``dt`` is null outside date partitions. ``line_id``
    is unique within this read and increases within a file.
    """
    base_path, partition_marker, _ = location.partition("/dt=")
    options = {"basePath": base_path} if partition_marker else {}
    return _read_lines(
        spark.read.options(**options, pathGlobFilter=file_pattern), [location]
    )


def read_log_days(
    spark: SparkSession,
    folder: str,
    start_date: date,
    end_date: date,
    file_pattern: str = "*",
) -> DataFrame:
    """Read the lines in an inclusive date range, without listing files in other partitions."""
    partition_paths = [
        f"{folder}/{name}"
        for name in storage.list_names(spark, folder)
        if (date_match := _DAY_FOLDER_PATTERN.fullmatch(name))
        and start_date.isoformat() <= date_match[1] <= end_date.isoformat()
    ]
    if not partition_paths:
        return spark.read.schema(LOG_LINE_SCHEMA).parquet()
    return _read_lines(
        spark.read.options(basePath=folder, pathGlobFilter=file_pattern),
        partition_paths,
    )


def stream_log_files(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "*",
    files_per_batch: int = 10_000,
    archive: str | None = None,
) -> DataFrame:
    """Stream the lines of each file that arrives in the date partitions under ``folder``.

    Files must arrive atomically, e.g. by rename: lines appended later are not picked up. Every
    batch lists the whole directory. To keep listing fast, Spark can move processed files to an
    ``archive`` directory outside it, on the same file system.
    """
    archive_options = (
        {"cleanSource": "archive", "sourceArchiveDir": archive} if archive else {}
    )
    raw_df = (
        spark.readStream.schema("value string, dt date")
        .options(
            pathGlobFilter=file_pattern,
            maxFilesPerTrigger=files_per_batch,
            **archive_options,
        )
        # By default, Spark skips files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .text(folder)
    )
    return raw_df.select("dt", _decoded_file_name(), "value").toDF(
        "dt", "file_name", "line_text"
    )


def _read_lines(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    raw_df = reader.text(paths)
    # A multi-part file is a ``file_name=<name>`` partition; don't infer '007' as a number.
    if dict(raw_df.dtypes).get("file_name", "string") != "string":
        raw_df = reader.schema(build_string_schema(raw_df.columns)).text(paths)
    date_col = F.col("dt") if "dt" in raw_df.columns else F.lit(None)
    file_name_col = (
        F.col("file_name") if "file_name" in raw_df.columns else _decoded_file_name()
    )
    return raw_df.select(
        F.monotonically_increasing_id().alias("line_id"),
        date_col.try_cast("date").alias("dt"),
        file_name_col.alias("file_name"),
        F.col("value").alias("line_text"),
    )


def _decoded_file_name() -> Column:
    """Decode the source file name, which Spark reports percent-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
