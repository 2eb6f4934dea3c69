"""Read the Parquet tables in a plant's data directory, each stored as ``<name>.parquet``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline import storage

LOG_LINE_SCHEMA = "line_id bigint, dt date, file_name string, line_text string"
MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_time timestamp, time_type int"
)
DOCUMENT_SCHEMA = "doc_id string, doc_text string, log_time timestamp"

SCHEMAS = {
    "cutparam_lines": LOG_LINE_SCHEMA,
    "shipper_lines": LOG_LINE_SCHEMA,
    "machine_messages": MESSAGE_SCHEMA,
    "stored_documents": DOCUMENT_SCHEMA,
    "offset_commits": (
        "commit_id bigint, consumer_group string, topic string, msg_partition int, "
        "next_offset bigint, commit_time timestamp"
    ),
    "dead_letter_repairs": (
        "repair_id bigint, topic string, msg_partition int, msg_offset bigint, "
        "repaired_value binary, repaired_at timestamp"
    ),
    "call_records": "record_id bigint, cells array<string>",
    "cut_inspections": "inspection_id bigint, cut_id string, inspected_at timestamp, defect int",
    "machines": "machine_id string, plant string, machine_model string",
    "item_limits": (
        "limit_id bigint, program_name string, item_name string, valid_from timestamp, "
        "low_limit double, high_limit double"
    ),
}

# An evenly distributed column for each table that holds text to parse.
_REPARTITION_KEYS = {
    "cutparam_lines": "line_id",
    "shipper_lines": "line_id",
    "machine_messages": "msg_offset",
    "stored_documents": "doc_id",
}
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_TASK_BYTES = 128 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``, repartitioning it if needed to parse its text in parallel."""
    df = read_table(spark, data_dir, name)
    return repartition_small_input(
        df, table_path(data_dir, name), _REPARTITION_KEYS[name]
    )


def read_both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cut log and the general log, with ``log_name`` identifying each line's source."""
    cut_log_df, general_log_df = (
        read_table_for_parsing(spark, data_dir, f"{log}_lines").select(
            F.lit(log).alias("log_name"), "*"
        )
        for log in ("cutparam", "shipper")
    )
    return cut_log_df.unionByName(general_log_df)


def repartition_small_input(df: DataFrame, location: str, key: str) -> DataFrame:
    """Repartition by ``key`` if the input is too small for Spark to split across all cores.

    Compressed JSON takes far longer to parse than its size suggests. An input with at least one
    split per core is returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    size_bytes = storage.size_in_bytes(spark, location)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    num_splits = math.ceil(size_bytes / _MIN_SPLIT_BYTES)
    return df.repartition(num_tasks, key) if num_tasks > num_splits else df
