"""Build collection documents with deterministic IDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.json_editing import with_member
from kerfline.functions.values import format_iso_millis
from kerfline.messages.parsing import MESSAGE_ID_COLUMNS

LOG_TIME_FIELD = "log_time"


def message_id() -> Column:
    """Return a message's document ID, formatted as ``topic:partition:offset``."""
    return F.concat_ws(":", *MESSAGE_ID_COLUMNS)


def with_message_origin(documents: DataFrame) -> DataFrame:
    """Add ``topic``, ``msg_partition`` and ``msg_offset`` columns parsed from ``doc_id``."""
    parts = F.split("doc_id", ":")
    return documents.withColumns(
        {
            "topic": F.regexp_extract("doc_id", r"(?s)\A(.*):[^:]*:[^:]*\z", 1),
            "msg_partition": F.try_element_at(parts, F.lit(-2)).try_cast("int"),
            "msg_offset": F.try_element_at(parts, F.lit(-1)).try_cast("bigint"),
        }
    )


def set_json_log_time(column: str, timestamp: Column) -> Column:
    """Set ``log_time`` in the JSON object in ``column``; return null if ``timestamp`` is null."""
    return with_member(
        column,
        LOG_TIME_FIELD,
        F.concat(F.lit('"'), format_iso_millis(timestamp), F.lit('"')),
    )


def with_log_time(documents: DataFrame) -> DataFrame:
    """Set ``log_time`` to the processing time, both as a column and inside ``doc_text``."""
    now = F.current_timestamp()
    return documents.withColumns(
        {"doc_text": set_json_log_time("doc_text", now), LOG_TIME_FIELD: now}
    )


def build_message_documents(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_messages`` with ``doc_id`` and ``log_time`` added."""
    return with_log_time(
        parsed.filter(F.isnull("reason")).withColumn("doc_id", message_id())
    )


def generate_test_documents(spark: SparkSession, count: int) -> DataFrame:
    """Generate documents ``{"test":1}`` to ``{"test":count}`` for smoke or load testing a store."""
    return spark.range(1, count + 1).select(
        F.concat(F.lit("probe:"), "id").alias("doc_id"),
        F.to_json(F.struct(F.col("id").alias("test"))).alias("doc_text"),
        F.current_timestamp().alias(LOG_TIME_FIELD),
    )
