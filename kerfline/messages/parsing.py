"""Parse broker records into text, documents and typed machine statuses.

A *message* is identified by (topic, partition, offset); the broker may deliver it several times. A
*document* is a message whose value is valid UTF-8 and a JSON object. A *status* is a document on
the machine status topic, and a *timed status* is one with a machine ID and a parseable event time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerfline.functions.json_text import parse_object, build_string_schema
from kerfline.functions.values import (
    as_number,
    as_time,
    decode_utf8_lossy,
    try_decode_utf8,
)
from kerfline.operators.evaluation import with_column_once

STATUS_TOPIC = "machine-status"
CUT_LOG_TOPIC = "cut-log"
TEST_TOPIC = "line-test"

MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")
FIELDS = "_fields"

DEAD_LETTER_COLUMNS = (
    *MESSAGE_ID_COLUMNS,
    "reason",
    "msg_key",
    "msg_value",
    "msg_time",
)
DEAD_LETTER_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, reason string, msg_key binary, "
    "msg_value binary, msg_time timestamp"
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``key`` and ``value``, decoded for display: invalid bytes show as U+FFFD."""
    return messages.withColumns(
        {"key": decode_utf8_lossy("msg_key"), "value": decode_utf8_lossy("msg_value")}
    )


def parse_messages(messages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the decoded ``doc_text``, its ``keys`` as strings in struct ``FIELDS``, and a ``reason``.

    ``reason`` is null for a valid document and otherwise says why parsing failed.
    """
    decoded = messages.withColumn("doc_text", try_decode_utf8("msg_value"))
    parsed = with_column_once(
        decoded, FIELDS, parse_object("doc_text", build_string_schema(keys))
    )
    error_reason = F.coalesce(payload_error(), F.lit("not_object"))
    return parsed.withColumn("reason", F.when(F.isnull(FIELDS), error_reason))


def payload_error() -> Column:
    """Return 'null_value', 'empty' or 'not_utf8' if the payload has no text to parse, else null."""
    return (
        F.when(F.isnull("msg_value"), "null_value")
        .when(F.length("msg_value") == 0, "empty")
        .when(F.isnull(try_decode_utf8("msg_value")), "not_utf8")
    )


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the messages with an error ``reason``, keeping their raw bytes and source metadata.

    There are normally few, so they are rebalanced to avoid writing one small file per task.
    """
    return (
        parsed.filter(F.isnotnull("reason"))
        .select(*DEAD_LETTER_COLUMNS)
        .hint("rebalance")
    )


def _alarm_code(alarm: Column) -> Column:
    # As text, a nested object looks the same as a string containing JSON, so use a typed parse.
    schema = StructType().add("Alarm", build_string_schema(["Code"]))
    typed_doc = parse_object("doc_text", schema)
    return F.when(alarm.startswith("{"), typed_doc["Alarm"]["Code"])


# Maps each typed status column to its source JSON key and converter.
TYPED_COLUMNS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "event_time": ("EventTime", as_time),
    "load_pct": ("Load", as_number),
    "temp_c": ("Temp", as_number),
    "alarm_code": ("Alarm", _alarm_code),
}


def parse_statuses(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run ``parse_messages`` and add ``columns``, as strings unless listed in ``TYPED_COLUMNS``."""
    parsers = {
        name: TYPED_COLUMNS.get(name, (name, lambda text: text)) for name in columns
    }
    parsed = parse_messages(messages, list({key: None for key, _ in parsers.values()}))
    return parsed.withColumns(
        {name: convert(F.col(FIELDS)[key]) for name, (key, convert) in parsers.items()}
    )


def parse_status_deliveries(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse ``columns`` from every status delivery, for jobs that tolerate duplicates."""
    status_messages = messages.filter(F.col("topic") == STATUS_TOPIC)
    return parse_statuses(status_messages, columns).filter(F.isnotnull(FIELDS))


def get_unique_statuses(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate statuses, selecting only partition, offset and ``columns`` before the shuffle."""
    deliveries = parse_status_deliveries(messages, *columns)
    return deliveries.select("msg_partition", "msg_offset", *columns).distinct()


def filter_timed_statuses(parsed: DataFrame) -> DataFrame:
    """Keep the statuses that have a ``MachineID`` and an ``event_time``."""
    return parsed.filter(F.isnotnull("MachineID") & F.isnotnull("event_time"))
