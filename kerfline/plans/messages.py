"""Batch plans over the recorded Kafka topics."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.messages import offsets, reconciling, senders, traffic
from kerfline.messages.parsing import MESSAGE_ID_COLUMNS, STATUS_TOPIC, decode_messages
from kerfline.sources.broker import RecordedSource
from kerfline.sources.tables import read_table, read_table_for_parsing, table_path
from kerfline.tables.topic_archive import TopicArchive
from kerfline.tables.typed_statuses import write_typed_statuses
from kerfline.workspace import new_folder

# Consumer groups for the document store and the console.
STORE_GROUP, CONSOLE_GROUP = "store", "console"

# Cutoff timestamp for the first archive run.
FIRST_ARCHIVE_CUTOFF = datetime(2025, 3, 12, tzinfo=timezone.utc)


def status_documents_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the machine topic into a typed table that lists the fields that failed to cast."""
    messages = read_table_for_parsing(spark, data_dir, "machine_messages")
    return write_typed_statuses(messages, new_folder(spark, "typed-statuses")).drop(
        "msg_day"
    )


def offset_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the machine messages consumed by the console group but not yet by the store group."""
    commits = read_table(spark, data_dir, "offset_commits").filter(
        F.col("topic") == STATUS_TOPIC
    )
    lag_range = offsets.offset_range_between(
        commits, behind=STORE_GROUP, ahead=CONSOLE_GROUP
    )
    source = RecordedSource(spark, table_path(data_dir, "machine_messages"))
    return decode_messages(source.read([STATUS_TOPIC], lag_range).distinct()).select(
        "msg_partition", "msg_offset", "msg_time", "key", "value"
    )


def topic_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics in three incremental runs: up to the cutoff, the rest, and a no-op."""
    source = RecordedSource(spark, table_path(data_dir, "machine_messages"))
    archive = TopicArchive(spark, new_folder(spark, "topic-archive"))
    for until in (FIRST_ARCHIVE_CUTOFF, None, None):
        archive.load(source, until=until)
    return archive.read().select(
        *MESSAGE_ID_COLUMNS, "run_no", "dt", "msg_time", "msg_key", "msg_value"
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for offset gaps, redeliveries and out-of-order timestamps."""
    return offsets.audit_offsets(read_table(spark, data_dir, "machine_messages"))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume offsets and lag of each consumer group."""
    messages = read_table(spark, data_dir, "machine_messages")
    return offsets.consumer_lag(messages, read_table(spark, data_dir, "offset_commits"))


def frequent_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of their topic's traffic."""
    return traffic.frequent_keys(read_table(spark, data_dir, "machine_messages"))


def machine_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statuses with over a minute of skew from their send time, per machine and day."""
    return senders.audit_clock_skew(
        read_table_for_parsing(spark, data_dir, "machine_messages")
    )


def status_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report status redeliveries, retries and reused message ids per machine."""
    return senders.audit_retries(
        read_table_for_parsing(spark, data_dir, "machine_messages")
    )


def log_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile cut reports between the log files and the topic, per machine."""
    messages = read_table(spark, data_dir, "machine_messages")
    return reconciling.reconcile_with_log(
        messages, read_table_for_parsing(spark, data_dir, "cutparam_lines")
    )


def store_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses consumed by the store group that are missing or duplicated in the store."""
    return reconciling.reconcile_with_store(
        read_table_for_parsing(spark, data_dir, "machine_messages"),
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "stored_documents"),
        STORE_GROUP,
    )
