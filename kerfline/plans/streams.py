"""Plans that run a bounded streaming job over the recorded topics and return its output."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.documents.building import with_message_origin
from kerfline.documents.reading import field_count, with_fields
from kerfline.documents.replay import replay_dead_letters
from kerfline.messages.parsing import (
    MESSAGE_ID_COLUMNS,
    CUT_LOG_TOPIC,
    STATUS_TOPIC,
    TEST_TOPIC,
)
from kerfline.sinks.collections import FolderCollection
from kerfline.sinks.folder_table import FolderTable
from kerfline.sources.broker import RecordedSource
from kerfline.sources.tables import read_table, table_path
from kerfline.streaming import (
    alarm_matches,
    cut_log,
    cutoff,
    display,
    monitoring,
    storing,
)
from kerfline.streaming.runner import Job
from kerfline.workspace import new_folder

# Simulated start time within the recording for the plan that reads from the latest offsets.
STREAM_START_TIME = datetime(2025, 3, 10, tzinfo=timezone.utc)

# The first dead-letter replay uses only the repairs submitted before this timestamp.
FIRST_REPLAY_CUTOFF = datetime(2025, 3, 12, tzinfo=timezone.utc)


def stream_machine_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the machine topic's values to the console as text and return the output."""
    job = _new_job(spark, "machine-console")
    transcript = FolderTable(spark, job.path("transcript"), "value string")
    console = display.Console(transcript=transcript)
    display.show_values(
        _open_recorded_source(spark, data_dir), STATUS_TOPIC, job, console
    )
    return transcript.read()


def stream_key_value_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the test topic's keys and values to the console, skipping the backlog."""
    job = _new_job(spark, "key-value-console")
    transcript = FolderTable(spark, job.path("transcript"), "key string, value string")
    console = display.Console(transcript=transcript)
    display.show_new_messages(
        _open_recorded_source(spark, data_dir, STREAM_START_TIME),
        TEST_TOPIC,
        job,
        console,
    )
    return transcript.read()


def stream_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, null values and bytes processed by a stream of all topics."""
    return display.count_records(
        _open_recorded_source(spark, data_dir), _new_job(spark, "record-count")
    )


def stream_documents_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the machine topic as timestamped documents and read them back from the collection."""
    job = _new_job(spark, "document-store")
    collection = FolderCollection(spark, job.path("collection"))
    storing.store_documents(_open_recorded_source(spark, data_dir), collection, job)
    return with_fields(
        with_message_origin(collection.read()), ["MsgID", "State"]
    ).select(
        "msg_partition",
        "msg_offset",
        "doc_id",
        "MsgID",
        "State",
        field_count().alias("field_count"),
        F.col("doc_text").alias("document"),
        "log_time",
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the machine and cut topics as documents and return the dead-lettered messages."""
    job = _new_job(spark, "dead-letters")
    collection = FolderCollection(spark, job.path("collection"))
    topics = [STATUS_TOPIC, CUT_LOG_TOPIC]
    storing.store_documents(
        _open_recorded_source(spark, data_dir), collection, job, topics
    )
    return storing.dead_letter_table(spark, job).read()


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's outcome after ingesting and replaying early, then all, repairs."""
    job = _new_job(spark, "replay")
    collection = FolderCollection(spark, job.path("collection"))
    topics = [STATUS_TOPIC, CUT_LOG_TOPIC]
    storing.store_documents(
        _open_recorded_source(spark, data_dir), collection, job, topics
    )
    repairs = read_table(spark, data_dir, "dead_letter_repairs")
    for repair_batch in (
        repairs.filter(F.col("repaired_at") < FIRST_REPLAY_CUTOFF),
        repairs,
        repairs,
    ):
        replay_log = replay_dead_letters(
            storing.dead_letter_table(spark, job), repair_batch, collection
        )

    documents = with_fields(with_message_origin(collection.read()), ["MachineID"])
    stored_df = documents.join(
        replay_log.settled.read().drop("doc_text"), list(MESSAGE_ID_COLUMNS), "left"
    ).select(
        *MESSAGE_ID_COLUMNS,
        F.nvl2("repair_id", F.lit("replayed"), F.lit("original")).alias("outcome"),
        "repair_id",
        "MachineID",
        field_count().alias("field_count"),
        F.col("doc_text").alias("document"),
    )
    unresolved_df = replay_log.open_letters().select(
        *MESSAGE_ID_COLUMNS, F.lit("dead").alias("outcome")
    )
    return stored_df.unionByName(unresolved_df, allowMissingColumns=True)


def stream_dedup_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate machine statuses across producer retries and broker redeliveries."""
    job = _new_job(spark, "distinct-statuses")
    return storing.pass_distinct_statuses(_open_recorded_source(spark, data_dir), job)


def stream_route_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each status to its plant, then count statuses and machines per plant and model."""
    machines = read_table(spark, data_dir, "machines")
    job = _new_job(spark, "plants")
    routed_df = storing.route_by_plant(
        _open_recorded_source(spark, data_dir), machines, job
    )
    return routed_df.groupBy("plant", "machine_model", "registered").agg(
        F.count("*").alias("document_count"),
        F.count_distinct("MachineID").alias("machine_count"),
    )


def stream_flatten_cut_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the completion report by streaming the cut topic."""
    return cut_log.report_completion(
        _open_recorded_source(spark, data_dir), _new_job(spark, "live-report")
    )


def stream_report_alarm_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming cut reports to alarms for the same cut within five minutes."""
    job = _new_job(spark, "alarm-matches")
    return alarm_matches.match_reports_with_alarms(
        _open_recorded_source(spark, data_dir), job
    )


def stream_latest_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status for each machine."""
    job = _new_job(spark, "latest-states")
    return monitoring.track_latest_states(_open_recorded_source(spark, data_dir), job)


def stream_machine_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load, temperature and alarms per machine over ten-minute windows."""
    return monitoring.track_windows(
        _open_recorded_source(spark, data_dir), _new_job(spark, "windows")
    )


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's activity, splitting on gaps longer than five minutes."""
    return monitoring.track_sessions(
        _open_recorded_source(spark, data_dir), _new_job(spark, "sessions")
    )


def stream_late_data_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ten-minute windows and the statuses that exceed a 30-minute allowed lateness."""
    return cutoff.close_windows(
        _open_recorded_source(spark, data_dir), _new_job(spark, "cutoff")
    ).summary()


def _open_recorded_source(
    spark: SparkSession, data_dir: str, start: datetime | None = None
) -> RecordedSource:
    return RecordedSource(
        spark, table_path(data_dir, "machine_messages"), start_moment=start
    )


def _new_job(spark: SparkSession, name: str) -> Job:
    return Job(new_folder(spark, name), bounded=True)
