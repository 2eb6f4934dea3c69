"""Stream-stream join of cut reports to alarms for the same cut, across two topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.analytics.machines import ALARM
from kerfline.functions.values import as_time
from kerfline.logs.parsing import parse_valid_lines
from kerfline.logs.schema import cut_fields
from kerfline.messages.parsing import (
    MESSAGE_ID_COLUMNS,
    STATUS_TOPIC,
    parse_status_deliveries,
    filter_timed_statuses,
)
from kerfline.operators.joins import salted_join
from kerfline.sinks.folder_table import FolderTable
from kerfline.sources.broker import MessageSource
from kerfline.streaming.cut_log import stream_topic_lines
from kerfline.streaming.memory import StateStore
from kerfline.streaming.runner import Job, run_batches
from kerfline.workspace import cached

_MATCH_SCHEMA = (
    "report_partition int, report_offset bigint, alarm_partition int, alarm_offset bigint, "
    "CutID string, seconds_after bigint, alarm_code string"
)


def match_reports_with_alarms(
    source: MessageSource, job: Job, seconds: int = 300
) -> DataFrame:
    """Append each cut's report-alarm pairs at most ``seconds`` apart to a table, and return it.

    Either side may arrive arbitrarily late, so each event's cut, time and message ID are stored
    in state once. Events are bucketed by time (``stretch``) and joined only against the one or two
    buckets within range. ``seconds`` must not change once the job has started.
    """
    events_df = _read_report_stream(source).unionByName(
        _read_alarm_stream(source), allowMissingColumns=True
    )
    events_df = events_df.withColumn(
        "stretch", F.floor(F.col("second") / (2 * seconds))
    )
    state_store = StateStore(
        events_df.sparkSession, job.path("events"), events_df.schema
    )
    matches_table = FolderTable(
        events_df.sparkSession, job.path("matches"), _MATCH_SCHEMA
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if state_store.has(label):
            return
        with cached(batch_df.distinct()) as deduped_df:
            stored_df = state_store.recall(_explode_time_buckets(deduped_df, seconds))
            new_df = deduped_df.join(stored_df, list(MESSAGE_ID_COLUMNS), "left_anti")
            matches_df = _join_reports_to_alarms(
                new_df, new_df.unionByName(stored_df), seconds
            )
            if not state_store.is_blank():
                matches_df = matches_df.union(
                    _join_reports_to_alarms(stored_df, new_df, seconds)
                )
            matches_table.append(matches_df, label)
            state_store.add(new_df, label)

    run_batches(events_df, job, process_batch)
    return matches_table.read()


def _join_reports_to_alarms(
    left_df: DataFrame, right_df: DataFrame, seconds: int
) -> DataFrame:
    """Join reports in ``left_df`` to alarms in ``right_df`` by cut, at most ``seconds`` apart.

    Only (cut, time bucket) keys measured as skewed on the report side are salted.
    """
    is_alarm = F.col("topic") == STATUS_TOPIC
    join_keys = ["CutID", "stretch"]
    reports_df = left_df.filter(~is_alarm).select(
        *join_keys, F.struct("*").alias("report")
    )
    alarms_df = _explode_time_buckets(right_df.filter(is_alarm), seconds)
    return (
        salted_join(
            reports_df,
            alarms_df.select(*join_keys, F.struct("*").alias("alarm")),
            join_keys,
        )
        .selectExpr(
            "report.msg_partition AS report_partition",
            "report.msg_offset AS report_offset",
            "alarm.msg_partition AS alarm_partition",
            "alarm.msg_offset AS alarm_offset",
            "CutID",
            "alarm.second - report.second AS seconds_after",
            "alarm.alarm_code",
        )
        .filter(F.abs("seconds_after") <= seconds)
    )


def _explode_time_buckets(events_df: DataFrame, seconds: int) -> DataFrame:
    """Explode each event into one row per time bucket that could contain a match."""
    first_bucket, last_bucket = (
        F.floor((F.col("second") + delta) / (2 * seconds))
        for delta in (-seconds, seconds)
    )
    return events_df.withColumn(
        "stretch", F.explode(F.sequence(first_bucket, last_bucket))
    )


def _read_report_stream(source: MessageSource) -> DataFrame:
    reports_df = parse_valid_lines(
        stream_topic_lines(source), cut_fields("CutID", "EventTime")
    )
    epoch_seconds = F.unix_seconds(as_time("EventTime")).alias("second")
    return reports_df.select(*MESSAGE_ID_COLUMNS, "CutID", epoch_seconds).dropna()


def _read_alarm_stream(source: MessageSource) -> DataFrame:
    statuses_df = parse_status_deliveries(
        source.stream([STATUS_TOPIC]),
        "MachineID",
        "State",
        "CutID",
        "event_time",
        "alarm_code",
    )
    return (
        filter_timed_statuses(statuses_df)
        .filter((F.col("State") == ALARM) & F.isnotnull("CutID"))
        .select(
            *MESSAGE_ID_COLUMNS,
            "CutID",
            F.unix_seconds("event_time").alias("second"),
            "alarm_code"
        )
    )
