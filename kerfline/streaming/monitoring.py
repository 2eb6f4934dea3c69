"""Continuously updated machine monitoring tables, based on event time.

A status is counted however late it arrives, so no result is ever final. Spark's state store would
have to hold them all; instead, each batch is reduced to partial aggregates and merged into a table.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.analytics.machines import ALARM
from kerfline.functions.values import period_start
from kerfline.messages.parsing import (
    MESSAGE_ID_COLUMNS,
    STATUS_TOPIC,
    parse_status_deliveries,
    filter_timed_statuses,
)
from kerfline.operators.picking import latest_per_key
from kerfline.operators.sessions import join_sessions
from kerfline.sinks.folder_table import Combine, FolderTable, MergeTable
from kerfline.sources.broker import MessageSource
from kerfline.streaming.deliveries import run_once_per_message
from kerfline.streaming.runner import Job, run_batches

# Each status's contribution to the counts of its window or session.
STATUS_COUNTS = ("1L AS status_count", f"if(State = '{ALARM}', 1L, 0L) AS alarm_count")


def timed_status_stream(source: MessageSource, *columns: str) -> DataFrame:
    """Stream timestamped statuses with ``State`` and ``columns``, including redeliveries."""
    messages_df = source.stream([STATUS_TOPIC])
    return filter_timed_statuses(
        parse_status_deliveries(
            messages_df, "MachineID", "event_time", "State", *columns
        )
    )


def track_latest_states(source: MessageSource, job: Job) -> DataFrame:
    """Upsert each machine's latest status into a table, and return that table."""
    version_columns = ["event_time", "msg_partition", "msg_offset"]
    statuses_df = timed_status_stream(source, "CutID", "temp_c").select(
        "MachineID",
        "event_time",
        "State",
        "CutID",
        "temp_c",
        "msg_partition",
        "msg_offset",
    )
    latest_table = MergeTable(
        FolderTable(
            statuses_df.sparkSession, job.path("latest_states"), statuses_df.schema
        ),
        partial(latest_per_key, keys=["MachineID"], version=version_columns),
    )
    run_batches(statuses_df, job, latest_table.merge)
    return latest_table.read()


def track_windows(
    source: MessageSource, job: Job, window_seconds: int = 600
) -> DataFrame:
    """Track status and alarm counts, mean load and peak temperature per machine and time window."""
    partials_df = (
        timed_status_stream(source, "load_pct", "temp_c")
        .withColumn("window_start", period_start("event_time", window_seconds))
        .selectExpr(
            *MESSAGE_ID_COLUMNS,
            "MachineID",
            "window_start",
            *STATUS_COUNTS,
            "load_pct AS load_sum",
            "bigint(load_pct IS NOT NULL) AS load_count",
            "temp_c AS max_temp",
        )
    )
    return _merge_partial_aggregates(
        partials_df, job, "windows", _combine_windows
    ).selectExpr(
        "MachineID",
        "window_start",
        "status_count",
        "alarm_count",
        "try_divide(load_sum, load_count) AS mean_load",
        "max_temp",
    )


def track_sessions(
    source: MessageSource, job: Job, gap_seconds: int = 300
) -> DataFrame:
    """Sessionize each machine's statuses, splitting on gaps longer than ``gap_seconds``."""
    session_bounds = ("event_time AS first_time", "event_time AS last_time")
    partials_df = timed_status_stream(source).selectExpr(
        *MESSAGE_ID_COLUMNS, "MachineID", *session_bounds, *STATUS_COUNTS
    )
    count_columns = ["status_count", "alarm_count"]
    combine = partial(
        join_sessions, keys=["MachineID"], gap=gap_seconds, sums=count_columns
    )
    return _merge_partial_aggregates(partials_df, job, "sessions", combine)


def _merge_partial_aggregates(
    partials_df: DataFrame, job: Job, name: str, combine: Combine
) -> DataFrame:
    """Merge each message's partial aggregate into the job's table ``name`` exactly once."""
    backing_table = FolderTable(
        partials_df.sparkSession,
        job.path(name),
        partials_df.drop(*MESSAGE_ID_COLUMNS).schema,
    )
    table = MergeTable(backing_table, combine)
    run_once_per_message(
        partials_df,
        job,
        lambda df, label: table.merge(df.drop(*MESSAGE_ID_COLUMNS), label),
    )
    return table.read()


def _combine_windows(partials_df: DataFrame) -> DataFrame:
    sum_columns = ("status_count", "alarm_count", "load_sum", "load_count")
    return partials_df.groupBy("MachineID", "window_start").agg(
        *[F.sum(name).alias(name) for name in sum_columns],
        F.max("max_temp").alias("max_temp"),
    )
