"""Windows that are finalized after a grace period, with late statuses sent to a side output.

Spark's watermark is unsuitable here: it drops late rows silently, and because it is global, one
machine with a fast clock would close every machine's windows. Each machine has its own event-time
clock instead. A status's ``reading`` is its ``EventTime``, capped at the message timestamp and the
current time. The clock advances only to the earlier of two consecutive readings, so no single
message can move it.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerfline.functions.values import SECONDS_PER_DAY, period_start
from kerfline.messages.offsets import BLOCK_BITS
from kerfline.messages.parsing import MESSAGE_ID_COLUMNS
from kerfline.operators.joins import lookup
from kerfline.operators.ordering import with_running_aggregates
from kerfline.sinks.folder_table import FolderTable
from kerfline.sources.broker import MessageSource
from kerfline.streaming.deliveries import run_once_per_message
from kerfline.streaming.monitoring import STATUS_COUNTS, timed_status_stream
from kerfline.streaming.runner import Job
from kerfline.workspace import cached, run_writes_concurrently, stage

_WINDOW_KEY = ["MachineID", "window_start"]
_COUNT_COLUMNS = ["status_count", "alarm_count"]
_WINDOW_COUNTS_SCHEMA = (
    "window_start timestamp, status_count bigint, alarm_count bigint"
)
_REJECTED_SCHEMA = (
    "MachineID string, window_start timestamp, event_time timestamp, State string, "
    "topic string, msg_partition int, msg_offset bigint, reason string"
)
_MACHINE_STATE_SCHEMA = f"MachineID string, clock bigint, reading bigint, windows array<struct<{_WINDOW_COUNTS_SCHEMA}>>"


@dataclass(frozen=True)
class WindowConfig:
    """Window size and time thresholds for a cutoff job, in seconds.

    A ``window`` closes ``wait`` after its end. A status is future-dated if its event time is more
    than ``wait`` past its reading, or its reading is more than ``leap`` past both the machine and
    plant clocks. A machine is idle once its clock lags the plant's by more than ``idle``.
    """

    window: int = 600
    wait: int = 1_800
    leap: int = 3 * SECONDS_PER_DAY
    idle: int = SECONDS_PER_DAY

    @property
    def lifetime(self) -> int:
        """Seconds from the start of a window until it closes."""
        return self.window + self.wait


@dataclass(frozen=True)
class CutoffTables:
    """Tables of ``closed`` windows, rejected statuses (``diverted``) and state (``machines``)."""

    closed: FolderTable
    diverted: FolderTable
    machines: FolderTable

    @classmethod
    def of(cls, spark: SparkSession, job: Job) -> "CutoffTables":
        """Return the tables for ``job``."""
        return cls(
            closed=FolderTable(
                spark,
                job.path("closed_windows"),
                f"MachineID string, {_WINDOW_COUNTS_SCHEMA}",
            ),
            diverted=FolderTable(
                spark, job.path("diverted_statuses"), _REJECTED_SCHEMA
            ),
            machines=FolderTable(
                spark, job.path("machine_clocks"), _MACHINE_STATE_SCHEMA
            ),
        )

    def waiting(self) -> DataFrame:
        """Return the windows that are still open."""
        return self.machines.read().select("MachineID", F.inline("windows"))

    def summary(self) -> DataFrame:
        """Return each window's ``closed`` flag and its status, alarm, late and future counts."""
        closed_df = self.closed.read().withColumn("closed", F.lit(True))
        open_df = self.waiting().withColumn("closed", F.lit(False))
        rejected_df = self.diverted.read().selectExpr(
            *_WINDOW_KEY,
            "reason = 'late' AS closed",
            "bigint(reason = 'late') AS late_count",
            "bigint(reason = 'future') AS future_count",
        )
        count_columns = (*_COUNT_COLUMNS, "late_count", "future_count")
        return (
            closed_df.unionByName(open_df)
            .unionByName(rejected_df, allowMissingColumns=True)
            .groupBy(*_WINDOW_KEY)
            .agg(
                F.bool_or("closed").alias("closed"),
                *[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns],
            )
        )


def close_windows(
    source: MessageSource, job: Job, config: WindowConfig | None = None
) -> CutoffTables:
    """Count statuses and alarms per machine and window, finalizing windows after the grace period.

    A status is rejected as 'late' if its machine's clock had already closed its window, based on
    earlier batches and lower offsets in the same partition, and as 'future' if it is dated too far
    ahead. An idle machine's windows are closed by the plant clock, the median clock of the machines
    in the batch. State therefore grows with the number of machines rather than with time.
    """
    config = config or WindowConfig()
    statuses_df = timed_status_stream(source).select(
        *MESSAGE_ID_COLUMNS,
        "MachineID",
        period_start("event_time", config.window).alias("window_start"),
        "event_time",
        "State",
        F.unix_seconds(F.least("event_time", "msg_time", F.current_timestamp())).alias(
            "reading"
        ),
    )
    tables = CutoffTables.of(statuses_df.sparkSession, job)
    run_once_per_message(statuses_df, job, partial(_process_batch, tables, config))
    return tables


def _process_batch(
    tables: CutoffTables, config: WindowConfig, batch_df: DataFrame, label: str
) -> None:
    """Process a micro-batch, writing machine state last so a replay starts from the same state."""
    if tables.machines.has(label):
        return
    prev_commits = tables.machines.commits()
    prev_state_df = tables.machines.read(prev_commits)
    with_clock_df = _with_event_clock(batch_df, prev_state_df)
    batch_clocks_df = stage(_latest_event_clocks(with_clock_df), "clocks")
    plant_clock = batch_clocks_df.agg(F.percentile_approx("clock", 0.5)).first()[0]
    plant_clock_sql = "bigint(NULL)" if plant_clock is None else f"{plant_clock}L"
    with (
        cached(
            _with_rejection_reason(
                with_clock_df, batch_clocks_df, plant_clock_sql, config
            )
        ) as statuses_df,
        cached(
            _update_machine_state(
                prev_state_df, batch_clocks_df, statuses_df, plant_clock_sql, config
            )
        ) as state_df,
    ):
        rejected_df = statuses_df.filter("reason IS NOT NULL")
        closed_df = state_df.select("MachineID", F.inline("closing"))
        run_writes_concurrently(
            batch_df.sparkSession,
            lambda: tables.diverted.append(rejected_df, label),
            lambda: tables.closed.append(closed_df, label),
        )
        tables.machines.write(state_df.drop("closing"), label, replacing=prev_commits)


def _with_event_clock(batch_df: DataFrame, prev_state_df: DataFrame) -> DataFrame:
    """Add ``clock``, the machine's event-time clock after processing each status."""
    prev_clocks_df = prev_state_df.selectExpr(
        "MachineID", "clock AS old_clock", "reading AS old_reading"
    )
    partition_keys = ["MachineID", "msg_partition"]
    block_window = Window.partitionBy(
        *partition_keys, F.shiftright("msg_offset", BLOCK_BITS)
    ).orderBy("msg_offset")
    prev_reading = F.coalesce(F.lag("reading").over(block_window), "old_reading")
    candidate_clock = F.when(prev_reading.isNotNull(), F.least("reading", prev_reading))
    candidates_df = lookup(batch_df, prev_clocks_df, ["MachineID"], "left").select(
        *batch_df.columns, F.greatest(candidate_clock, "old_clock").alias("agreed")
    )
    return with_running_aggregates(
        candidates_df, partition_keys, ["msg_offset"], clock=(F.max, "agreed")
    )


def _latest_event_clocks(statuses_df: DataFrame) -> DataFrame:
    """Return the latest ``clock`` and last ``reading`` for each machine in the batch."""
    last_reading = F.max_by("reading", F.struct("msg_offset", "msg_partition"))
    return statuses_df.groupBy("MachineID").agg(
        F.max("agreed").alias("clock"), last_reading.alias("reading")
    )


def _with_rejection_reason(
    statuses_df: DataFrame,
    batch_clocks_df: DataFrame,
    plant_clock_sql: str,
    config: WindowConfig,
) -> DataFrame:
    """Add a rejection ``reason`` to each status: 'future', 'late', or null if accepted."""
    reason_sql = f"""CASE
        WHEN unix_seconds(event_time) > reading + {config.wait} THEN 'future'
        WHEN reading > greatest(final_clock, {plant_clock_sql}) + {config.leap} THEN 'future'
        WHEN clock >= unix_seconds(window_start) + {config.lifetime} THEN 'late' END AS reason"""
    final_clocks_df = batch_clocks_df.selectExpr("MachineID", "clock AS final_clock")
    joined_df = lookup(statuses_df, final_clocks_df, ["MachineID"])
    return joined_df.selectExpr(
        *_WINDOW_KEY, "event_time", "State", *MESSAGE_ID_COLUMNS, reason_sql
    )


def _update_machine_state(
    prev_state_df: DataFrame,
    batch_clocks_df: DataFrame,
    statuses_df: DataFrame,
    plant_clock_sql: str,
    config: WindowConfig,
) -> DataFrame:
    """Compute each machine's next state, with the windows to finalize in ``closing``."""
    windows_df = (
        statuses_df.filter("reason IS NULL")
        .selectExpr(*_WINDOW_KEY, *STATUS_COUNTS)
        .unionByName(prev_state_df.select("MachineID", F.inline("windows")))
        .groupBy(*_WINDOW_KEY)
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .groupBy("MachineID")
        .agg(F.collect_list(F.struct("window_start", *_COUNT_COLUMNS)).alias("windows"))
    )
    clocks_df = batch_clocks_df.unionByName(
        prev_state_df.drop("windows").join(batch_clocks_df, "MachineID", "left_anti")
    )
    # Advance an idle machine's clock just past its last window, so it can resume from there.
    is_idle_sql = f"{plant_clock_sql} > coalesce(clock, reading) + {config.idle}"
    last_close_time_sql = (
        f"unix_seconds(array_max(windows.window_start)) + {config.lifetime}"
    )
    idle_clock_sql = f"if({is_idle_sql}, least({last_close_time_sql}, {plant_clock_sql} - {config.idle}), NULL)"
    is_closed_sql = (
        f"coalesce(clock >= unix_seconds(one.window_start) + {config.lifetime}, false)"
    )
    return (
        clocks_df.join(windows_df, "MachineID", "left")
        .withColumn(
            "clock",
            F.expr(f"greatest(clock, if(windows IS NULL, NULL, {idle_clock_sql}))"),
        )
        .withColumn("closing", F.expr(f"filter(windows, one -> {is_closed_sql})"))
        .withColumn("windows", F.expr(f"filter(windows, one -> NOT {is_closed_sql})"))
    )
