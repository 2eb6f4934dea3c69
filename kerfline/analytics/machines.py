"""Analyze machine activity from status messages and correlate it with the cut log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerfline.functions.values import SECONDS_PER_DAY, as_time
from kerfline.logs.parsing import parse_valid_lines
from kerfline.logs.schema import cut_fields
from kerfline.messages.parsing import (
    parse_status_deliveries,
    get_unique_statuses,
    filter_timed_statuses,
)
from kerfline.operators.joins import lookup
from kerfline.operators.picking import latest_per_key
from kerfline.operators.runs import collapse_runs
from kerfline.operators.timelines import asof_join, count_events_in_intervals

RUN, ALARM = "RUN", "ALARM"

_ARRIVAL_ORDER = ["msg_partition", "msg_offset"]


def build_state_intervals(messages: DataFrame) -> DataFrame:
    """Collapse each machine's status history into numbered intervals of constant state."""
    states = filter_timed_statuses(
        get_unique_statuses(messages, "MachineID", "event_time", "State")
    ).dropna(subset=["State"])
    runs = collapse_runs(states, ["MachineID"], "event_time", _ARRIVAL_ORDER, "State")
    return runs.withColumnRenamed("row_count", "status_count")


def compute_daily_utilization(messages: DataFrame, ttl_seconds: int = 300) -> DataFrame:
    """Compute observed, running and alarm seconds per machine and day.

    A status is valid until the next one, for at most ``ttl_seconds``. Each day is computed
    independently, from at most one status per second plus those carried over from before midnight.
    """
    days_sql = f"""sequence(floor(second / {SECONDS_PER_DAY}),
                        floor((second + {ttl_seconds - 1}) / {SECONDS_PER_DAY}))"""
    second = F.col("second")
    day_start = F.col("day") * SECONDS_PER_DAY
    next_start = F.lead(second).over(
        Window.partitionBy("MachineID", "day").orderBy(second)
    )
    valid_to = F.least(next_start, second + ttl_seconds, day_start + SECONDS_PER_DAY)
    return (
        _deduplicate_statuses(messages, "State")
        .withColumn("second", F.unix_seconds("event_time"))
        .withColumn("day", F.explode(F.expr(days_sql)))
        .withColumn("held", valid_to - F.greatest(second, day_start))
        .filter(F.col("held") > 0)
        .groupBy("MachineID", "day")
        .agg(
            F.sum("held").alias("observed_seconds"),
            F.expr(f"sum(if(State = '{RUN}', held, 0)) AS run_seconds"),
            F.expr(f"sum(if(State = '{ALARM}', held, 0)) AS alarm_seconds"),
        )
        .selectExpr(
            "MachineID",
            "date_from_unix_date(int(day)) AS event_day",
            "observed_seconds",
            "run_seconds",
            "alarm_seconds",
            "run_seconds / observed_seconds AS utilization",
        )
    )


def join_status_as_of_reports(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Join each cut report to its machine's latest status as of the report time."""
    reports = parse_valid_lines(lines, cut_fields("MachineID", "EventTime")).select(
        "line_id", "MachineID", as_time("EventTime").alias("event_time")
    )
    statuses = _deduplicate_statuses(messages, "State", "temp_c")
    return asof_join(
        reports, statuses, ["MachineID"], "event_time", "status"
    ).selectExpr(
        *reports.columns,
        "status.event_time AS status_time",
        "status.State",
        "status.temp_c",
    )


def find_alarms_during_cuts(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each machine's alarms between the first and last report of each of its cuts."""
    cuts = (
        parse_valid_lines(lines, cut_fields("MachineID", "CutID", "EventTime"))
        .withColumn("time", as_time("EventTime"))
        .groupBy("MachineID", "CutID")
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .dropna()
    )
    alarms = get_unique_statuses(messages, "MachineID", "event_time", "State").filter(
        F.col("State") == ALARM
    )
    alarm_counts = count_events_in_intervals(
        cuts, alarms, ["MachineID"], "first_time", "last_time", "event_time"
    )
    return alarm_counts.withColumnsRenamed(
        {"event_count": "alarm_count", "first_event": "first_alarm"}
    )


def fit_temperature_regressions(
    messages: DataFrame, min_readings: int = 10
) -> DataFrame:
    """Regress temperature on load per machine; null for too few readings or a constant load."""
    can_fit = f"count(*) >= {min_readings} AND min(load_pct) < max(load_pct)"
    slope = "regr_slope(temp_c, load_pct)"
    residual_variance = (
        f"greatest(var_pop(temp_c) - {slope} * covar_pop(temp_c, load_pct), 0)"
    )
    return (
        get_unique_statuses(messages, "MachineID", "load_pct", "temp_c")
        .dropna()
        .groupBy("MachineID")
        .agg(
            F.count("*").alias("readings"),
            F.expr(f"if({can_fit}, {slope}, NULL) AS slope"),
            F.expr(
                f"if({can_fit}, regr_intercept(temp_c, load_pct), NULL) AS intercept"
            ),
            F.expr(f"if({can_fit}, sqrt({residual_variance}), NULL) AS rmse"),
        )
    )


def unregistered_machines(
    lines: DataFrame, messages: DataFrame, machines: DataFrame
) -> DataFrame:
    """Return each ``MachineID`` missing from ``machines``, with its log line and status counts.

    ``likely_machine`` is the registered machine whose ID differs only in case or padding.
    """
    log_ids = parse_valid_lines(lines, cut_fields("MachineID")).selectExpr(
        "MachineID", "true AS logged"
    )
    status_ids = get_unique_statuses(messages, "MachineID").selectExpr(
        "MachineID", "false AS logged"
    )
    unregistered = (
        log_ids.unionByName(status_ids)
        .dropna()
        .groupBy("MachineID")
        .agg(
            F.expr("count_if(logged) AS line_count"),
            F.expr("count_if(!logged) AS status_count"),
        )
        .join(machines, F.col("MachineID") == F.col("machine_id"), "left_anti")
        .withColumn("spelling", F.upper(F.trim("MachineID")))
    )
    normalized_ids = machines.groupBy(
        F.upper(F.trim("machine_id")).alias("spelling")
    ).agg(F.min("machine_id").alias("likely_machine"))
    return lookup(unregistered, normalized_ids, ["spelling"], "left").drop("spelling")


def _deduplicate_statuses(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate statuses by machine and event time, keeping the highest partition and offset."""
    keys = ["MachineID", "event_time"]
    deliveries = filter_timed_statuses(
        parse_status_deliveries(messages, *keys, *columns)
    )
    latest = latest_per_key(
        deliveries.select(*keys, *_ARRIVAL_ORDER, *columns), keys, _ARRIVAL_ORDER
    )
    return latest.drop(*_ARRIVAL_ORDER)
