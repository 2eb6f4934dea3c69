"""As-of and interval joins that union and sort both sides to avoid a per-key cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.operators.ordering import with_running_aggregates


def asof_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each row to its key's latest fact at or before ``time_col``, as struct ``output_col``.

    ``facts`` must have at most one row per key and time. Null keys and null times never match.
    """
    value_cols = [column for column in facts.columns if column not in (*keys, time_col)]
    valid_facts = facts.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_fact")
    )
    timeline = rows.unionByName(valid_facts, allowMissingColumns=True)
    # Salt the sort key with a hash so rows with the same key and time can span several chunks.
    order_by = [time_col, F.isnull("_fact"), F.xxhash64(*rows.columns)]
    matched = with_running_aggregates(
        timeline, keys, order_by, **{output_col: (F.max, "_fact")}
    )
    return matched.filter(F.isnull("_fact")).drop("_fact")


def count_events_in_intervals(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    time_col: str,
) -> DataFrame:
    """Add ``event_count`` and ``first_event`` for the events in each interval, bounds inclusive.

    Intervals must be distinct rows with non-null bounds and may overlap. The count is the
    difference between the running event totals at the two bounds, in descending time order.
    """
    event_counts = (
        events.dropna(subset=[*keys, time_col])
        .groupBy(*keys, F.col(time_col).alias("_time"))
        .agg(F.count("*").alias("_events"))
        .withColumns({"_side": F.lit(0), "_event_time": F.col("_time")})
    )
    bounds = F.array(
        F.struct(F.col(end_col).alias("_time"), F.lit(-1).alias("_side")),
        F.struct(F.col(start_col).alias("_time"), F.lit(1).alias("_side")),
    )
    timeline = intervals.select("*", F.inline(bounds)).unionByName(
        event_counts, allowMissingColumns=True
    )
    running_totals = with_running_aggregates(
        timeline,
        keys,
        [F.desc("_time"), "_side", F.xxhash64(*intervals.columns)],
        _met=(F.sum, "_events"),
        _nearest=(F.min, "_event_time"),
    )
    count = F.coalesce(F.sum(F.col("_side") * F.col("_met")), F.lit(0))
    return (
        running_totals.filter(F.col("_side") != 0)
        .groupBy(*intervals.columns)
        .agg(
            count.alias("event_count"),
            F.when(count > 0, F.min("_nearest")).alias("first_event"),
        )
    )
