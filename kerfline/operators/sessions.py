"""Sessionization of time intervals, for keys with arbitrarily long histories.

No single task sorts all intervals of a key. They are sorted within time buckets (the ``_stretch``
column), and at most two rows per bucket enter the per-key window that merges sessions across
bucket boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerfline.functions.values import period_number
from kerfline.operators.joins import join_groups

SLOTS_PER_BUCKET = 100_000


def join_sessions(
    spans: DataFrame,
    keys: Sequence[str],
    gap: int,
    sums: Sequence[str] = (),
    slots_per_stretch: int = SLOTS_PER_BUCKET,
) -> DataFrame:
    """Merge each key's intervals into sessions if they overlap or are within ``gap`` seconds.

    Input and output both have ``keys``, ``first_time``, ``last_time`` and the ``sums`` columns, so
    sessions can be merged with new intervals. Times must not be null; null keys group normally.

    Intervals starting in the same ``gap``-second slot always share a session and are pre-aggregated
    before the first shuffle, which limits each bucket to ``slots_per_stretch`` rows.
    """
    session_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *[F.sum(name).alias(name) for name in sums],
    ]
    slots = (
        spans.groupBy(*keys, period_number("first_time", gap).alias("_slot"))
        .agg(*session_aggs)
        .withColumn("_stretch", F.floor(F.col("_slot") / slots_per_stretch))
    )
    partial_sessions = (
        _with_session_start(slots, keys, gap)
        .groupBy(*keys, "_stretch", "_start")
        .agg(*session_aggs)
    )

    # A partial session is complete if it starts in its bucket and another follows it there.
    is_complete = F.col("_start") < F.max("_start").over(
        Window.partitionBy(*keys, "_stretch")
    )
    merge_window = Window.partitionBy(*keys, "_finished_in").orderBy("first_time")
    return (
        partial_sessions.withColumn(
            "_finished_in", F.when(is_complete, F.col("_stretch"))
        )
        .withColumn("_start", F.max("_start").over(merge_window))
        .groupBy(*keys, "_finished_in", "_start")
        .agg(*session_aggs)
        .drop("_finished_in", "_start")
    )


def _with_session_start(slots: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add the ``_start`` of each slot's session, or null if it began in an earlier bucket."""
    bucket_keys = [*keys, "_stretch"]
    key_window = Window.partitionBy(*keys).orderBy("_stretch")
    previous_bucket_ends = (
        slots.groupBy(*bucket_keys)
        .agg(F.max("last_time").alias("_reach"))
        .withColumn("_reach", F.max("_reach").over(_preceding_rows(key_window)))
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("first_time")
    max_previous_end = F.greatest(
        "_reach", F.max("last_time").over(_preceding_rows(bucket_window))
    )
    is_new_session = F.isnull("_silence") | (F.col("_silence") > gap)
    return (
        join_groups(slots, previous_bucket_ends, bucket_keys)
        .withColumn(
            "_silence", F.unix_seconds("first_time") - F.unix_seconds(max_previous_end)
        )
        .withColumn(
            "_start",
            F.max(F.when(is_new_session, F.col("first_time"))).over(bucket_window),
        )
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
