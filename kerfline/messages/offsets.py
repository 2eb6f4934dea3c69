"""Offset gap audits, committed offsets and consumer lag.

Topic partitions can be heavily skewed, so they are processed in *blocks* of consecutive offsets.
Block size is bounded regardless of traffic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerfline.operators.joins import lookup
from kerfline.sources.offset_ranges import (
    PARTITION,
    OffsetRange,
    Offsets,
    collect_offsets,
)
from kerfline.workspace import stage

BLOCK_BITS = 14


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's ``resume_offset`` per partition: its latest commit, not its highest."""
    return commits.groupBy("consumer_group", *PARTITION).agg(
        _latest_committed_offset().alias("resume_offset")
    )


def get_group_offsets(commits: DataFrame, group: str) -> Offsets:
    """Collect the latest committed offset per partition for one consumer group."""
    return collect_offsets(
        commits.filter(F.col("consumer_group") == group), _latest_committed_offset()
    )


def offset_range_between(commits: DataFrame, behind: str, ahead: str) -> OffsetRange:
    """Return the offset range consumed by group ``ahead`` but not by group ``behind``."""
    return OffsetRange(
        get_group_offsets(commits, behind), get_group_offsets(commits, ahead)
    )


def audit_offsets(messages: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Report redeliveries, offset gaps and out-of-order producer timestamps per partition."""
    steps_sql = """zip_with(
        slice(entries, 1, size(entries) - 1), slice(entries, 2, size(entries)),
        (one, next) -> named_struct('skipped', next.msg_offset - one.msg_offset - 1,
                                    'reversed', next.msg_time < one.msg_time))"""
    block_stats = (
        _aggregate_offset_blocks(messages, block_bits)
        .withColumn("steps", F.expr(steps_sql))
        .selectExpr(
            *PARTITION,
            "deliveries",
            "size(entries) AS messages",
            "element_at(entries, 1) AS opening",
            "element_at(entries, -1) AS closing",
            "size(array_remove(steps.skipped, 0L)) AS gaps",
            "array_max(steps.skipped) AS largest_gap",
            "size(array_remove(steps.reversed, false)) AS reversals",
        )
    )
    prev_block_end = F.lag("closing").over(
        Window.partitionBy(*PARTITION).orderBy("opening.msg_offset")
    )
    boundary_gap = F.expr("coalesce(opening.msg_offset - before.msg_offset - 1, 0)")
    reversed_at_boundary = F.expr("opening.msg_time < before.msg_time")
    first = F.min("opening.msg_offset")
    last = F.max("closing.msg_offset")
    count = F.sum("messages")
    return (
        block_stats.withColumn("before", prev_block_end)
        .groupBy(*PARTITION)
        .agg(
            count.alias("message_count"),
            (F.sum("deliveries") - count).alias("redelivered"),
            first.alias("first_offset"),
            last.alias("last_offset"),
            (F.sum("gaps") + F.count_if(boundary_gap > 0)).alias("gap_count"),
            F.max(F.greatest("largest_gap", boundary_gap)).alias("largest_gap"),
            (last - first - count + 1).alias("missing_offsets"),
            (F.sum("reversals") + F.count_if(reversed_at_boundary)).alias(
                "time_reversals"
            ),
        )
    )


def consumer_lag(
    messages: DataFrame, commits: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return each consumer group's committed offset and lag for every partition of its topics.

    Groups are joined to whole blocks. Individual messages are scanned only in the block that
    contains the committed offset.
    """
    blocks = _aggregate_offset_blocks(messages, block_bits).selectExpr(
        "*",
        "element_at(entries, 1).msg_offset AS lowest",
        "element_at(entries, -1).msg_offset AS highest",
        "named_struct('count', size(entries), 'oldest', array_min(entries.msg_time)) AS whole",
    )
    committed = stage(get_committed_offsets(commits), "positions")
    # Add an empty placeholder block for each partition with a commit, as it may have no messages.
    blocks = blocks.unionByName(
        committed.select(*PARTITION).distinct(), allowMissingColumns=True
    )
    subscribed = lookup(
        blocks, committed.select("topic", "consumer_group").distinct(), ["topic"]
    )

    keys = ["consumer_group", *PARTITION]
    unread_times_sql = (
        "filter(entries, entry -> entry.msg_offset >= resume_offset).msg_time"
    )
    unread_sql = f"""CASE
        WHEN resume_offset IS NULL OR resume_offset <= lowest THEN whole
        WHEN resume_offset <= highest
            THEN named_struct('count', size({unread_times_sql}), 'oldest', array_min({unread_times_sql})) END"""
    return (
        lookup(subscribed, committed, keys, "left")
        .withColumn("unread", F.expr(unread_sql))
        .groupBy(*keys, "resume_offset")
        .agg(
            (F.max("highest") + 1).alias("end_offset"),
            F.zeroifnull(F.sum("unread.count")).alias("unread"),
            F.min("unread.oldest").alias("oldest_unread"),
        )
    )


def _latest_committed_offset() -> Column:
    return F.max_by("next_offset", F.struct("commit_time", "commit_id"))


def _aggregate_offset_blocks(messages: DataFrame, block_bits: int) -> DataFrame:
    """Count ``deliveries`` and collect sorted ``entries`` (up to ``2 ** block_bits``) per block."""
    entries = F.sort_array(F.collect_set(F.struct("msg_offset", "msg_time")))
    return messages.groupBy(
        *PARTITION, F.shiftright("msg_offset", block_bits).alias("block")
    ).agg(F.count("*").alias("deliveries"), entries.alias("entries"))
