"""Message volume by topic and key. These jobs count every delivery, including duplicates."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch tracks (this factor / min_fraction) keys, which bounds its error to min_fraction / 10.
_SKETCH_SIZE_FACTOR = 40


def frequent_keys(messages: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Return keys in at least ``min_fraction`` of their topic's keyed rows, with estimated counts.

    Each task emits one frequent-items sketch per topic, regardless of key cardinality. Keys down
    to 75% of ``min_fraction`` are also returned, so that sketch error cannot cause false negatives.
    """
    cutoff = 0.75 * min_fraction
    top_k = math.ceil(2 / min_fraction)
    max_tracked = math.ceil(_SKETCH_SIZE_FACTOR / min_fraction)
    return (
        messages.filter(F.isnotnull("msg_key"))
        .groupBy("topic")
        .agg(
            F.count("*").alias("keyed_rows"),
            F.expr(f"approx_top_k(hex(msg_key), {top_k}, {max_tracked})").alias(
                "leaders"
            ),
        )
        .select("*", F.inline("leaders").alias("hex_key", "approx_rows"))
        .filter(F.col("approx_rows") >= cutoff * F.col("keyed_rows"))
        .select(
            "topic", F.unhex("hex_key").alias("msg_key"), "keyed_rows", "approx_rows"
        )
    )
