"""Deduplication by key, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` values for each key; nulls sort lowest."""
    value_cols = [name for name in rows.columns if name not in (*keys, *version)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*version, *value_cols)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*rows.columns)
