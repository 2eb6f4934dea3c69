"""Exact statistics from *histograms*: a row per group and distinct ``value``, with its ``weight``.

Sensor readings repeat heavily, so a histogram is far smaller than its input. A group is processed
in a single task only if its histogram is measured to be small; larger groups stay distributed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerfline.operators.group_sizes import dispatch_by_group_size
from kerfline.operators.joins import lookup
from kerfline.operators.ordering import with_running_aggregates
from kerfline.workspace import stage

VALUES_PER_TASK = 500_000


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count occurrences of each value per group, including null, and stage the result for reuse."""
    counts = df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("weight")
    )
    return stage(counts, "histogram")


def describe_histogram(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return the ``compute_moments`` statistics and exact, interpolated quantiles of each group.

    Null values are ignored. Passing ``{"median": 0.5}`` as ``quantiles`` adds a ``median`` column.
    """

    def describe_single_task(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        totals = {
            name: total.over(window) for name, total in _total_aggregates().items()
        }
        quantile_cols = [
            F.percentile("value", q, F.col("weight")).alias(n)
            for n, q in quantiles.items()
        ]
        return (
            df.withColumns(totals)
            .groupBy(*keys)
            .agg(*_moment_aggregates(), *quantile_cols)
        )

    def describe_distributed(df: DataFrame) -> DataFrame:
        ranked = with_running_aggregates(
            _with_totals(df, keys), keys, ["value"], _covered=(F.sum, "weight")
        )
        quantile_cols = [
            _quantile_by_rank(q).alias(name) for name, q in quantiles.items()
        ]
        return ranked.groupBy(*keys).agg(*_moment_aggregates(), *quantile_cols)

    non_null = counts.filter(F.isnotnull("value"))
    return dispatch_by_group_size(
        non_null,
        keys,
        F.count("*") > values_per_task,
        describe_single_task,
        describe_distributed,
    )


def compute_moments(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``size``, ``least``, ``greatest``, ``mean`` and ``deviation``.

    ``deviation`` is the sample standard deviation and is null for a single value. ``counts`` must
    not contain null values.
    """
    return _with_totals(counts, keys).groupBy(*keys).agg(*_moment_aggregates())


def _total_aggregates() -> dict[str, Column]:
    return {"_size": F.sum("weight"), "_sum": F.sum(F.col("value") * F.col("weight"))}


def _with_totals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = counts.groupBy(*keys).agg(
        *[total.alias(name) for name, total in _total_aggregates().items()]
    )
    return lookup(counts, stage(totals, "group-totals"), keys)


def _moment_aggregates() -> list[Column]:
    """Build the moment aggregates, mean-centered for numerical stability on large, close values."""
    sum_squares_sql = (
        "if(min(value) < max(value), sum(weight * pow(value - _sum / _size, 2)), 0)"
    )
    return [
        F.sum("weight").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.expr("least(greatest(min(_sum / _size), min(value)), max(value)) AS mean"),
        F.expr(f"sqrt(try_divide({sum_squares_sql}, sum(weight) - 1)) AS deviation"),
    ]


def _quantile_by_rank(quantile: float) -> Column:
    rank = (F.col("_size") - 1) * quantile
    lower, upper = (
        F.min(F.when(F.col("_covered") > round_fn(rank), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    fraction = F.min(rank - F.floor(rank))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
