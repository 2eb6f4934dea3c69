"""Sigma clipping: iteratively remove values far from their group's mean until convergence."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.functions.columns import let
from kerfline.operators.evaluation import with_column_once
from kerfline.operators.group_sizes import dispatch_by_group_size
from kerfline.operators.histograms import VALUES_PER_TASK, compute_moments
from kerfline.operators.joins import join_groups, lookup
from kerfline.workspace import stage

_STATS_SCHEMA = (
    "struct<passes: int, kept: bigint, least: double, greatest: double, "
    "mean: double, deviation: double>"
)


def sigma_clip(
    counts: DataFrame,
    keys: Sequence[str],
    sigmas: float,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Clip each group of a histogram without null values at ``sigmas`` sample standard deviations.

    Returns each group's original ``size``, the number of values ``kept``, the number of ``passes``
    that removed outliers, and the final ``mean`` and ``deviation`` (0 for a single value).

    A group of up to ``values_per_task`` distinct values runs all its passes in a single task.
    Larger groups stay distributed and take one Spark job per pass.
    """
    single_task_fn = partial(_clip_single_task, keys=keys, sigmas=sigmas)
    distributed_fn = partial(_clip_distributed, keys=keys, sigmas=sigmas)
    return dispatch_by_group_size(
        counts, keys, F.count("*") > values_per_task, single_task_fn, distributed_fn
    )


def _clip_single_task(
    counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    # Spark copies the state on every iteration, so store the inlier range instead of the values.
    def run_pass(state: Column, _: Column) -> Column:
        min_value = state["least"]
        max_value = state["greatest"]

        def is_inlier(value: Column) -> Column:
            within_threshold = (
                F.abs(value - state["mean"]) <= sigmas * state["deviation"]
            )
            return within_threshold & value.between(min_value, max_value)

        inliers = F.filter("entries", lambda entry: is_inlier(entry["value"]))
        next_state = let(
            inliers, lambda entries: _compute_stats(entries, state["passes"] + 1)
        )
        return F.when(is_inlier(min_value) & is_inlier(max_value), state).otherwise(
            next_state
        )

    groups = counts.groupBy(*keys).agg(
        F.sum("weight").alias("size"),
        F.sort_array(F.collect_list(F.struct("value", "weight"))).alias("entries"),
    )
    # Every pass but the last removes an entry, so one iteration per entry is enough.
    final_state = F.aggregate(
        "entries", _compute_stats(F.col("entries"), F.lit(0)), run_pass
    )
    return with_column_once(groups, "last", final_state).select(
        *keys, "size", "last.kept", "last.passes", "last.mean", "last.deviation"
    )


def _compute_stats(entries: Column, passes: Column) -> Column:
    def weighted_sum(term: Callable[[Column], Column | int]) -> Column:
        return F.aggregate(
            entries,
            F.lit(0.0),
            lambda acc, entry: acc + entry["weight"] * term(entry["value"]),
        )

    def build_stats(mean: Column) -> Column:
        sum_squares = weighted_sum(lambda x: (x - mean) ** 2)
        stddev = F.sqrt(sum_squares / F.greatest(count - 1, F.lit(1)))
        return F.struct(passes, count, min_value, max_value, mean, stddev).cast(
            _STATS_SCHEMA
        )

    count = weighted_sum(lambda _: 1)
    min_value, max_value = (F.element_at(entries, index)["value"] for index in (1, -1))
    return let(
        F.least(F.greatest(weighted_sum(lambda x: x) / count, min_value), max_value),
        build_stats,
    )


def _clip_distributed(
    counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    sizes = counts.groupBy(*keys).agg(F.sum("weight").alias("size"))
    threshold = sigmas * F.col("deviation")
    has_outliers = F.expr("greatest(greatest - mean, mean - least)") > threshold
    converged = []
    while True:
        state = stage(
            compute_moments(counts, keys).fillna(0.0, ["deviation"]), "clipping-state"
        )
        converged.append(
            state.filter(~has_outliers).withColumn("passes", F.lit(len(converged)))
        )
        unconverged = state.filter(has_outliers)
        if unconverged.isEmpty():
            break
        inliers = lookup(counts, unconverged, keys).filter(
            F.expr("abs(value - mean)") <= threshold
        )
        counts = stage(inliers.select(*keys, "value", "weight"), "clipping-values")
    final_stats = reduce(DataFrame.unionByName, converged).select(
        *keys, F.col("size").alias("kept"), "passes", "mean", "deviation"
    )
    return join_groups(sizes, final_stats, keys)
