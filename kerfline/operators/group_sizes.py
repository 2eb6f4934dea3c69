"""Route each group to a single-task or distributed implementation based on its size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from kerfline.operators.joins import lookup
from kerfline.workspace import stage

Transform = Callable[[DataFrame], DataFrame]


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    is_large: Column,
    single_task_fn: Transform,
    distributed_fn: Transform,
) -> DataFrame:
    """Union the results of ``single_task_fn`` on small groups and ``distributed_fn`` on large ones.

    ``is_large`` is an aggregate over a group. ``df`` is read several times, so stage it first.
    """
    large_keys = (
        df.groupBy(*keys).agg(is_large.alias("_large")).filter("_large").select(*keys)
    )
    if large_keys.isEmpty():
        return single_task_fn(df)
    large_keys = stage(large_keys, "large-groups")
    small_results = single_task_fn(lookup(df, large_keys, keys, "left_anti"))
    return small_results.unionByName(
        distributed_fn(lookup(df, large_keys, keys, "left_semi"))
    )
