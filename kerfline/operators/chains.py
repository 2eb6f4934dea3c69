"""Find roots of parent chains by pointer doubling: a chain of n edges takes about log2(n) joins."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.operators.joins import (
    BROADCAST_BYTES,
    fits_broadcast,
    join_groups,
    salted_join,
)
from kerfline.workspace import stage

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# Broadcast joins need no shuffle and are cheap, so several pointer jumps run in one Spark job.
_JUMPS_PER_BROADCAST = 3


def find_roots(edges: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Find the root of every distinct ``node`` in ``edges`` by following ``parent`` pointers.

    Returns ``node``, its ``root`` (the last node that exists), the ``depth`` below that root and
    whether the chain is ``broken``, meaning that the root references a missing parent. All three
    are null for a node that lies on a cycle or leads into one.
    """
    is_resolved = F.isnotnull("broken")
    edges = stage(edges.select("node", "parent"), "links")
    paths = active_paths = stage(_init_paths(edges), "walks")
    # A pointer jump adds no rows and only replaces node IDs, so one size check is enough.
    can_broadcast = fits_broadcast(paths, broadcast_bytes)
    resolved_batches, prev_pending_count = [], 0
    # Each jump resolves some node of every pending chain, so no progress means only cycles remain.
    while (pending_count := active_paths.filter(~is_resolved).count()) not in (
        0,
        prev_pending_count,
    ):
        resolved_batches.append(active_paths.filter(is_resolved))
        next_paths = active_paths.filter(~is_resolved)
        prev_pending_count = pending_count
        if can_broadcast:
            for _ in range(_JUMPS_PER_BROADCAST):
                next_paths = _extend_paths(next_paths, F.broadcast(paths), join_groups)
        else:
            next_paths = _extend_paths(next_paths, paths, salted_join)
        active_paths = stage(next_paths, "walks")
        paths = reduce(DataFrame.unionByName, resolved_batches, active_paths)
    return paths.select(
        "node",
        F.when(is_resolved, F.col("reached")).alias("root"),
        F.when(is_resolved, F.col("steps")).alias("depth"),
        "broken",
    )


def _init_paths(edges: DataFrame) -> DataFrame:
    """Create one path per node; ``broken`` stays null until the path reaches a root."""
    roots = edges.filter("parent IS NULL")
    nodes = edges.selectExpr("node AS parent", "true AS continues")
    children = salted_join(
        edges.filter("parent IS NOT NULL"), nodes, ["parent"], "left"
    )
    return children.unionByName(roots, allowMissingColumns=True).selectExpr(
        "node",
        "if(continues, parent, node) AS reached",
        "if(continues, 1L, 0L) AS steps",
        "if(continues, NULL, parent IS NOT NULL) AS broken",
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame, join: Join) -> DataFrame:
    """Perform one pointer jump: extend each path by the known path of its end node."""
    prefixes = paths.selectExpr("node", "reached AS via", "steps AS first_steps")
    return join(
        prefixes, known_paths.withColumnRenamed("node", "via"), ["via"]
    ).selectExpr("node", "reached", "first_steps + steps AS steps", "broken")
