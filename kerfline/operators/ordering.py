"""Skew-resistant row numbering and running aggregates.

A window sends each group to one task, which fails when a single machine or file holds a third of
the data. Here the rows are range-partitioned into *chunks* of about equal size instead, so a hot
key spans many tasks. Each chunk is processed independently, and only a one-row summary per chunk
and group is propagated to later chunks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerfline.operators.joins import join_groups
from kerfline.workspace import cached, stage

CHUNK_ID = "_chunk"
CHUNK_POSITION = "_place"

Aggregate = Callable[[str], Column]


def sort_into_chunks(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ``rows`` and add ``CHUNK_ID`` and ``CHUNK_POSITION`` (consecutive within a chunk).

    Rows that tie on ``order_by`` share a chunk, so the sort key should be nearly unique. The
    result is staged because range boundaries are sampled and would change on recomputation.
    """
    with cached(rows):
        ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        id_cols = {
            CHUNK_ID: F.spark_partition_id(),
            CHUNK_POSITION: F.monotonically_increasing_id(),
        }
        return stage(ordered.withColumns(id_cols), "chunks")


def with_position(
    chunks: DataFrame,
    output_col: str,
    within: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a zero-based row number to sorted chunks, restarting for each ``within`` group.

    ``within`` must be the leading sort columns. If ``size`` is given, a column of that name holds
    the group's row count.
    """
    chunk_stats = chunks.groupBy(CHUNK_ID, *within).agg(
        F.min(CHUNK_POSITION).alias("_first"), F.count("*").alias("_rows")
    )
    group_window = Window.partitionBy(*within)
    preceding_count = F.sum("_rows").over(group_window.orderBy(CHUNK_ID)) - F.col(
        "_rows"
    )
    size_cols = [F.sum("_rows").over(group_window).alias(size)] if size else []
    offsets = chunk_stats.select(
        CHUNK_ID,
        *within,
        (preceding_count - F.col("_first")).alias(output_col),
        *size_cols,
    )
    # Ungrouped offsets have one row per chunk, so broadcast them. Grouped offsets are staged so
    # that Spark picks the join strategy from the file size.
    offsets = stage(offsets, "shifts") if within else F.broadcast(offsets)
    joined = join_groups(chunks, offsets, [CHUNK_ID, *within])
    return joined.withColumn(output_col, F.col(output_col) + F.col(CHUNK_POSITION))


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a zero-based row number in ``order_by`` order, globally or ``within`` each group."""
    chunks = sort_into_chunks(rows, [*within, *order_by])
    return with_position(chunks, output_col, within, size).drop(
        CHUNK_ID, CHUNK_POSITION
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: tuple[Aggregate, str],
) -> DataFrame:
    """Add running aggregates over each key's rows, up to and including the current row.

    ``total=(F.sum, "amount")`` adds a column ``total``. An aggregate must be able to merge its own
    partial results, like ``sum``, ``min`` and ``max``, and each needs a separate input column.
    """
    chunks = sort_into_chunks(rows, [*keys, *order_by])
    partial_aggs = chunks.groupBy(CHUNK_ID, *keys).agg(
        *[agg_fn(column).alias(column) for agg_fn, column in aggregates.values()]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(CHUNK_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = partial_aggs.withColumns(
        {
            column: agg_fn(column).over(preceding_window)
            for agg_fn, column in aggregates.values()
        }
    )
    # A seed row has a null position, so it sorts first and initializes its chunk's aggregates.
    running_window = (
        Window.partitionBy(CHUNK_ID, *keys)
        .orderBy(CHUNK_POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        name: agg_fn(column).over(running_window)
        for name, (agg_fn, column) in aggregates.items()
    }
    return (
        chunks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(running_cols)
        .filter(F.isnotnull(CHUNK_POSITION))
        .drop(CHUNK_ID, CHUNK_POSITION)
    )


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Join the n-th row of ``left`` to the n-th row of ``right``, dropping unmatched rows.

    Returns ``within``, the shared ``pair_index`` and the rows as structs ``left`` and ``right``.
    """

    def tag_side(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(
            F.lit(side).alias("_side"), *within, *order_by, F.struct("*").alias(side)
        )

    combined = tag_side(left, "left").unionByName(
        tag_side(right, "right"), allowMissingColumns=True
    )
    numbered = number_rows(combined, order_by, "pair_index", ["_side", *within])
    join_keys = [*within, "pair_index"]
    left_rows, right_rows = (
        numbered.filter(F.col("_side") == side).select(*join_keys, side)
        for side in ("left", "right")
    )
    return left_rows.join(right_rows, join_keys)
