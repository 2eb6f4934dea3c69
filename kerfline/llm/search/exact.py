"""Exact inner product search that scores queries against the rows in their cells, tile by tile."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerfline.llm.common.arrays import concat_ranges, run_bounds

# Target number of queries, and of candidate rows, per tile, regardless of cell size.
TILE_SIDE = 4096

_QUERY_BATCH_SIZE = 256
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` for rows with a non-null id and a finite, non-zero vector.

    Deduplicates by id, keeping the lexicographically largest vector.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_rows = embeddings.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, truncated or zero-padded to ``dimensions``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.minimum(vectors.value_lengths().to_numpy(), dimensions)
    values = vectors.values.to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(vectors.offsets.to_numpy()[:-1], lengths)
    ]
    return matrix


def brute_force_search(
    queries: DataFrame, rows: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Find the exact neighbours by running ``find_nearest_in_cells`` with all rows in one cell."""
    single_cell = {"cell": F.lit(0)}
    queries = queries.withColumns(single_cell)
    rows = rows.withColumns(single_cell)
    return find_nearest_in_cells(queries, rows, k, dimensions)


def find_nearest_in_cells(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    dimensions: int,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return each query's top ``k`` as ``(query_id, rank, vec_id, score)``, excluding self-matches.

    Both inputs have ``cell``, ``vec_id`` and ``embedding``; a query appears once per cell to search.
    Expects at most a few thousand cells, numbered from 0. Ties go to the smaller id.
    """
    query_blocks = _block_count(queries, tile_side)
    row_blocks = _block_count(rows, tile_side)

    def group_by_tile(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        block_counts = {"query_block": query_blocks, "row_block": row_blocks}
        return (
            df.select("cell", "vec_id", "embedding")
            .withColumn(hashed_col, F.pmod(F.hash("vec_id"), block_counts[hashed_col]))
            .withColumn(
                exploded_col,
                F.explode(F.sequence(F.lit(0), block_counts[exploded_col] - 1)),
            )
            .groupBy("cell", *block_counts)
        )

    def search_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        batches = (
            _find_top_k(tile_queries, tile_rows, k, dimensions)
            if len(tile_rows)
            else []
        )
        return pa.Table.from_batches(batches, _MATCH_SCHEMA)

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_tile(queries, "query_block", "row_block")
        .cogroup(group_by_tile(rows, "row_block", "query_block"))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _block_count(df: DataFrame, tile_side: int) -> Column:
    """Return an expression for the number of blocks that each cell of ``df`` is split into."""
    large_cells = (
        df.groupBy("cell").count().filter(F.col("count") > tile_side).collect()
    )
    block_counts = {cell: math.ceil(count / tile_side) for cell, count in large_cells}
    counts_sql = ", ".join(
        str(block_counts.get(cell, 1))
        for cell in range(max(block_counts, default=0) + 1)
    )
    return F.expr(f"coalesce(get(array({counts_sql}), cell), 1)")


def _find_top_k(
    queries: pa.Table, rows: pa.Table, k: int, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Select candidates by matrix multiplication, then rescore them in a fixed summation order.

    Rounding in a matrix product varies by position, which would make tie-breaking nondeterministic.
    """
    ids = rows["vec_id"].to_numpy()
    vectors = as_matrix(rows["embedding"], dimensions)
    tolerance = 4 * dimensions * np.finfo(np.float64).eps * np.abs(vectors).max()
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = as_matrix(batch["embedding"], dimensions)
        approx_scores = query_vectors @ vectors.T
        cutoffs = _top_k_lower_bound(approx_scores, k + 1) - tolerance * np.abs(
            query_vectors
        ).sum(axis=1)
        query_idx, row_idx = np.divmod(
            np.flatnonzero(approx_scores >= cutoffs[:, None]), len(ids)
        )
        is_not_self = query_ids[query_idx] != ids[row_idx]
        query_idx = query_idx[is_not_self]
        row_idx = row_idx[is_not_self]
        scores = np.zeros(len(query_idx))
        for query_components, row_components in zip(query_vectors.T, vectors.T):
            scores += query_components[query_idx] * row_components[row_idx]
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        query_bounds = run_bounds(query_idx)
        top_k = order[
            concat_ranges(query_bounds[:-1], np.minimum(np.diff(query_bounds), k))
        ]
        yield pa.record_batch(
            [query_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k]],
            _MATCH_SCHEMA,
        )


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's top ``k`` scores, or on all of them if there are fewer.

    Selecting among group maxima is nearly as tight as selecting among all scores, and much faster.
    """
    n_groups = min(scores.shape[1], 8 * k)
    grouped = scores[:, : scores.shape[1] // n_groups * n_groups].reshape(
        len(scores), -1, n_groups
    )
    kth = max(n_groups - k, 0)
    return np.partition(grouped.max(axis=1), kth, axis=1)[:, kth]
