"""Approximate nearest neighbour search with exact reranking in each query's most probable cells.

The number of cells to probe depends on the data, so it is calibrated: brute-force search provides
ground truth for a sample of queries, and the search probes as many cells as that sample needs to
reach the target recall.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerfline.llm.common.arrays import lengths_to_bounds
from kerfline.llm.common.documents import DIGEST_COLUMNS, digest
from kerfline.llm.common.staging import staged_job
from kerfline.llm.search.exact import (
    as_matrix,
    brute_force_search,
    find_nearest_in_cells,
    get_valid_vectors,
)
from kerfline.llm.search.routing import Router, partition_graph, train_router
from kerfline.operators.joins import lookup
from kerfline.workspace import stage

SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 500
TARGET_RECALL = 0.95

_GRAPH_NEIGHBOURS = 10
_MIN_SAMPLES_PER_CELL = 32


class Calibration(NamedTuple):
    """The number of cells to probe and the recall measured at that setting."""

    probes: int
    recall: float


@staged_job
def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    calibration_queries: int = CALIBRATION_QUERIES,
) -> DataFrame:
    """Find each query's approximate top ``k`` rows by inner product, excluding its own id.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id``, the exact ``score`` and the search's ``measured_recall``. Ties
    go to the smaller id. The cells are learned from at most ``sample_rows`` rows and recall is
    measured on at most ``calibration_queries``, but every row is indexed and every query is run.

    Null ids, and vectors that are null, zero or have a null or non-finite component, are dropped.
    Shorter vectors are zero-padded. Rows are deduplicated by id. Empty inputs return no rows.
    """
    index = LearnedIndex.build(get_valid_vectors(embeddings), sample_rows).for_nearest(
        k
    )
    queries = stage(get_valid_vectors(queries), "queries")
    calibration = index.calibrate(
        _sample(queries, calibration_queries, seed=1), k, recall
    )
    neighbours = index.search(queries, k, calibration.probes)
    return neighbours.withColumn("measured_recall", F.lit(calibration.recall))


@dataclass(frozen=True)
class LearnedIndex:
    """A router, the indexed ``rows`` with their assigned ``cell``, and the size of each cell."""

    router: Router
    rows: DataFrame
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
    ) -> "LearnedIndex":
        """Build an index over the output of ``get_valid_vectors``.

        The cell count scales with the square root of the row count, limited by the sample size.
        """
        vectors = stage(vectors, "vectors")
        n_rows, dimensions = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        max_cells = min(n_rows, sample_rows) // _MIN_SAMPLES_PER_CELL
        n_cells = min(math.isqrt(n_rows) // 2, max_cells)
        if n_cells > 1:
            router = _learn_router(
                _sample(vectors, sample_rows, seed), dimensions, n_cells, seed
            )
        else:
            router = Router(np.zeros(((dimensions or 1) + 1, 1)))

        @F.arrow_udf("int")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                router.home_cells(as_matrix(embeddings, router.dimensions)), pa.int32()
            )

        rows = vectors.withColumn("cell", assign_cell("embedding"))
        rows = stage(rows.sortWithinPartitions("cell"), "cells")
        sizes = dict(rows.groupBy("cell").count().collect())
        return cls(
            router, rows, np.array([sizes.get(cell, 0) for cell in range(router.cells)])
        )

    def for_nearest(self, k: int) -> "LearnedIndex":
        """Return a view that prunes duplicate vectors without changing the top ``k`` results.

        Duplicates tie, and ties go to the smaller id, so only the first ``k + 1`` can be returned
        (one of them may be the query itself). Each task emits at most that many ids per vector.
        """
        dedup_key = ["cell", *DIGEST_COLUMNS]
        rows = self.rows.select("*", *digest("embedding"))
        cutoffs = (
            rows.withColumn(
                "copy",
                F.row_number().over(Window.partitionBy(dedup_key).orderBy("vec_id")),
            )
            .filter(F.col("copy") == k + 1)
            .select(*dedup_key, F.col("vec_id").alias("last_id"))
        )
        with_cutoffs = lookup(rows, stage(cutoffs, "cutoffs"), dedup_key, "left")
        eligible_rows = with_cutoffs.filter("last_id IS NULL OR vec_id <= last_id")
        return replace(self, rows=eligible_rows.select(self.rows.columns))

    def calibrate(self, sample: DataFrame, k: int, recall: float) -> Calibration:
        """Find the minimum probe count that reaches ``recall`` on a bounded query ``sample``."""
        ground_truth = brute_force_search(sample, self.rows, k, self.router.dimensions)
        ground_truth = self.rows.join(
            F.broadcast(stage(ground_truth, "truth")), "vec_id"
        )
        ground_truth = ground_truth.select("query_id", "cell").toArrow()
        if not len(ground_truth):
            return Calibration(1, 1.0)
        ids, vectors = _collect_vectors(sample, self.router.dimensions)
        cell_ranks = np.argsort(self.router.ranked_cells(vectors), axis=1) + 1
        query_idx = np.searchsorted(ids, ground_truth["query_id"].to_numpy())
        required_probes = cell_ranks[query_idx, ground_truth["cell"].to_numpy()]
        probes = int(np.quantile(required_probes, recall, method="higher"))
        return Calibration(probes, float(np.mean(required_probes <= probes)))

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Search each query's top ``probes`` cells, or more if needed to cover ``k`` other rows."""
        router, sizes = self.router, self.cell_sizes

        @F.arrow_udf("array<int>")
        def route(embeddings: pa.Array) -> pa.Array:
            ranked_cells = router.ranked_cells(as_matrix(embeddings, router.dimensions))
            ranked_sizes = sizes[ranked_cells]
            needs_more_rows = np.cumsum(ranked_sizes, axis=1) - ranked_sizes <= k
            probe_mask = ((np.arange(router.cells) < probes) | needs_more_rows) & (
                ranked_sizes > 0
            )
            bounds = lengths_to_bounds(probe_mask.sum(axis=1)).astype(np.int32)
            return pa.ListArray.from_arrays(
                bounds, ranked_cells[probe_mask].astype(np.int32)
            )

        routed = stage(queries.withColumn("cells", route("embedding")), "routes")
        routed = routed.withColumn("cell", F.explode("cells"))
        return find_nearest_in_cells(routed, self.rows, k, router.dimensions)


def _learn_router(
    sample: DataFrame, dimensions: int, n_cells: int, seed: int
) -> Router:
    ids, vectors = _collect_vectors(sample, dimensions)
    graph = brute_force_search(sample, sample, _GRAPH_NEIGHBOURS, dimensions)
    graph = graph.select("query_id", "vec_id").toArrow()
    edges = np.searchsorted(ids, [column.to_numpy() for column in graph.columns])
    assignments = partition_graph(vectors, edges, n_cells, np.random.default_rng(seed))
    return train_router(vectors, edges, assignments, n_cells)


def _sample(vectors: DataFrame, n_rows: int, seed: int) -> DataFrame:
    return stage(
        vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(n_rows), "sample"
    )


def _collect_vectors(
    sample: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    table = sample.toArrow().sort_by("vec_id")
    return table["vec_id"].to_numpy(), as_matrix(table["embedding"], dimensions)
