"""Tests for tiled exact k-NN search, learned partitioning and approximate search recall."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerfline.llm import plans
from kerfline.llm.search.exact import find_nearest_in_cells
from kerfline.llm.search.learned_index import LearnedIndex, nearest_neighbours
from kerfline.llm.search.routing import (
    MAX_IMBALANCE,
    normalize_vectors,
    partition_graph,
    train_router,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import read_table_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    return normalize_vectors(
        centroids[rng.integers(40, size=count)] + rng.normal(0, 0.3, (count, 16))
    )


def brute_force_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    ranked_ids = np.argsort(
        -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
    ).tolist()
    return [vec_id for vec_id in ranked_ids[: k + 1] if vec_id != query_id][:k]


def recall(results: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in brute_force_neighbours(vectors, query_id, k)
    }
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_tiled_search_returns_exact_ranking_with_tied_scores(spark):
    vectors = generate_clustered_vectors(150) * np.linspace(0.5, 2, 150)[:, None]
    vectors[::3] = vectors[149]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    vectors_df = vectors_df.withColumn("cell", F.lit(2))
    neighbours_df = find_nearest_in_cells(
        vectors_df, vectors_df, k=7, dimensions=16, tile_side=40
    )
    expected = [
        (query_id, rank, vec_id, float(vectors[query_id] @ vectors[vec_id]))
        for query_id in range(150)
        for rank, vec_id in enumerate(brute_force_neighbours(vectors, query_id, 7), 1)
    ]
    assert_rows_equal(neighbours_df, expected)


def test_graph_partition_is_balanced_and_learnable_with_low_edge_cut():
    vectors = generate_clustered_vectors(2000)
    edges = np.array(
        [
            (src, dst)
            for src in range(2000)
            for dst in brute_force_neighbours(vectors, src, 10)
        ]
    ).T
    cell_ids = partition_graph(vectors, edges, 10, np.random.default_rng(0))
    assert np.bincount(cell_ids).max() <= math.ceil(MAX_IMBALANCE * 200)
    assert np.mean(cell_ids[edges[0]] == cell_ids[edges[1]]) > 0.85
    assert (
        np.mean(
            train_router(vectors, edges, cell_ids, 10).home_cells(vectors) == cell_ids
        )
        > 0.85
    )


def test_few_probes_give_high_recall_on_clustered_data_larger_than_training_sample(
    spark,
):
    vectors = generate_clustered_vectors(4000)
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index = LearnedIndex.build(vectors_df, sample_rows=1000)
    calibration = index.calibrate(vectors_df.filter("vec_id < 200"), k=10, recall=0.95)
    assert (
        index.cell_sizes.sum() == 4000 and calibration.probes <= index.router.cells / 5
    )
    results = index.search(
        vectors_df.filter("vec_id >= 3700"), 10, calibration.probes
    ).collect()
    assert recall(results, vectors, range(3700, 4000), 10) >= 0.9


def test_pruning_excess_duplicate_vectors_preserves_results(spark):
    vectors = generate_clustered_vectors(300)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index = LearnedIndex.build(vectors_df)
    pruned_index = index.for_nearest(5)
    assert pruned_index.rows.count() == 200 + 6
    expected = [tuple(row) for row in index.search(vectors_df, 5, probes=2).collect()]
    assert_rows_equal(pruned_index.search(vectors_df, 5, probes=2), expected)


def test_recall_and_scores_on_sample_data(spark, sample_dir):
    embedding_rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    vectors = np.array([embedding for _, embedding in embedding_rows])
    results = plans.embedding_neighbours(spark, sample_dir).collect()
    assert recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.9
    expected_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(expected_scores, abs=1e-12)


def test_excludes_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, [-1.0, 2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [1.0]), *enumerate(invalid_vectors, 4)], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.withColumns({"cell": F.lit("own"), "score": F.lit("own")})
    assert_rows_equal(
        nearest_neighbours(vectors_df, vectors_df, k=5).drop("measured_recall"),
        [
            (1, 1, 2, 3.0),
            (1, 2, 3, 3.0),
            (2, 1, 1, 3.0),
            (2, 2, 3, -3.0),
            (3, 1, 1, 3.0),
            (3, 2, 2, -3.0),
        ],
    )
