"""Tests for source mixing: water-filling budget allocation and seeded resampling."""

from collections import Counter

import pytest

from kerfline.llm import plans
from kerfline.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import make_edge_case_corpus, collect_edge_case_results

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def documents(spark):
    sources = ["a"] * 2 + ["b"] * 10 + ["c"] * 60 + [None] * 28
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def sum_taken_by_source(plan_rows: list) -> Counter:
    return sum((Counter({row.source: row.taken}) for row in plan_rows), Counter())


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = spark.createDataFrame(
        [(s,) for s in ("b", None, "B", "é", "a10", "a9")], ["source"]
    )
    weights = dict(cyclic_weights(sources_df, (5, 2, 1)).collect())
    assert weights == {"B": 5, "a10": 2, "a9": 1, "b": 5, "é": 2, None: 1}


def test_redistributes_excess_budget_from_capped_sources(
    documents, many_chunks, no_broadcasts
):
    plan_rows = plan_mix(documents, cyclic_weights(documents, (5, 2, 1, 1))).collect()
    targets = {"a": 60, "b": 300, "c": 320, None: 320}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert sum_taken_by_source(plan_rows) == targets
    assert {row.copies for row in plan_rows if row.source is None} == {1, 2}


def test_sampling_depends_on_seed_but_not_partitioning(spark, documents):
    weights_df = spark.createDataFrame(
        [("c", 1.0), ("c", 1.0), (None, 1.0), ("a", None)], WEIGHTS_SCHEMA
    )
    baseline, repartitioned, reseeded = (
        sorted(
            mix_sources(df, weights_df, 1200, seed=seed)
            .select("doc_id", "epoch")
            .collect()
        )
        for df, seed in ((documents, 0), (documents.repartition(3), 0), (documents, 1))
    )
    assert baseline == repartitioned != reseeded
    assert Counter(epoch for _, epoch in baseline) == {0: 88, 1: 32}


def test_oversized_budget_saturates_all_edge_case_sources(spark):
    edge_cases_df = make_edge_case_corpus(spark)
    plan_df = plan_mix(
        edge_cases_df, cyclic_weights(edge_cases_df, (1,)), budget_words=1e9
    )
    assert collect_edge_case_results(plan_df, "size") == [
        60,
        60,
        60,
        60,
        60,
        0,
        0,
        0,
        0,
        70_000,
        1,
    ]
    assert collect_edge_case_results(plan_df, "copies") == [
        3,
        3,
        3,
        3,
        3,
        0,
        0,
        0,
        0,
        3,
        3,
    ]
    assert collect_edge_case_results(plan_df, "source_size")[:4] == [
        180,
        180,
        180,
        70_121,
    ]


def test_redistributes_weight_of_source_without_words(spark):
    documents_df = spark.createDataFrame(
        [(1, "", "a"), (2, "x y", "b")], ["doc_id", "text", "source"]
    )
    plan_df = plan_mix(documents_df, cyclic_weights(documents_df, (5, 1))).select(
        "source", "target", "taken"
    )
    assert sorted(plan_df.collect()) == [("a", 0, 0), ("b", 2, 2)]


def test_source_totals_are_within_half_a_document_of_target(spark, sample_dir):
    plan_rows = plans.source_mix(spark, sample_dir).collect()
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))
    for source, sampled_words in sum_taken_by_source(plan_rows).items():
        max_doc_size = max(row.size for row in plan_rows if row.source == source)
        assert abs(sampled_words - targets[source]) <= max_doc_size / 2
    assert all(row.taken <= 3 * row.size for row in plan_rows)
