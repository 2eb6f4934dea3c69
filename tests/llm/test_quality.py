"""Tests for text statistics, rule ensembles and the quality classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerfline.llm import plans
from kerfline.llm.quality.classifier import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from kerfline.llm.quality.rules import fit_rule_ensemble
from kerfline.llm.quality.statistics import text_statistics
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
    generate_sentence,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text in all caps with excessive exclamation marks."""
    return generate_sentence(seed, 20 + seed % 90).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    documents_df = make_corpus(
        spark,
        [
            (n, generate_sentence(n, 20 + n) if n % 3 else generate_low_quality_text(n))
            for n in range(90)
        ],
    )
    labels = [(n, int(n % 3 > 0)) for n in range(90)]
    invalid_labels = [(None, 1), (1, None), (2, 7), (500, 0), labels[0]]
    return train_quality_model(
        documents_df, spark.createDataFrame(labels + invalid_labels, LABELS_SCHEMA)
    )


def test_computes_statistics_for_short_null_and_empty_text(spark):
    documents_df = make_corpus(
        spark, [(1, "Go go 12!\nab #\nab #"), (2, None), (3, "")]
    )
    text_stats, null_stats, empty_stats = (
        row[0].asDict()
        for row in documents_df.select(text_statistics("text")).collect()
    )
    assert text_stats == pytest.approx(
        {
            "bytes": 19,
            "letter_share": 8 / 19,
            "capital_share": 1 / 8,
            "digit_share": 2 / 19,
            "symbol_share": 2 / 19,
            "exclamation_share": 1 / 19,
            "punctuation_share": 0,
            "words": 7,
            "word_length": 13 / 7,
            "distinct_word_share": 4 / 7,
            "top_word_share": 2 / 7,
            "doubled_word_share": 1 / 7,
            "line_length": 17 / 3,
            "distinct_line_share": 2 / 3,
            "finished_line_share": 1 / 3,
        }
    )
    assert set(null_stats.values()) == set(empty_stats.values()) == {0}


def test_compiled_rules_capture_feature_interaction_on_held_out_rows(spark):
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 0] > 0.4) & (features[:, 1] < 0.5)) | (features[:, 2] > 0.9)
    rules = fit_rule_ensemble(
        dict(zip("abcd", features[:3000].T)), labels[:3000].astype(float)
    )
    held_out_df = spark.createDataFrame(features[3000:].tolist(), list("abcd"))
    scores = np.array(
        held_out_df.select(rules.probability(F.struct("*"))).collect()
    ).ravel()
    assert np.mean((scores >= 0.5) == labels[3000:]) > 0.98
    assert len(rules.weights) < 40 and " and " in str(rules)


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    scores = plans.quality_scores(spark, sample_dir).collect()
    assert len(scores) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    for label in (0, 1):
        held_out = (row for row in scores if row.held_out)
        predictions = [
            row.predicted for row in held_out if labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_scores_edge_case_rows_independently(spark, model):
    documents_df = make_edge_case_corpus(spark).withColumn("score", F.lit("old"))
    scores = collect_edge_case_results(score_quality(documents_df, model), "score")
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1] == scores[3] > 0.5
        and scores[5] == scores[6] == scores[7]
    )


def test_drops_low_quality_documents(spark, model):
    documents_df = make_corpus(
        spark, [(1, generate_low_quality_text(1000)), (2, generate_sentence(1000, 80))]
    )
    assert drop_low_quality(documents_df, model).collect() == [
        (2, generate_sentence(1000, 80))
    ]


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = make_corpus(spark, [])
    default_model = train_quality_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(empty_df, default_model).collect() == []
    assert score_quality(make_corpus(spark, [(1, "a")]), default_model).collect() == [
        (1, "a", 0.5, 1)
    ]
