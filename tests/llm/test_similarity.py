"""Tests for MinHash signatures, union-find, and document and line near-dedup against brute force."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from kerfline.llm import plans
from kerfline.llm.similarity.groups import later_copies
from kerfline.llm.similarity.lines import (
    LINE_SIMILARITY,
    dedup_lines,
    drop_similar_lines,
)
from kerfline.llm.similarity.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    word_similarity,
)
from kerfline.llm.similarity.union_find import connected_components
from kerfline.llm.sql import statement
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_random_words,
    make_edge_case_corpus,
    collect_edge_case_results,
    generate_sentence,
    reference_connected_components,
)


def brute_force_groups(sequences: dict, shingle_size: int, threshold: str) -> dict:
    """Map each key to the first key in its group, using exact all-pairs Jaccard similarity of shingles."""
    shingles = {
        key: {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        for key, tokens in sequences.items()
    }
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if len(shingles[a] & shingles[b])
        >= Fraction(threshold) * len(shingles[a] | shingles[b])
    )
    return reference_connected_components(shingles, edges)


def test_min_and_max_hashes_are_unbiased_and_reduce_variance_when_combined():
    rule = word_similarity(shingle_words=1, band_size=20)
    texts = pa.array(["a b c", "b c d"])
    min_matches, max_matches = (
        hashes[:, 0] == hashes[:, 1]
        for hashes in rule.signatures(rule.shingling.fingerprints(texts))
    )
    assert 2 * len(min_matches) == rule.bands * rule.band_size
    assert [min_matches.mean(), max_matches.mean()] == pytest.approx(
        [0.5, 0.5], abs=0.02
    )
    assert np.var(min_matches * 0.5 + max_matches * 0.5) < 0.8 * np.var(min_matches) / 2


@pytest.mark.parametrize(
    "rule", [LINE_SIMILARITY, word_similarity(), word_similarity(3, 0.85)]
)
def test_lsh_band_count_meets_target_miss_rate(rule):
    assert (1 - rule.threshold**rule.band_size) ** rule.bands <= rule.miss_rate


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *[(999, leaf) for leaf in range(200, 260)],
        *[(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)],
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_groups_near_threshold_match_brute_force_with_small_tiles(spark):
    texts = [
        replace_random_words(generate_sentence(seed % 3, 70), seed, seed % 4)
        for seed in range(150)
    ]
    for seed in range(25):
        texts.append(replace_random_words(texts[-1], seed, 1))
    expected = brute_force_groups(dict(enumerate(map(str.split, texts))), 3, "0.85")
    texts_df = spark.createDataFrame(list(enumerate(texts)), "place long, text string")
    duplicates_df = later_copies(texts_df, word_similarity(3, 0.85), side_bytes=10_000)
    assert_rows_equal(
        duplicates_df,
        [(position, root) for position, root in expected.items() if position != root],
    )
    assert 10 < len(set(expected.values())) < 100


def test_large_exact_and_near_duplicate_clusters_form_one_group_each(
    spark, no_broadcasts
):
    texts = [f"{generate_sentence(1, 60)} {i}" for i in range(3_000)] + [
        generate_sentence(2, 60)
    ] * 3_000
    group_sizes_df = (
        group_near_duplicates(make_corpus(spark, enumerate(texts)))
        .groupBy("component_id")
        .count()
    )
    assert_rows_equal(group_sizes_df, [(0, 3_000), (3_000, 3_000)])


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    def make_numbered_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    texts = [
        make_numbered_text("a", 22),
        make_numbered_text("a", 19),
        make_numbered_text("b", 21),
        make_numbered_text("b", 18),
    ]
    texts += ["Two  Words", "two\twords\n", "two", "É", "é"]
    groups_df = group_near_duplicates(
        make_corpus(spark, enumerate(texts)), word_similarity(3, 0.85)
    )
    assert_rows_equal(
        groups_df.select("doc_id", "n_shingles", "component_id"),
        zip(range(9), [20, 17, 19, 16, 1, 1, 1, 1, 1], [0, 0, 2, 3, 4, 4, 6, 7, 8]),
    )


def test_near_duplicate_groups_match_sql_on_sample_data(spark, sample_dir):
    groups_df = plans.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups_df, sample_dir, statement("near_duplicate_groups"))


def test_near_dedup_handles_edge_cases(spark):
    groups_df = group_near_duplicates(make_edge_case_corpus(spark))
    assert collect_edge_case_results(groups_df, "component_id") == [
        1,
        1,
        1,
        1,
        1,
        None,
        3,
        4,
        5,
        6,
        -7,
    ]
    assert (
        collect_edge_case_results(groups_df, "kept")
        == [True] * 3 + [False] * 2 + [True] * 6
    )
    assert collect_edge_case_results(groups_df, "n_shingles")[4:] == [
        56,
        0,
        0,
        0,
        0,
        69_996,
        1,
    ]
    deduped_df = drop_near_duplicates(make_edge_case_corpus(spark)).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduped_df, EDGE_CASE_ROWS[1:3] + EDGE_CASE_ROWS[5:])


def test_line_dedup_matches_brute_force(spark, no_broadcasts):
    rng = random.Random(1)

    def generate_line() -> str:
        variant = replace_random_words(
            generate_sentence(rng.randrange(12), 25),
            rng.randrange(50),
            rng.randrange(3),
        )
        return rng.choice(
            [variant, variant, f" {variant.title()}\r", "", "Ok", "ok ", "Oh"]
        )

    documents = [[generate_line() for _ in range(6)] for _ in range(50)]
    normalized_lines = {
        (doc_id, line_number): text.strip().lower()
        for doc_id, lines in enumerate(documents)
        for line_number, text in enumerate(lines)
        if text
    }
    groups = brute_force_groups(normalized_lines, 8, "0.8")
    duplicates = {position for position, root in groups.items() if position != root}
    expected = [
        (
            doc_id,
            "\n".join(
                text
                for line_number, text in enumerate(lines)
                if (doc_id, line_number) not in duplicates
            ),
            [
                line_number
                for line_number in range(len(lines))
                if (doc_id, line_number) in duplicates
            ],
        )
        for doc_id, lines in enumerate(documents)
    ]
    assert_rows_equal(
        dedup_lines(make_corpus(spark, enumerate(map("\n".join, documents)))), expected
    )


def test_line_dedup_handles_edge_cases(spark):
    texts = [text for _, text in EDGE_CASE_ROWS]
    assert collect_edge_case_results(
        dedup_lines(make_edge_case_corpus(spark)), "text"
    ) == [*texts[:3], "", "", *texts[5:]]
    deduped_df = drop_similar_lines(make_edge_case_corpus(spark)).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduped_df, EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[5:])
