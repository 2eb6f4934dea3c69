"""Tests for phrase search, proximity search and benchmark contamination detection."""

import random
import re

from kerfline.llm import plans
from kerfline.llm.decontamination import drop_contaminated, mark_contamination
from kerfline.llm.phrase_index import PhraseIndex
from kerfline.llm.sql import statement
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
    generate_sentence,
)

ITEMS_SCHEMA = "item_id long, text string"
PHRASES_SCHEMA = "phrase_id long, terms array<string>"


def test_phrase_search_with_frequent_terms_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    texts = [rng.choices("abc", k=40) for _ in range(20)]
    phrases = [rng.choices("abc", k=1 + i % 6) for i in range(30)] + [["a", "absent"]]
    PhraseIndex.build(
        make_corpus(spark, enumerate(map(" ".join, texts))), str(tmp_path / "index")
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    matches_df = index.find(
        spark.createDataFrame(list(enumerate(phrases)), PHRASES_SCHEMA)
    )
    expected = [
        (phrase_id, doc_id, start, start + len(phrase))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    assert_rows_equal(matches_df.drop("doc_hash"), expected)


def test_slop_matches_inserted_and_transposed_words(spark, tmp_path):
    texts = ["p q r s", "p q new r s", "q p r s", "p q too far off r s", "p q s"]
    documents_df = make_corpus(spark, enumerate(texts))
    index = PhraseIndex.build(documents_df, str(tmp_path / "index"))
    benchmark_df = spark.createDataFrame([(1, "p q r s")], ITEMS_SCHEMA)
    for slop, clean_ids in ((0, [1, 2, 3, 4]), (1, [3, 4])):
        clean_df = drop_contaminated(documents_df, benchmark_df, slop=slop, index=index)
        assert_rows_equal(clean_df, [(doc_id, texts[doc_id]) for doc_id in clean_ids])


def test_contamination_windows_short_items_and_tokenization(spark, no_broadcasts):
    items = [(10, "one two three four"), (9, "Édith"), (9, "x_y"), (None, "lost")]
    items += [(3, "?!"), (4, None)]
    texts = [
        "ONE, two-three\tfour; two three four",
        "édith x y ÉDITH",
        "one two lost",
        "two three",
    ]
    marked_df = mark_contamination(
        make_corpus(spark, enumerate(texts)),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        window_words=3,
    )
    assert_rows_equal(
        marked_df.drop("text"),
        [
            (0, 7, [(0, 7)], 7, [10], True),
            (1, 4, [(1, 4)], 3, [9], True),
            (2, 3, [(2, 3)], 1, [], True),
            (3, 2, [], 0, [], False),
        ],
    )


def test_handles_edge_cases_without_python_udfs(spark, written_plans, explain):
    suffix = " ".join(generate_sentence(3, 70_000).split()[-12:])
    benchmark_df = spark.createDataFrame(
        [(1, generate_sentence(1, 15)), (1, generate_sentence(1, 15)), (2, suffix)],
        ITEMS_SCHEMA,
    )
    marked_df = mark_contamination(make_edge_case_corpus(spark), benchmark_df)
    assert collect_edge_case_results(marked_df, "n_hit") == [
        15,
        15,
        0,
        15,
        0,
        0,
        0,
        0,
        0,
        12,
        0,
    ]
    assert collect_edge_case_results(marked_df, "n_words") == [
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
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*written_plans, explain(marked_df)])
    )


def test_benchmark_overlap_matches_sql_on_sample_data(spark, sample_dir):
    overlap_df = plans.benchmark_overlap(spark, sample_dir)
    assert not overlap_df.where("contaminated").isEmpty()
    assert_matches_sql(overlap_df, sample_dir, statement("benchmark_overlap"))
