"""Tests for passage deduplication against a brute-force reference. Inline texts are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from kerfline.llm import plans
from kerfline.llm.substrings.passages import Passages
from kerfline.llm.substrings.repeated_units import remove_repeated_units
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
    generate_sentence,
    read_table_rows,
)


def reference_deduplicate_passages(
    rows: list[tuple], size: int, min_characters: int = 1
) -> list[tuple]:
    """Return (doc_id, deduplicated text, removed spans) per document, using a dict of all passages."""
    first_seen, results = {}, []
    for doc_id, text in rows:
        matches = list(
            re.finditer(r"[\W_]*([^\W_]+)(?:[\W_]*\Z|[\W_]*[\0- ]|[\W_]*)", text)
        )
        words = [match[1].lower() for match in matches]
        removed_spans = []
        for i, match in enumerate(matches[: max(len(matches) - size + 1, 1)]):
            dedup_key = " ".join(words[i : i + size])
            position = (doc_id, match.start())
            if (
                len(dedup_key) >= min_characters
                and first_seen.setdefault(dedup_key, position) != position
            ):
                end = matches[i : i + size][-1].end()
                if removed_spans and removed_spans[-1][1] > match.start():
                    removed_spans[-1] = (
                        removed_spans[-1][0],
                        end,
                        *removed_spans[-1][2:],
                    )
                else:
                    removed_spans.append((match.start(), end, *first_seen[dedup_key]))
        for start, end, *_ in reversed(removed_spans):
            text = text[:start] + text[end:]
        results.append((doc_id, text, removed_spans))
    return results


def test_removes_passages_across_line_breaks_and_keeps_short_boilerplate(
    spark, tmp_path
):
    passage = generate_sentence(1, 50)
    footer = "\nAll rights reserved"
    wrapped = passage.lower().replace(" ", "\n")
    one_word_short = passage.split(" ", 1)[1]
    texts = [
        f"One {passage} two{footer}",
        f"Three {passage} (four){footer}",
        f"é🙂\n{wrapped}",
        f"Five {one_word_short} six{footer}",
        generate_sentence(2, 80) + footer,
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    passage_length = len(passage)
    assert_rows_equal(
        plans.repeated_passages_removed(spark, str(tmp_path)),
        [
            (0, 0, 0, [], texts[0]),
            (
                1,
                1,
                passage_length + 1,
                [(6, 7 + passage_length, 0, 4)],
                f"Three (four){footer}",
            ),
            (2, 1, passage_length, [(3, 3 + passage_length, 0, 4)], "é🙂\n"),
            (3, 0, 0, [], texts[3]),
            (4, 0, 0, [], texts[4]),
        ],
    )


def test_passage_dedup_matches_reference_on_sample_data(spark, sample_dir):
    expected = reference_deduplicate_passages(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    deduped_df = plans.repeated_passages_removed(spark, sample_dir)
    assert_rows_equal(deduped_df.select("doc_id", "text", "removed"), expected)


@pytest.mark.parametrize("size, min_characters", [(1, 1), (7, 1), (7, 16), (20, 1)])
def test_finds_all_duplicates_in_spliced_periodic_and_short_texts(
    spark, size, min_characters
):
    rng = random.Random(size)
    words = ["ab", "BA", "é", "É", "𝒜"]
    separators = [" ", " ", "\n", ", (", "-", "🙂 "]
    source_words = [rng.choice(words) + rng.choice(separators) for _ in range(900)]

    def generate_spliced_text() -> str:
        starts = rng.choices(range(len(source_words)), k=rng.randrange(4))
        return "".join(
            word
            for start in starts
            for word in source_words[start : start + rng.randrange(40)]
        )

    texts = [
        *(generate_spliced_text() for _ in range(60)),
        "".join(source_words),
        "x " * 70,
        "y z w " * 30,
    ]
    rows = list(enumerate([*texts, "Hi there", "...", "(hi, THERE!)", "...", "hi"]))
    deduped_df = remove_repeated_units(
        make_corpus(spark, rows), Passages(size), min_characters
    )
    assert_rows_equal(
        deduped_df, reference_deduplicate_passages(rows, size, min_characters)
    )


def test_duplicate_rows_use_minimum_priority_value(spark):
    rows = [
        (0, "a b c d", None),
        (1, "e b c d", "z"),
        (2, "B C D f", "a"),
        (2, "B C D f", None),
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    )
    deduped_df = remove_repeated_units(
        documents_df, Passages(3), priority=F.col("source")
    )
    assert_rows_equal(
        deduped_df.drop("source"),
        [
            (0, "a ", [(2, 7, 2, 0)]),
            (1, "e ", [(2, 7, 2, 0)]),
            *[(2, "B C D f", [])] * 2,
        ],
    )


def test_removes_duplicate_passage_after_invalid_utf8(spark):
    # The invalid byte is synthetic test data.
    rows = [(0, b"a b c"), (1, b"x \xff a b c y")]
    documents_df = spark.createDataFrame(rows, "doc_id long, text binary")
    documents_df = documents_df.withColumn("text", F.col("text").cast("string"))
    assert_rows_equal(
        remove_repeated_units(documents_df, Passages(3)),
        [(0, "a b c", []), (1, "x � y", [(4, 10, 0, 0)])],
    )


def test_corpus_without_words_is_unchanged(spark):
    rows = list(enumerate(["", "", "---\n", "---\n", None]))
    deduped_df = remove_repeated_units(make_corpus(spark, rows), Passages())
    assert_rows_equal(deduped_df, [(*row, []) for row in rows])


def test_passage_dedup_handles_edge_cases(spark, no_broadcasts):
    texts = [text for _, text in EDGE_CASE_ROWS]
    deduped_df = remove_repeated_units(make_edge_case_corpus(spark), Passages())
    assert collect_edge_case_results(deduped_df, "text") == [
        *texts[:3],
        "",
        "",
        *texts[5:],
    ]
