"""Tests for line, paragraph and long-substring deduplication against brute-force references."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from kerfline.llm import plans
from kerfline.llm.substrings.anchors import Windows
from kerfline.llm.substrings.long_repeats import (
    remove_repeat_spans,
    find_repeats,
    remove_long_repeats,
)
from kerfline.llm.substrings.repeated_units import (
    PARAGRAPH_PATTERN,
    remove_repeated_units,
)
from kerfline.llm.substrings.suffix_index import SuffixIndex
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
    generate_sentence,
    read_table_rows,
)


def reference_deduplicate_substrings(
    rows: list[tuple], window_size: int
) -> list[tuple]:
    """Return (doc_id, removed spans, retained bytes) per document, using a set of all byte windows."""
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


def test_line_dedup_matches_reference_on_sample_data(spark, sample_dir):
    first_seen, expected = {}, []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        retained_text, removed_spans = "", []
        for line in re.finditer(r"[^\n]*\n?", text):
            dedup_key = " ".join(re.findall(r"[^\W_]+", line[0].lower()))
            position = (doc_id, line.start())
            if dedup_key and first_seen.setdefault(dedup_key, position) != position:
                removed_spans.append((*line.span(), *first_seen[dedup_key]))
            else:
                retained_text += line[0]
        expected.append((doc_id, removed_spans, retained_text))
    deduped_df = plans.repeated_lines_removed(spark, sample_dir)
    assert_rows_equal(deduped_df.select("doc_id", "removed", "text"), expected)


def test_removes_entire_duplicate_passage_of_short_lines(spark):
    lines = [f"Step {i:02}.\n" for i in range(40)]
    passage = "".join(lines)
    line_length = len(lines[0])
    texts = [passage, f"Intro\n{passage}Outro", passage]

    def build_expected_spans(offset: int) -> list[tuple]:
        return [
            (offset + start, offset + start + line_length, 0, start)
            for start in range(0, len(passage), line_length)
        ]

    assert_rows_equal(
        remove_repeated_units(make_corpus(spark, enumerate(texts))),
        [
            (0, passage, []),
            (1, "Intro\nOutro", build_expected_spans(6)),
            (2, "", build_expected_spans(0)),
        ],
    )


def test_deduplicates_single_character_lines_but_keeps_punctuation_only_lines(spark):
    texts = ["a\n\n}\nA!\n7", "7\n\n}\n---\na"]
    assert_rows_equal(
        remove_repeated_units(make_corpus(spark, enumerate(texts))),
        [
            (0, "a\n\n}\n7", [(5, 8, 0, 0)]),
            (1, "\n}\n---\n", [(0, 2, 0, 8), (9, 10, 0, 0)]),
        ],
    )


def test_paragraph_dedup_respects_priority_and_reports_original_offsets(spark):
    texts = [
        "é🙂\n\nOne two,\nthree.\n \n\nEnd",
        "one  TWO three\n\nEnd",
        "ONE two three",
    ]
    priority = F.when(F.col("doc_id") < 2, -F.col("doc_id"))
    deduped_df = remove_repeated_units(
        make_corpus(spark, enumerate(texts)), PARAGRAPH_PATTERN, 5, priority
    )
    assert_rows_equal(
        deduped_df,
        [
            (0, "é🙂\n\nEnd", [(4, 23, 1, 0)]),
            (1, texts[1], []),
            (2, "", [(0, 13, 1, 0)]),
        ],
    )


def test_line_dedup_handles_edge_cases(spark, no_broadcasts):
    texts = [text for _, text in EDGE_CASE_ROWS]
    deduped_df = remove_repeated_units(make_edge_case_corpus(spark))
    assert collect_edge_case_results(deduped_df, "text") == [
        *texts[:3],
        "",
        "",
        *texts[5:],
    ]


def test_substring_dedup_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    documents = read_table_rows(sample_dir, "documents", "doc_id", "text")
    for doc_id, spans, retained_bytes in reference_deduplicate_substrings(
        documents, 100
    ):
        num_removed_bytes = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(retained_bytes) + num_removed_bytes,
                num_removed_bytes,
                len(spans),
                digest,
            )
        )
    assert_rows_equal(plans.long_repeats_removed(spark, sample_dir), expected)


def test_index_merges_equal_sized_levels_and_preserves_matches(spark, tmp_path):
    rng = random.Random(0)
    index_dir = str(tmp_path / "index")
    texts = ["".join(rng.choices("aab\0é", k=rng.randrange(120))) for _ in range(66)]
    rows = list(enumerate([*texts, "z" * 11, "y" * 12, "x" * 13, "abc" * 200]))
    batches = [rows[start::7] for start in reversed(range(7))]
    index, level_sizes = (
        SuffixIndex.create(spark, index_dir, Windows(length=12, depth=7), 10_000),
        [],
    )
    for batch_id, batch in enumerate(batches):
        index = SuffixIndex(spark, index_dir) if batch_id == 4 else index
        index.add(make_corpus(spark, batch))
        level_sizes.append([level.documents for level in index.levels])
    assert level_sizes == [[10], [20], [20, 10], [40], [40, 10], [40, 20], [40, 20, 10]]
    assert len(list(tmp_path.glob("index/*/kind=level"))) == 3

    documents_df = make_corpus(spark, rows)
    for windows_per_shard in (8, 100_000):
        deduped_df = remove_repeat_spans(
            documents_df, find_repeats(documents_df, index, windows_per_shard)
        )
        assert_rows_equal(
            deduped_df.drop("text"), reference_deduplicate_substrings(rows, 12)
        )


def test_index_raises_when_creating_at_existing_path_or_opening_missing_index(
    spark, tmp_path
):
    with pytest.raises(FileExistsError):
        SuffixIndex.create(spark, str(tmp_path), Windows(), 0)
    with pytest.raises(FileNotFoundError):
        SuffixIndex(spark, str(tmp_path))


def test_removes_repeat_spanning_chunks_and_keeps_repeat_below_min_length(spark):
    long_text = generate_sentence(5, 50_000)
    min_length_text = "".join(map(str, range(10, 60)))
    rows = [
        (1, f"<{long_text}>{long_text}"),
        (2, min_length_text),
        (3, min_length_text[1:]),
        (4, f"é{min_length_text}é"),
    ]
    deduped_df = remove_long_repeats(make_corpus(spark, rows), batches=2)
    assert_rows_equal(
        deduped_df.drop("text"), reference_deduplicate_substrings(rows, 100)
    )


def test_substring_dedup_handles_edge_cases(spark, no_broadcasts):
    encoded_texts = [(text or "").encode() for _, text in EDGE_CASE_ROWS]
    retained_bytes = collect_edge_case_results(
        remove_long_repeats(make_edge_case_corpus(spark)), "kept"
    )
    assert retained_bytes == [*encoded_texts[:3], b"", b"", *encoded_texts[5:]]
