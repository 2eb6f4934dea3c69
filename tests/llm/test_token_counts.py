"""Tests for separator-based token counting, using files with known document boundaries."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerfline.llm.token_counts import count_tokens
from tests.comparison import assert_rows_equal

SEPARATOR_TOKEN_ID = 0x0102

# Two consecutive copies contain the separator's bytes, but not aligned to a token boundary.
LOOKALIKE_TOKEN_ID = 0x0201


def documents(spark, input_dir, **options):
    counts_df = count_tokens(spark, str(input_dir), SEPARATOR_TOKEN_ID, **options)
    return counts_df.withColumn(
        "file", F.url_decode(F.substring_index("file", "/", -1))
    )


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 5000)]
)
def test_token_counts_are_independent_of_block_size(
    spark, tmp_path, many_chunks, token_type, block_tokens
):
    lengths_by_file = {"a.bin": [0, 3, 0, 0, 6, 7, 400, 1], "b ü 100%.bin": [13, 6, 0]}
    expected = []
    for filename, lengths in lengths_by_file.items():
        tokens = []
        for doc_index, length in enumerate(lengths):
            expected.append((filename, doc_index, len(tokens), length, True))
            tokens += [LOOKALIKE_TOKEN_ID] * length + [SEPARATOR_TOKEN_ID]
        np.array(tokens, token_type).tofile(tmp_path / filename)
    counts_df = documents(
        spark, tmp_path, token_type=token_type, block_tokens=block_tokens
    )
    assert_rows_equal(counts_df, expected)


def test_handles_empty_and_truncated_files(spark, tmp_path):
    (tmp_path / "empty.bin").touch()
    assert documents(spark, tmp_path).collect() == []
    np.array([5] * 9, "<u2").tofile(tmp_path / "open.bin")
    (tmp_path / "torn.bin").write_bytes(
        np.array([5, SEPARATOR_TOKEN_ID, 5, 5, 5], "<u2").tobytes()[:-1]
    )
    assert_rows_equal(
        documents(spark, tmp_path, block_tokens=2),
        [
            ("open.bin", 0, 0, 9, False),
            ("torn.bin", 0, 0, 1, True),
            ("torn.bin", 1, 2, 2, False),
        ],
    )
