"""Language-independent, document-level text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerfline.llm.common.arrays import (
    RaggedArray,
    lengths_to_bounds,
    to_ragged_bytes,
    dictionary_encode_lists,
    dictionary_encode_words,
    distinct_codes,
    iter_text_slices,
)

STATISTICS = (
    "bytes",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "exclamation_share",
    "punctuation_share",
    "words",
    "word_length",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "line_length",
    "distinct_line_share",
    "finished_line_share",
)

# Byte categories. Non-ASCII bytes count as lowercase letters, and unlisted bytes as symbols.
_BYTE_KINDS = {
    "symbol": b"",
    "small": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "exclamation": b"!?",
    "punctuation": b".,;:'\"()-",
}
_SENTENCE_ENDS = b".!?\"'"


def text_statistics(text: Column | str) -> Column:
    """Return the ``STATISTICS`` as a struct of doubles. All are 0 for null or empty text."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        matrix = np.zeros((len(STATISTICS), len(texts)))
        for batch in iter_text_slices(texts):
            stats = (
                _compute_byte_statistics(texts[batch])
                | _compute_word_statistics(texts[batch])
                | _compute_line_statistics(texts[batch])
            )
            matrix[:, batch] = [stats[name] for name in STATISTICS]
        return pa.StructArray.from_arrays(list(matrix), STATISTICS)

    return compute_statistics(text)


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes = to_ragged_bytes(texts)
    byte_to_kind = np.zeros(256, np.int64)
    for kind, byte_values in enumerate(_BYTE_KINDS.values()):
        byte_to_kind[list(byte_values)] = kind
    flat_idx = byte_to_kind.take(text_bytes.values) * len(texts) + text_bytes.rows
    histogram = np.bincount(flat_idx, minlength=len(_BYTE_KINDS) * len(texts)).reshape(
        -1, len(texts)
    )
    counts = dict(zip(_BYTE_KINDS, histogram))
    letter_counts = counts["small"] + counts["capital"]
    return {
        "bytes": text_bytes.lengths,
        "letter_share": _ratio(letter_counts, text_bytes.lengths),
        "capital_share": _ratio(counts["capital"], letter_counts),
        **{
            f"{kind}_share": _ratio(counts[kind], text_bytes.lengths)
            for kind in ("digit", "symbol", "exclamation", "punctuation")
        },
    }


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, vocabulary = dictionary_encode_words(texts)
    distinct_words, word_counts = distinct_codes(words)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_words.rows, word_counts)
    repeats_previous = np.diff(words.rows << 32 | words.values, prepend=-1) == 0
    return {
        "words": words.lengths,
        "word_length": _mean(to_ragged_bytes(vocabulary).lengths[words.values], words),
        "distinct_word_share": _ratio(distinct_words.lengths, words.lengths),
        "top_word_share": _ratio(top_word_counts, words.lengths),
        "doubled_word_share": _mean(repeats_previous, words),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, vocabulary = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    trimmed = to_ragged_bytes(pc.ascii_rtrim_whitespace(vocabulary))
    ends_sentence = trimmed.lengths > 0
    last_bytes = trimmed.values[trimmed.bounds[1:][ends_sentence] - 1]
    ends_sentence[ends_sentence] = np.isin(last_bytes, list(_SENTENCE_ENDS))
    return {
        "line_length": _mean(trimmed.lengths[lines.values], lines),
        "distinct_line_share": _ratio(distinct_codes(lines)[0].lengths, lines.lengths),
        "finished_line_share": _mean(ends_sentence[lines.values], lines),
    }


def _mean(values: np.ndarray, segments: RaggedArray) -> np.ndarray:
    return _ratio(np.diff(lengths_to_bounds(values)[segments.bounds]), segments.lengths)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
