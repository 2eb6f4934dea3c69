"""Split texts into sets of overlapping shingles, each identified by a 64-bit fingerprint."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerfline.llm.common.arrays import (
    RaggedArray,
    lengths_to_bounds,
    to_ragged_bytes,
    dictionary_encode_words,
    concat_ranges,
    find_representatives,
    sliding_hashes,
    iter_text_slices,
)


def words(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace and hash each word, lowercasing only A to Z."""
    codes, vocabulary = dictionary_encode_words(texts)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return RaggedArray(hashes[codes.values], codes.bounds)


def characters(texts: pa.Array) -> RaggedArray:
    """Trim and lowercase each text, then encode each character as a positive integer."""
    texts = pc.utf8_lower(pc.ascii_trim_whitespace(texts.fill_null("")))
    utf32_bytes = to_ragged_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32_bytes, "<u4") + 1,
        lengths_to_bounds(pc.utf8_length(texts).to_numpy()),
    )


@dataclass(frozen=True)
class Shingling:
    """Shingles of ``width`` consecutive ``symbols``. Shorter texts yield one, empty texts none."""

    symbols: Callable[[pa.Array], RaggedArray]
    width: int

    def fingerprints(self, texts: pa.Array) -> RaggedArray:
        """Return the shingle fingerprints of each text in order, including duplicates."""
        symbols = self.symbols(texts)
        values, lengths = symbols.values, symbols.lengths
        padding = np.where(lengths > 0, np.maximum(self.width - lengths, 0), 0)
        if padding.any():
            values = np.insert(values, np.repeat(symbols.bounds[1:], padding), 0)
            lengths = lengths + padding
        counts = np.maximum(lengths - self.width + 1, 0)
        hashes = sliding_hashes(values, self.width)
        is_within_text = np.ones(len(values), bool)
        is_within_text[
            concat_ranges(lengths_to_bounds(lengths)[:-1] + counts, lengths - counts)
        ] = False
        return RaggedArray(
            hashes[is_within_text[: len(hashes)]], lengths_to_bounds(counts)
        )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as small integer codes local to this batch."""
        fingerprints = self.fingerprints(texts)
        codes = find_representatives(fingerprints.values)
        per_text_representatives = find_representatives(fingerprints.rows << 32 | codes)
        distinct_indices = np.flatnonzero(
            per_text_representatives == np.arange(len(codes))
        )
        return RaggedArray(
            codes.take(distinct_indices),
            np.searchsorted(distinct_indices, fingerprints.bounds),
        )

    def set_size(self, text: Column | str) -> Column:
        """Return the number of distinct shingles in a text."""

        @F.arrow_udf("long")
        def count_shingles(texts: pa.Array) -> pa.Array:
            sizes = np.zeros(len(texts), np.int64)
            for text_slice in iter_text_slices(texts):
                sizes[text_slice] = self.sets(texts[text_slice]).lengths
            return pa.array(sizes)

        return count_shingles(text)
