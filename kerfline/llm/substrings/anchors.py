"""Select the suffixes that a sparse suffix array must index to find every long repeat.

A *window* is any ``length`` consecutive bytes of a text. Its *anchor* is the start of its
``depth``-byte substring with the smallest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003).
The choice depends only on the window, so equal windows have their anchors at the same offset, and
the suffixes there share a ``depth``-byte prefix. Adjacent windows usually share an anchor.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.functions.columns import let
from kerfline.llm.common.arrays import (
    SLICE_BYTES,
    RaggedArray,
    concat_ranges,
    run_bounds,
    sliding_reduce,
    sliding_hashes,
)
from kerfline.llm.common.documents import DOCUMENT_KEY

_POSITION_BITS = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """Anchors in a text buffer. Each covers ``windows`` consecutive windows from ``first``."""

    row: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` bytes, with an anchor density of about ``2 / (length - depth + 2)``."""

    length: int = 100
    depth: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.depth <= self.length:
            raise ValueError("the depth must be positive and no more than the length")

    def anchors(self, texts: RaggedArray) -> Anchors:
        """Return the anchors of all windows. Every text must contain at least one window."""
        hashes = sliding_hashes(texts.values, self.depth)
        sort_keys = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        starts = concat_ranges(texts.bounds[:-1], texts.lengths - self.length + 1)
        minima = sliding_reduce(
            sort_keys, self.length - self.depth + 1, np.minimum
        ).take(starts)
        runs = run_bounds(minima)
        positions = (minima[runs[:-1]] & _POSITION_BITS).astype(np.int64)
        first_starts = starts[runs[:-1]]
        rows = np.searchsorted(texts.bounds, first_starts, side="right") - 1
        return Anchors(rows, positions, hashes[positions], first_starts, np.diff(runs))


def split_into_chunks(texts: DataFrame, regions: Column, length: int) -> DataFrame:
    """Return bounded-size chunks covering the ``length``-byte windows that start in ``regions``.

    ``texts`` has the document key and ``text``; ``regions`` is an array of spans. Each chunk has
    the key, ``start`` and ``bytes``. Chunks overlap so that each window lies in exactly one.
    """

    def chunk_region(data: Column, region: Column) -> Column:
        end = F.least(region["end"], F.octet_length(data) - length + 1)
        starts = F.sequence(region["start"], end - 1, F.lit(SLICE_BYTES))

        def build_chunk(start: Column) -> Column:
            size = F.least(end - start, F.lit(SLICE_BYTES)) + length - 1
            return F.struct(start, F.substring(data, start + 1, size))

        return F.transform(
            F.when(region["start"] < end, starts).otherwise(F.array()), build_chunk
        )

    def chunk_text(data: Column) -> Column:
        return F.flatten(
            F.transform(regions, lambda region: chunk_region(data, region))
        )

    chunks = let(F.col("text").cast("binary"), chunk_text)
    texts = texts.filter(F.octet_length("text") >= length)
    return texts.select(*DOCUMENT_KEY, F.inline(chunks).alias("start", "bytes"))


def strings_at(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Return ``length`` bytes at each position, as strings that NumPy sorts lexicographically."""
    return sliding_window_view(data, length)[positions].view(f"S{length}").ravel()
