"""NumPy and Arrow routines for the work inside tasks."""

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of this size, whose temporary arrays fit a processor's cache.
SLICE_BYTES = 256 * 1024

_MULTIPLIERS = np.random.SeedSequence(0).generate_state(34, np.uint64) | np.uint64(1)


class RaggedArray(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)


def frees_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Make a task return its freed memory to the system, which an idle worker would hold on to."""

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return run


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, end to end."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all ``keys`` stay the same."""
    edge = np.ones(len(keys[0]) + 1, bool)
    edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(edge)


def iter_slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive groups of the rows with these ``bounds``: each about ``size``, plus one row."""
    return (
        slice(*edges) for edges in pairwise(run_bounds(bounds[:-1] // size).tolist())
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """``slices`` of an array of strings or bytes."""
    return iter_slices(
        lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    )


def to_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of each string; null has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_array(data: RaggedArray) -> pa.Array:
    """The reverse of ``bytes_of``."""
    buffers = [
        None,
        pa.py_buffer(data.bounds.astype(np.int32)),
        pa.py_buffer(data.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(data.bounds) - 1, buffers)


def dictionary_encode_lists(pieces: pa.ListArray) -> tuple[RaggedArray, pa.Array]:
    """The non-empty strings of each list as codes, and the distinct strings that they stand for."""
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    coded = flat.filter(filled).dictionary_encode()
    bounds = lengths_to_bounds(filled)[
        lengths_to_bounds(pieces.value_lengths().fill_null(0).to_numpy())
    ]
    return RaggedArray(coded.indices.to_numpy(), bounds), coded.dictionary


def dictionary_encode_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """``coded_pieces`` of the words between ASCII white space, with A to Z in lower case."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def distinct_codes(codes: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """The distinct 32-bit codes of each row, and how often each occurs there."""
    tagged = np.sort(codes.rows << 32 | codes.values)
    runs = run_bounds(tagged)
    distinct = tagged[runs[:-1]]
    bounds = np.searchsorted(distinct, np.arange(len(codes.bounds)) << 32)
    return RaggedArray(distinct & 0xFFFFFFFF, bounds), np.diff(runs)


def find_representatives(keys: np.ndarray) -> np.ndarray:
    """For each 64-bit key the position of an equal one, the same for all that are equal.

    This is a hash table filled in bulk; keys that lose their slot to another try a new table.
    """
    found = np.empty(len(keys), np.int64)
    unsettled = np.arange(len(keys))
    while len(unsettled):
        keys, bits = mix_hashes(keys.view(np.uint64)), len(keys).bit_length() + 1
        slots = (keys >> np.uint64(64 - bits)).view(np.int64)
        table = np.empty(1 << bits, np.int32)
        table[slots] = np.arange(len(keys), dtype=np.int32)
        holders = table.take(slots)
        found[unsettled] = unsettled.take(holders)
        displaced = np.flatnonzero(keys.take(holders) != keys)
        unsettled = unsettled.take(displaced)
        keys = keys.take(displaced)
    return found


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, after which every bit depends on all of them."""
    mixed = hashes * _MULTIPLIERS[-1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIERS[-2]
    return mixed


def sliding_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive symbols."""
    multipliers = iter(_MULTIPLIERS)
    symbols = symbols.astype(np.uint64, copy=False)
    return mix_hashes(
        sliding_reduce(
            symbols, width, lambda left, right: left * next(multipliers) + right
        )
    )


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every ``width`` consecutive values, by doubling; the last halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
