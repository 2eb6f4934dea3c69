"""Bloom filtering of unmatched rows before a shuffle join with a table too large to broadcast.

The table's join keys are hashed into a size-limited blocked Bloom filter (Putze, Sanders and
Singler, 2007): each key sets a few bits of one 64-bit word. The filter can produce false
positives, which the subsequent join resolves, but never false negatives.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.workspace import stage

_BITS_PER_KEY = 3

# The false positive rate is about 1% at the target load and about one in six at the maximum.
_KEYS_PER_WORD = 4
_MOST_KEYS_PER_WORD = 16

# Pack words into blocks, since each row of a broadcast table has several words of overhead.
_WORDS_PER_BLOCK = 64
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 64


class BloomSplit(NamedTuple):
    """The input rows, split into possible matches and definite non-matches."""

    possible: DataFrame
    unmatched: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], max_bytes: int
) -> BloomSplit:
    """Split ``rows`` without shuffling them, using a Bloom filter of at most ``max_bytes``.

    Key matching is null-safe. If ``table`` has too many rows for a filter of that size to be
    selective, every row is returned as ``possible``.
    """
    row_count = table.count()
    target_blocks = max(math.ceil(row_count / (_KEYS_PER_WORD * _WORDS_PER_BLOCK)), 1)
    num_blocks = min(target_blocks, max_bytes // _BLOCK_BYTES)
    if row_count >= num_blocks * _WORDS_PER_BLOCK * _MOST_KEYS_PER_WORD:
        return BloomSplit(rows, rows.limit(0))

    probe_hash, build_hash = key_hashes(rows, table, keys)
    bloom = stage(_build_bloom_filter(table, build_hash, num_blocks), "key-filter")
    block_index, word_index, mask = _bloom_address(probe_hash, num_blocks)
    joined = rows.join(F.broadcast(bloom), block_index == bloom["block"], "left")
    might_match = F.get(bloom["words"], word_index).bitwiseAND(mask).eqNullSafe(mask)
    return BloomSplit(
        joined.filter(might_match).select(rows["*"]),
        joined.filter(~might_match).select(rows["*"]),
    )


def key_hashes(one: DataFrame, other: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return a join key hash for each side, casting to common types so equal keys hash equally."""
    common_schema = one.select(*keys).union(other.select(*keys)).schema
    return [
        F.xxhash64(
            *[side[key].cast(field.dataType) for key, field in zip(keys, common_schema)]
        )
        for side in (one, other)
    ]


def _build_bloom_filter(
    table: DataFrame, key_hash: Column, num_blocks: int
) -> DataFrame:
    """Build the filter as ``(block, words)`` rows, omitting blocks with no bits set."""
    block_index, word_index, mask = _bloom_address(key_hash, num_blocks)
    word_indices = F.sequence(F.lit(0), F.lit(_WORDS_PER_BLOCK - 1))
    words = F.transform(
        word_indices, lambda i: F.coalesce(F.try_element_at("filled", i), F.lit(0))
    )
    return (
        table.groupBy(block_index.alias("block"), word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("filled")
        )
        .select("block", words.alias("words"))
    )


def _bloom_address(key_hash: Column, num_blocks: int) -> tuple[Column, Column, Column]:
    """Derive the block index, word index and bit mask from separate bit ranges of the hash."""
    *bit_hashes, word_hash, block_hash = (
        F.shiftrightunsigned(key_hash, 6 * n) for n in range(_BITS_PER_KEY + 2)
    )
    one = F.lit(1).cast("long")
    masks = (
        F.call_function("shiftleft", one, F.pmod(bit_hash, 64).cast("int"))
        for bit_hash in bit_hashes
    )
    return (
        block_hash % num_blocks,
        (word_hash % _WORDS_PER_BLOCK).cast("int"),
        reduce(_bitwise_or, masks),
    )


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)
