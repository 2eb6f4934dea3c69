"""Pack small fixed-width records into a few binary blocks per shard for shuffling and storage.

A 16-byte row costs Spark about as much as a 1,000-byte row. When each document yields dozens of
small records, packing them makes the shuffle several times cheaper.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerfline.llm.common.arrays import (
    RaggedArray,
    to_binary_array,
    to_ragged_bytes,
    run_bounds,
)

BLOCK_SCHEMA = "shard int, block binary"

_BLOCK_BYTES = 32 * 1024


def pack(records: np.ndarray, hashes: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Hash-partition records into ``BLOCK_SCHEMA`` rows, preserving order within each shard."""
    shard_ids = (
        (hashes.view(np.uint64) >> np.uint64(16)) % np.uint64(num_shards)
    ).astype(np.int64)
    packed_keys = np.sort(shard_ids << 32 | np.arange(len(records)))
    return build_blocks(records.take(packed_keys & 0xFFFFFFFF), packed_keys >> 32)


def build_blocks(records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Build ``BLOCK_SCHEMA`` rows from ``records`` that are already grouped by shard."""
    bounds = run_bounds(
        shard_ids, np.arange(len(records)) * records.itemsize // _BLOCK_BYTES
    )
    blocks = to_binary_array(
        RaggedArray(records.view(np.uint8), bounds * records.itemsize)
    )
    return pa.record_batch(
        {"shard": shard_ids[bounds[:-1]].astype(np.int32), "block": blocks}
    )


def unpack(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack ``BLOCK_SCHEMA`` rows into an array of records."""
    return to_ragged_bytes(blocks["block"].combine_chunks()).values.view(dtype)


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays to at least ``min_size`` elements; the last may be smaller."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= min_size:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def sort_deterministically(df: DataFrame, *keys: str) -> DataFrame:
    """Ensure that a task retried after executor loss sees its rows in the same order.

    A task's output per shard depends on which rows ``coalesce_arrays`` batches together, and some
    shards may already have read the first attempt. File scans preserve order; shuffles do not.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    return df.sortWithinPartitions(*keys) if re.search(r"\bExchange\b", plan) else df
