"""Min-max hash signatures, LSH banding, and detection of buckets shared by distinct texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common.arrays import (
    RaggedArray,
    frees_memory,
    find_representatives,
    mix_hashes,
    iter_text_slices,
)
from kerfline.llm.common.blocks import (
    BLOCK_SCHEMA,
    coalesce_arrays,
    sort_deterministically,
    pack,
    unpack,
)
from kerfline.llm.common.staging import shard_count
from kerfline.llm.similarity.shingles import Shingling

_MEMBERSHIP_DTYPE = np.dtype([("bucket", "<i8"), ("handle", "<i8")])
_MEMBERSHIP_BATCH_SIZE = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for finding near-duplicate texts.

    Two texts are similar if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Each band holds the minima or the maxima of ``band_size`` permutations. The band count is chosen
    so that a pair exactly at the threshold shares no band with probability at most ``miss_rate``.

    Using both minima and maxima (Ji et al., 2013) gives two bands for the hashing cost of one. Each
    value collides with probability equal to the similarity. The two are sampled without
    replacement, which lowers the variance, so the bound for independent bands still holds.
    """

    shingling: Shingling
    threshold: float
    band_size: int
    miss_rate: float
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction without float rounding error, for integer comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def bands(self) -> int:
        """The number of bands."""
        band_miss_rate = 1 - self.threshold**self.band_size
        min_bands = (
            math.log(self.miss_rate) / math.log(band_miss_rate) if band_miss_rate else 1
        )
        return 2 * math.ceil(min_bands / 2)

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Return min and max hashes, indexed by permutation and row. Rows must be non-empty."""
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        odd_hashes = (shingles.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        starts = shingles.bounds[:-1]
        permuted = np.empty_like(odd_hashes)
        multipliers = self._odd_numbers(self.bands * self.band_size // 2, np.uint32)
        signatures = np.empty((2, len(multipliers), len(starts)), np.uint32)
        for multiplier, minima, maxima in zip(multipliers, *signatures):
            np.multiply(odd_hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        return signatures

    def buckets(self, texts: pa.Array) -> np.ndarray:
        """Return the LSH bucket per band and text. Every text must have at least one shingle."""
        signatures = self.signatures(self.shingling.fingerprints(texts))
        banded = signatures.reshape(self.bands, self.band_size, len(texts))
        weights = self._odd_numbers(self.bands * self.band_size, np.uint64)
        return mix_hashes(
            (banded * weights.reshape(self.bands, -1, 1)).sum(axis=1)
        ).view(np.int64)

    def _odd_numbers(self, count: int, dtype: type) -> np.ndarray:
        seeds = np.random.SeedSequence([self.seed, np.dtype(dtype).itemsize])
        return seeds.generate_state(count, dtype) | dtype(1)


def find_shared_buckets(
    texts: DataFrame, num_texts: int, config: SimilarityConfig
) -> DataFrame:
    """Return the ``buckets`` that each handle shares with at least one other handle.

    ``texts`` has ``num_texts`` rows of ``(handle, text)``, where a handle is a hash of the text.
    Each batch of a million memberships sends only one representative per bucket to that bucket's
    shard. Members that collide within the batch are already known to share a bucket, so they are
    partitioned by handle instead. This avoids skew even if one bucket holds a third of all texts.
    """
    num_shards = shard_count(
        texts.sparkSession, num_texts * config.bands, _MEMBERSHIP_BATCH_SIZE
    )

    def iter_memberships(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            handles, first_indices = np.unique(
                batch["handle"].to_numpy(), return_index=True
            )
            distinct_texts = batch["text"].take(first_indices)
            for text_slice in iter_text_slices(distinct_texts):
                buckets = config.buckets(distinct_texts[text_slice])
                records = np.empty(buckets.shape, _MEMBERSHIP_DTYPE)
                records["bucket"], records["handle"] = buckets, handles[text_slice]
                yield records.ravel()

    @frees_memory
    def partition_memberships(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in coalesce_arrays(
            iter_memberships(batches), _MEMBERSHIP_BATCH_SIZE
        ):
            representatives, shared = _split_shared(records)
            for known_shared, subset, key in (
                (False, representatives, "bucket"),
                (True, shared, "handle"),
            ):
                blocks = pack(subset, subset[key], num_shards)
                yield blocks.append_column(
                    "known", pa.repeat(known_shared, len(blocks))
                )

    def collect_collisions(blocks: pa.Table) -> pa.Table:
        known_shared = blocks["known"].to_numpy()
        _, cross_batch_shared = _split_shared(
            unpack(blocks.filter(~known_shared), _MEMBERSHIP_DTYPE)
        )
        shared = np.concatenate(
            [cross_batch_shared, unpack(blocks.filter(known_shared), _MEMBERSHIP_DTYPE)]
        )
        return pa.table({name: shared[name] for name in _MEMBERSHIP_DTYPE.names})

    return (
        sort_deterministically(texts, "handle")
        .mapInArrow(partition_memberships, f"{BLOCK_SCHEMA}, known boolean")
        .groupBy("shard")
        .applyInArrow(collect_collisions, "bucket long, handle long")
        .groupBy("handle")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def _split_shared(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative per bucket, and all members of buckets with multiple handles."""
    representatives = find_representatives(records["bucket"])
    is_shared = np.zeros(len(records), bool)
    is_shared[
        representatives[records["handle"] != records["handle"][representatives]]
    ] = True
    is_representative = representatives == np.arange(len(records))
    return records.compress(is_representative), records.compress(
        is_shared[representatives]
    )
