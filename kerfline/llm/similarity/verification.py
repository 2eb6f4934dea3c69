"""Exact Jaccard verification within tiles: groups of texts that fit in one task's memory.

A tile contains *probes* and *targets*. Pairs are compared in memory and never materialized as rows.
A tile emits only the edges that merge components, so it has fewer output edges than texts.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common.arrays import (
    RaggedArray,
    lengths_to_bounds,
    frees_memory,
    run_bounds,
    iter_slices,
)
from kerfline.llm.similarity.minhash import SimilarityConfig

# Approximate bytes of text per side of a tile. Each text counts as at least _MIN_TEXT_BYTES.
SIDE_BYTES = 256 * 1024
_MIN_TEXT_BYTES = 2048


def text_weight(text_column: str) -> Column:
    """Return the number of bytes a text counts towards the ``SIDE_BYTES`` budget."""
    return F.greatest(F.octet_length(text_column), F.lit(_MIN_TEXT_BYTES))


def verify_candidates(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges between components to connect each probe to all its similar targets.

    ``assignments`` has rows of ``(tile, probe, node, component)``; ``texts`` has each node's
    ``text``.
    """

    @frees_memory
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            shingle_sets = config.shingling.sets(tiles["text"])
            edges = list(
                _find_similar_pairs(tiles, shingle_sets, config.exact_threshold)
            )
            src, dst = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"one": src, "other": dst})

    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        assignments.join(texts.select("node", "text"), "node")
        .select("tile", "probe", "component", "text")
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "probe")
        .mapInArrow(verify_partition, "one long, other long")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches without splitting any tile."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = run_bounds(batch["tile"].to_numpy())[:-1]
        text_bounds = lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())
        for tile_slice in iter_slices(text_bounds[starts]):
            yield batch[starts[tile_slice.start] : starts[tile_slice.stop]]
        remainder = batch[starts[-1] :]
    if remainder is not None:
        yield remainder


def _find_similar_pairs(
    tiles: pa.RecordBatch, shingle_sets: RaggedArray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Compare each probe with all targets in its tile. Targets must be sorted before probes."""
    sizes = shingle_sets.lengths
    components = tiles["component"].to_numpy().copy()
    bounds = run_bounds(tiles["tile"].to_numpy())
    probe_counts = np.add.reduceat(
        tiles["probe"].cast(pa.int64()).to_numpy(), bounds[:-1]
    )
    in_probe = np.zeros(shingle_sets.values.max() + 1, np.int32)
    for start, end, num_probes in zip(
        bounds[:-1].tolist(), bounds[1:].tolist(), probe_counts.tolist()
    ):
        targets = slice(start, end - num_probes)
        tile_components = components[start:end]
        target_shingles = shingle_sets.values[
            shingle_sets.bounds[start] : shingle_sets.bounds[targets.stop]
        ]
        target_offsets = shingle_sets.bounds[targets] - shingle_sets.bounds[start]
        for probe in range(targets.stop, end):
            is_unconnected = components[targets] != components[probe]
            if not is_unconnected.any():
                continue
            probe_shingles = shingle_sets.values[
                shingle_sets.bounds[probe] : shingle_sets.bounds[probe + 1]
            ]
            in_probe[probe_shingles] = 1
            intersection_sizes = np.add.reduceat(
                in_probe.take(target_shingles), target_offsets
            )
            in_probe[probe_shingles] = 0
            union_sizes = sizes[targets] + sizes[probe] - intersection_sizes
            is_similar = (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
            for target_component in set(
                components[targets][is_similar & is_unconnected].tolist()
            ):
                yield components[probe], target_component
                tile_components[tile_components == target_component] = components[probe]
