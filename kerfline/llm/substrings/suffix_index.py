"""An incremental corpus index made of a logarithmic number of sparse suffix arrays.

A *level* is the suffix array of one or more batches: their anchor suffixes in lexicographic order,
truncated to ``depth`` bytes and sharded by that prefix. Each new batch gets its own suffix array,
which is compared with every level, shard by shard, to find suffixes with identical prefixes. It is
then merged with levels of similar or smaller size (Bentley and Saxe, 1980). After n batches there
are O(log n) levels, and each suffix has been rewritten O(log n) times.

A duplicate suffix is recorded as a match instead of being inserted again. A passage that appears
in a third of all documents is therefore indexed only once and causes no shard skew.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline import storage
from kerfline.llm.common.arrays import (
    to_ragged_bytes,
    frees_memory,
    run_bounds,
    mix_hashes,
    iter_text_slices,
)
from kerfline.llm.common.blocks import (
    BLOCK_SCHEMA,
    build_blocks,
    coalesce_arrays,
    sort_deterministically,
    pack,
    unpack,
)
from kerfline.llm.common.documents import DOCUMENT_KEY, document_key
from kerfline.llm.common.spans import span
from kerfline.llm.common.staging import eager_shuffle_cleanup, shard_count
from kerfline.llm.substrings.anchors import Windows, split_into_chunks, strings_at

_SUFFIX_BATCH_SIZE = 400_000
_MATCH_SCHEMA = "doc_rank long, start int, end int"

# An existing level is merged into the new one if it has at most this many times as many documents.
_MERGE_SIZE_RATIO = 1.5

# Shuffled blocks are tagged with their level number or one of these sentinel values.
_NEW, _MATCHED = -1, -2


class Level(NamedTuple):
    """The suffix array written when batch ``name`` was added, and its document count."""

    name: str
    documents: int


class SuffixIndex:
    """A single-writer suffix index stored in ``folder``. A failed ``add`` leaves it unchanged.

    Merged levels are deleted only if this instance wrote them. Levels from earlier runs are kept.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._manifest = storage.read_json(spark, _manifest_path(folder))
        if self._manifest is None:
            raise FileNotFoundError(f"there is no suffix index in {folder}")
        self.windows = Windows(**self._manifest["windows"])
        self._written_here: set[str] = set()

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, windows: Windows, expected_bytes: int
    ) -> "SuffixIndex":
        """Create an empty index with enough shards for a corpus of up to ``expected_bytes``."""
        if storage.exists(spark, folder):
            raise FileExistsError(folder)
        expected_suffixes = 2 * expected_bytes // (windows.length - windows.depth + 2)
        num_shards = shard_count(spark, expected_suffixes, _SUFFIX_BATCH_SIZE)
        manifest = {
            "windows": asdict(windows),
            "shards": num_shards,
            "levels": [],
            "batches": [],
        }
        storage.write_json(spark, _manifest_path(folder), manifest)
        return cls(spark, folder)

    @property
    def levels(self) -> list[Level]:
        """The current levels, largest first."""
        return [Level(*level) for level in self._manifest["levels"]]

    def matches(self) -> DataFrame:
        """Return spans of window start offsets, by ``doc_rank``, covering every repeated window."""
        paths = [self._path(name, "matches") for name in self._manifest["batches"]]
        return self._read(paths, _MATCH_SCHEMA)

    def add(self, batch: DataFrame) -> None:
        """Index a batch of documents, recording matches within it and against earlier batches."""
        doc_count, levels = batch.count(), self.levels
        if not doc_count:
            return
        merge_start = len(levels)
        while (
            merge_start
            and levels[merge_start - 1].documents <= _MERGE_SIZE_RATIO * doc_count
        ):
            merge_start -= 1
            doc_count += levels[merge_start].documents

        name = f"batch-{uuid.uuid4().hex}"
        level_dfs = [
            self._read([self._path(level.name, "level")], BLOCK_SCHEMA).withColumn(
                "level", F.lit(level_id)
            )
            for level_id, level in enumerate(levels)
        ]
        new_runs = _build_sorted_runs(batch, self.windows, self._manifest["shards"])
        result = _scan_and_merge(
            reduce(DataFrame.unionByName, level_dfs, new_runs),
            self.windows,
            merge_start,
        )
        with eager_shuffle_cleanup(self.spark):
            result.write.partitionBy("kind").parquet(
                f"{self.folder}/{name}", compression="zstd"
            )

        manifest = self._manifest | {
            "levels": [*levels[:merge_start], Level(name, doc_count)],
            "batches": [*self._manifest["batches"], name],
        }
        storage.write_json(self.spark, _manifest_path(self.folder), manifest)
        self._manifest = manifest
        self._written_here.add(name)
        for merged_name in self._written_here & {
            level.name for level in levels[merge_start:]
        }:
            storage.remove(self.spark, self._path(merged_name, "level"))

    def _path(self, batch_name: str, kind: str) -> str:
        return f"{self.folder}/{batch_name}/kind={kind}"

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        existing_paths = [path for path in paths if storage.exists(self.spark, path)]
        return self.spark.read.schema(schema).parquet(*existing_paths)


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest.json"


def _suffix_dtype(windows: Windows) -> np.dtype:
    """Return the suffix record dtype: prefix, document and the span of window starts it anchors."""
    return np.dtype(
        [
            ("prefix", f"S{windows.depth}"),
            ("doc_rank", "<i8"),
            ("start", "<i4"),
            ("end", "<i4"),
        ]
    )


def _build_sorted_runs(
    batch: DataFrame, windows: Windows, num_shards: int
) -> DataFrame:
    """Build sorted runs of a batch's suffixes, resolving matches in each run before the shuffle."""
    suffix_dtype = _suffix_dtype(windows)
    hashed_dtype = np.dtype([("suffix", suffix_dtype), ("hash", "<u8")])

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunks in (
            rows[part] for rows in batches for part in iter_text_slices(rows["bytes"])
        ):
            texts = to_ragged_bytes(chunks["bytes"])
            anchors = windows.anchors(texts)
            records = np.empty(len(anchors.row), hashed_dtype)
            records["hash"], suffixes = anchors.hash, records["suffix"]
            suffixes["prefix"] = strings_at(
                texts.values, anchors.position, windows.depth
            )
            suffixes["doc_rank"] = chunks["doc_rank"].to_numpy()[anchors.row]
            offsets = chunks["start"].to_numpy() - texts.bounds[:-1]
            suffixes["start"] = anchors.first + offsets[anchors.row]
            suffixes["end"] = suffixes["start"] + anchors.windows
            yield records

    @frees_memory
    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in coalesce_arrays(extract_suffixes(batches), _SUFFIX_BATCH_SIZE):
            order, is_duplicate = _suffix_order(records["suffix"]["prefix"])
            matches = _merge_adjacent_matches(records["suffix"][is_duplicate])
            for level_id, blocks in (
                (
                    _NEW,
                    pack(records["suffix"][order], records["hash"][order], num_shards),
                ),
                (
                    _MATCHED,
                    pack(
                        matches,
                        mix_hashes(matches["doc_rank"].astype(np.uint64)),
                        num_shards,
                    ),
                ),
            ):
                yield blocks.append_column(
                    "level", pa.repeat(np.int32(level_id), len(blocks))
                )

    full_text_spans = F.array(span(F.lit(0), F.octet_length("text")))
    chunks = split_into_chunks(
        batch.select(*document_key(), "text"), full_text_spans, windows.length
    )
    chunks = sort_deterministically(chunks, *DOCUMENT_KEY, "start")
    return chunks.drop("doc_hash").mapInArrow(
        sort_partition, f"{BLOCK_SCHEMA}, level int"
    )


def _scan_and_merge(blocks: DataFrame, windows: Windows, merge_start: int) -> DataFrame:
    """Match the new batch against all levels and merge it with those from ``merge_start`` onward.

    Returns rows of kind "matches" for the matches and of kind "level" for the merged level.
    """
    suffix_dtype = _suffix_dtype(windows)

    def process_shard(rows: pa.Table) -> pa.Table:
        level_ids = rows["level"].to_numpy()
        new_suffixes = unpack(rows.filter(level_ids == _NEW), suffix_dtype)
        order, is_duplicate = _suffix_order(new_suffixes["prefix"])
        matches = [
            unpack(rows.filter(level_ids == _MATCHED), suffix_dtype),
            new_suffixes[is_duplicate],
        ]
        new_suffixes = new_suffixes[order]
        levels_to_merge = []
        for level_id in np.unique(level_ids[level_ids >= 0]):
            level = _merge_sorted_runs(
                [unpack(rows.filter(level_ids == level_id), suffix_dtype)]
            )
            indices = np.searchsorted(level["prefix"], new_suffixes["prefix"]).clip(
                max=len(level) - 1
            )
            is_match = level["prefix"][indices] == new_suffixes["prefix"]
            matches += [new_suffixes[is_match], level[indices[is_match]]]
            new_suffixes = new_suffixes[~is_match]
            if level_id >= merge_start:
                levels_to_merge.append(level)

        merged, matches = _merge_sorted_runs(
            [*levels_to_merge, new_suffixes]
        ), np.concatenate(matches)
        outputs = {
            "level": pa.table(
                build_blocks(merged, np.full(len(merged), rows["shard"][0].as_py()))
            ),
            "matches": pa.table(
                {name: matches[name] for name in suffix_dtype.names[1:]}
            ),
        }
        return pa.concat_tables(
            [
                out.append_column("kind", pa.repeat(kind, len(out)))
                for kind, out in outputs.items()
            ],
            promote_options="default",
        )

    return blocks.groupBy("shard").applyInArrow(
        process_shard, f"{BLOCK_SCHEMA}, kind string, {_MATCH_SCHEMA}"
    )


def _suffix_order(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct prefix, in sorted order, and a mask of non-unique prefixes."""
    order = np.argsort(np.ascontiguousarray(prefixes), kind="stable")
    bounds = run_bounds(prefixes[order])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    return order[bounds[:-1]], is_duplicate


def _merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs of suffixes, relying on the stable sort to detect and merge the runs."""
    suffixes = np.concatenate(runs)
    return suffixes.take(
        np.argsort(np.ascontiguousarray(suffixes["prefix"]), kind="stable")
    )


def _merge_adjacent_matches(matches: np.ndarray) -> np.ndarray:
    """Merge each run of adjacent matches into a single span. Expects matches in text order."""
    lengths = (matches["end"] - matches["start"]).astype(np.int64)
    bounds = run_bounds(matches["doc_rank"], matches["end"] - np.cumsum(lengths))
    merged = matches[bounds[:-1]]
    merged["prefix"], merged["end"] = b"", matches["end"][bounds[1:] - 1]
    return merged
