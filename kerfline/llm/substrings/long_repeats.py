"""Remove all but the first occurrence of each long substring (based on Lee et al., 2022).

The suffix index finds regions that match up to the index depth. Only those regions are reread, and
their suffixes are sorted by raw bytes up to the full window length. This identifies the first
occurrence of each window; all other windows in those regions are duplicates.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common.arrays import (
    RaggedArray,
    to_binary_array,
    lengths_to_bounds,
    to_ragged_bytes,
    concat_ranges,
    run_bounds,
    iter_text_slices,
)
from kerfline.llm.common.documents import DOCUMENT_KEY, annotate, document_key
from kerfline.llm.common.spans import remove_byte_spans, span, subtract, union
from kerfline.llm.common.staging import shard_count, staged_job
from kerfline.llm.substrings.anchors import Windows, split_into_chunks, strings_at
from kerfline.llm.substrings.suffix_index import SuffixIndex
from kerfline.operators.joins import lookup
from kerfline.workspace import stage, stage_folder

LONG_WINDOWS = Windows()
BATCHES = 4
WINDOWS_PER_SHARD = 150_000

_POSITION_COLUMNS = [*DOCUMENT_KEY, "start"]
_POSITION_SCHEMA = "doc_rank long, doc_hash long, start int"


def remove_long_repeats(
    documents: DataFrame, windows: Windows = LONG_WINDOWS, batches: int = BATCHES
) -> DataFrame:
    """Remove every byte covered by a window of UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document, then by offset; windows may overlap but never cross
    documents. The corpus is loaded into a temporary index in ``batches``, whose number does not
    affect the result. Adds or replaces ``removed_spans`` (byte offsets) and ``kept`` (the remaining
    bytes). ``kept`` is binary because a span may end inside a multi-byte character.

    A null text is treated as empty, and texts are never truncated. Duplicate rows get the same
    result, a null id sorts last, and an empty corpus returns no rows.
    """
    return remove_repeat_spans(
        documents, _index_and_search(documents, windows, batches)
    )


def remove_repeat_spans(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Add ``removed_spans`` and ``kept`` to any subset of the corpus ``find_repeats`` searched."""

    def build_columns(match: Column) -> dict[str, Column]:
        data = F.coalesce("text", F.lit("")).cast("binary")
        return {
            "removed_spans": F.coalesce(match["spans"], F.array()),
            "kept": F.when(match.isNull(), data).otherwise(
                remove_byte_spans(data, match["spans"])
            ),
        }

    return annotate(documents, repeats, build_columns, bulky=True)


@staged_job
def find_repeats(
    corpus: DataFrame, index: SuffixIndex, windows_per_shard: int = WINDOWS_PER_SHARD
) -> DataFrame:
    """Return repeated ``spans`` by document key. ``corpus`` must hold all batches in ``index``."""
    windows = index.windows
    row_span = span(F.col("start"), F.col("end"))
    by_document = index.matches().groupBy("doc_rank")
    regions = by_document.agg(union(F.collect_set(row_span)).alias("spans"))
    texts = corpus.select(*document_key(), "text").join(
        stage(regions, "regions"), "doc_rank"
    )
    chunks = stage(split_into_chunks(texts, F.col("spans"), windows.length), "pieces")

    matched = chunks.withColumn("end", F.col("start") + _window_count(windows))
    matched = matched.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(row_span).alias("matched")
    )
    first_occurrences = _find_first_occurrences(chunks, windows, windows_per_shard)
    first_occurrences = first_occurrences.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(row_span).alias("firsts")
    )
    repeated_starts = subtract(F.col("matched"), F.coalesce("firsts", F.array()))
    byte_spans = F.transform(
        repeated_starts, lambda run: span(run["start"], run["end"] + windows.length - 1)
    )
    return matched.join(first_occurrences, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY, union(byte_spans).alias("spans")
    )


@staged_job
def _index_and_search(
    documents: DataFrame, windows: Windows, batches: int
) -> DataFrame:
    spark = documents.sparkSession
    doc_id = F.col("doc_id")
    total_bytes, id_bounds = documents.agg(
        F.sum(F.octet_length("text")),
        F.percentile_approx(doc_id, [(i + 1) / batches for i in range(batches)]),
    ).first()
    index = SuffixIndex.create(
        spark, stage_folder(spark, "suffixes"), windows, total_bytes or 0
    )
    bound_filters = [
        doc_id.isNotNull() & (doc_id <= bound)
        for bound in sorted(set((id_bounds or [])[:-1]))
    ]
    for previous_filter, current_filter in pairwise(
        [F.lit(False), *bound_filters, F.lit(True)]
    ):
        index.add(documents.filter(current_filter & ~previous_filter))
    return find_repeats(documents, index).filter("size(spans) > 0")


def _find_first_occurrences(
    chunks: DataFrame, windows: Windows, windows_per_shard: int
) -> DataFrame:
    """Return spans of the start offsets at which a window occurs for the first time.

    Equal windows have equal anchors, so windows are partitioned by anchor and sorted per shard.
    Skewed anchors, with more windows than an average shard, are exploded to one row per window.
    """
    segments = stage(
        _get_earliest_positions(_split_segments(chunks, windows), "anchor", "bytes"),
        "segments",
    )
    window_count = _window_count(windows)
    total_windows = segments.agg(F.sum(window_count)).first()[0] or 0
    num_shards = shard_count(chunks.sparkSession, total_windows, windows_per_shard)
    skewed_anchors = segments.groupBy("anchor").agg(
        F.sum(window_count).alias("windows")
    )
    skewed_anchors = stage(
        skewed_anchors.filter(F.col("windows") > total_windows / num_shards).select(
            "anchor"
        ),
        "crowded",
    )

    window_bytes = F.substring("bytes", F.col("offset") + 1, windows.length)
    exploded = (
        lookup(segments, skewed_anchors, ["anchor"], "left_semi")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), window_count - 1)))
        .withColumns({"bytes": window_bytes, "start": F.col("start") + F.col("offset")})
    )
    skewed_spans = _get_earliest_positions(exploded, "bytes").select(
        *_POSITION_COLUMNS, (F.col("start") + 1).alias("end")
    )

    def sort_windows(rows: pa.Table) -> pa.Table:
        return _find_first_windows(rows, windows.length)

    unskewed_spans = (
        lookup(segments, skewed_anchors, ["anchor"], "left_anti")
        .withColumn("shard", F.pmod("anchor", num_shards))
        .groupBy("shard")
        .applyInArrow(sort_windows, f"{_POSITION_SCHEMA}, end int")
    )
    return unskewed_spans.unionByName(skewed_spans)


def _split_segments(chunks: DataFrame, windows: Windows) -> DataFrame:
    """Split chunks into segments: the bytes of consecutive windows that share an ``anchor``."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["bytes"])
        ):
            texts = to_ragged_bytes(rows["bytes"])
            anchors = windows.anchors(texts)
            sizes = anchors.windows + windows.length - 1
            segment_bytes = texts.values[concat_ranges(anchors.first, sizes)]
            data = to_binary_array(RaggedArray(segment_bytes, lengths_to_bounds(sizes)))
            shift = rows["start"].to_numpy() - texts.bounds[:-1]
            segments = {
                **{name: rows[name].take(anchors.row) for name in DOCUMENT_KEY},
                "start": (anchors.first + shift[anchors.row]).astype(np.int32),
                "anchor": anchors.hash.view(np.int64),
                "bytes": data,
            }
            # Deduplicate within each chunk, since periodic text repeats the same few segments.
            codes = data.dictionary_encode().indices.to_numpy()
            _, first_indices = np.unique(anchors.row << 32 | codes, return_index=True)
            yield pa.record_batch(segments).take(first_indices)

    return chunks.mapInArrow(
        split_partition, f"{_POSITION_SCHEMA}, anchor long, bytes binary"
    )


def _find_first_windows(segments: pa.Table, length: int) -> pa.Table:
    segments = segments.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    data = to_ragged_bytes(segments["bytes"].combine_chunks())
    counts = data.lengths - length + 1
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    positions = concat_ranges(data.bounds[:-1], counts)

    _, anchor_ids, anchor_counts = np.unique(
        segments["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    # Windows in the same segment have their anchor at different offsets, so they are all distinct.
    is_first = (anchor_counts[anchor_ids] == 1)[segment_ids]
    candidates = np.flatnonzero(~is_first)
    _, first_indices = np.unique(
        strings_at(data.values, positions[candidates], length), return_index=True
    )
    is_first[candidates[first_indices]] = True

    runs = run_bounds(segment_ids, is_first)
    run_starts = runs[:-1][is_first[runs[:-1]]]
    run_lengths = np.diff(runs)[is_first[runs[:-1]]]
    start = (
        positions[run_starts]
        + (segments["start"].to_numpy() - data.bounds[:-1])[segment_ids[run_starts]]
    )
    return (
        segments.select(DOCUMENT_KEY)
        .take(segment_ids[run_starts])
        .append_column("start", pa.array(start, pa.int32()))
        .append_column("end", pa.array(start + run_lengths, pa.int32()))
    )


def _get_earliest_positions(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("place"))
        .select(*keys, "place.*")
    )


def _window_count(windows: Windows) -> Column:
    return F.octet_length("bytes") - windows.length + 1
