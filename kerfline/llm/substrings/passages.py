"""Extract passages (sliding windows of a fixed word count) as units with a digest and offsets.

A text has about as many passages as words, too many to shuffle, so consecutive passages that share
an anchor (see ``anchors``) are grouped into a *segment*. Equal passages have equal anchors, and the
passages in a segment are all distinct. An anchor with a single segment therefore has no duplicates,
and one whose segments are all equal can be deduplicated at segment level. Only the remaining
passages are hashed individually.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerfline.llm.common.arrays import (
    RaggedArray,
    lengths_to_bounds,
    frees_memory,
    concat_ranges,
    run_bounds,
    iter_text_slices,
)
from kerfline.llm.common.documents import DIGEST_COLUMNS, DOCUMENT_KEY
from kerfline.llm.common.staging import staged_job
from kerfline.llm.substrings.anchors import Anchors, Windows
from kerfline.operators.joins import BROADCAST_BYTES, salted_join
from kerfline.operators.screening import split_by_bloom_filter
from kerfline.workspace import stage

_PASSTHROUGH_COLUMNS = [*DOCUMENT_KEY, "priority"]
_UNIT_SCHEMA = "start int, end int, anchor long, digest_high long, digest_low long"


@dataclass(frozen=True)
class Passages:
    """Passages of ``words`` consecutive words, which may span lines; a shorter text is one passage.

    A word is a run of letters and digits. Its span includes leading punctuation, as well as
    trailing punctuation and whitespace.
    """

    words: int = 50

    def __post_init__(self) -> None:
        if self.words < 1:
            raise ValueError("a passage must have at least one word")


class _Words(NamedTuple):
    """A batch of tokenized texts. The words of text ``i`` start at index ``bounds[i]``."""

    spellings: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@staged_job
def digested_passages(
    texts: DataFrame, passages: Passages, min_characters: int
) -> DataFrame:
    """Return the digest, ``start`` and ``end`` of units that cover every duplicated passage.

    ``texts`` has the document key, ``priority`` and ``text``; units inherit the key and priority.
    The joined tables are too large to broadcast on any real corpus, so the size check is skipped.
    """
    segments = stage(_hash_passages(texts, passages, min_characters), "stretches")
    high_differs, low_differs = (
        F.min(column) != F.max(column) for column in DIGEST_COLUMNS
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("uses"), (high_differs | low_differs).alias("mixed")
    )
    shared_anchors = stage(anchor_stats.filter("uses > 1").drop("uses"), "anchors")
    candidates = stage(salted_join(segments, shared_anchors, ["anchor"]), "candidates")

    mixed_anchors = candidates.filter("mixed").groupBy(*DOCUMENT_KEY)
    mixed_anchors = stage(
        mixed_anchors.agg(F.collect_set("anchor").alias("anchors")), "mixed"
    )
    texts_to_rehash = split_by_bloom_filter(
        texts, mixed_anchors, DOCUMENT_KEY, BROADCAST_BYTES
    ).possible.join(mixed_anchors, DOCUMENT_KEY)
    passage_units = _hash_passages(
        texts_to_rehash, passages, min_characters, singly=True
    )
    return (
        candidates.filter("NOT mixed")
        .drop("mixed")
        .unionByName(passage_units)
        .drop("anchor")
    )


def _hash_passages(
    texts: DataFrame, passages: Passages, min_characters: int, singly: bool = False
) -> DataFrame:
    """Hash every segment or, if ``singly``, each passage whose anchor is listed in ``anchors``."""

    @frees_memory
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                yield _build_units(
                    batch[text_slice], passages.words, min_characters, singly
                )

    schema = StructType(
        [*texts.select(_PASSTHROUGH_COLUMNS).schema, *StructType.fromDDL(_UNIT_SCHEMA)]
    )
    valid_texts = texts.filter("text IS NOT NULL").withColumn(
        "text", F.make_valid_utf8("text")
    )
    return valid_texts.mapInArrow(hash_partition, schema)


def _build_units(
    batch: pa.RecordBatch, passage_words: int, min_characters: int, singly: bool
) -> pa.RecordBatch:
    words = _split_words(batch["text"].to_pylist())
    anchors = _select_anchors(words, passage_words)
    offsets = words.spellings.bounds
    segment_ids = np.repeat(np.arange(len(anchors.row)), anchors.windows)
    start_word = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - passage_words + 1, 1)
    )
    end_word = np.minimum(
        start_word + passage_words, words.bounds[anchors.row + 1][segment_ids]
    )
    is_eligible = offsets[end_word] - offsets[start_word] > max(min_characters, 1)

    if singly:
        is_listed = np.isin(
            anchors.hash.view(np.int64), batch["anchors"].flatten().to_numpy()
        )
        first_passage = last_passage = np.flatnonzero(
            is_eligible & is_listed[segment_ids]
        )
    else:
        runs = run_bounds(segment_ids, is_eligible)
        first_passage = runs[:-1][is_eligible[runs[:-1]]]
        last_passage = runs[1:][is_eligible[runs[:-1]]] - 1
    segment_ids, start_word, end_word = (
        segment_ids[first_passage],
        start_word[first_passage],
        end_word[last_passage],
    )

    code_points = memoryview(words.spellings.values)
    normalized_units = (
        code_points[start:end]
        for start, end in zip(offsets[start_word].tolist(), offsets[end_word].tolist())
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, normalized_units)), "<i8"
    )
    return pa.record_batch(
        {
            **{
                name: batch[name].take(anchors.row[segment_ids])
                for name in _PASSTHROUGH_COLUMNS
            },
            "start": words.starts[start_word].astype(np.int32),
            "end": words.ends[end_word - 1].astype(np.int32),
            "anchor": anchors.hash[segment_ids].view(np.int64),
            **dict(zip(DIGEST_COLUMNS, digests.reshape(-1, 2).T)),
        }
    )


def _select_anchors(words: _Words, passage_words: int) -> Anchors:
    """Select passage anchors. A weak word hash suffices, as collisions only cost extra digests."""
    word_hashes = np.add.reduceat(words.spellings.values, words.spellings.bounds[:-1])
    lengths = np.diff(words.bounds)
    padding = np.maximum(passage_words - lengths, 0)
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], padding), 0)
    return Windows(passage_words, math.ceil(passage_words / 3)).anchors(
        RaggedArray(padded, lengths_to_bounds(lengths + padding))
    )


def _split_words(texts: list[str]) -> _Words:
    """Tokenize into case-folded, zero-terminated words whose contiguous spans cover each text."""
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    text_bounds = lengths_to_bounds([len(text) + 1 for text in texts])
    fold_table = np.bincount(codes).astype("<u4")
    fold_table[fold_table > 0] = [
        _fold_case(chr(code)) for code in np.flatnonzero(fold_table)
    ]
    folded = fold_table.take(codes)
    in_word = folded > 0
    is_boundary = np.diff(in_word, prepend=False)
    word_starts, word_ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
    bounds = np.searchsorted(word_starts, text_bounds)

    after_spaces = np.append(0, np.flatnonzero(codes <= ord(" ")) + 1)
    prefix_starts = after_spaces[
        np.searchsorted(after_spaces, word_starts, side="right") - 1
    ]
    starts = np.where(
        prefix_starts > np.append(0, word_ends)[:-1], prefix_starts, word_starts
    )
    starts -= np.repeat(text_bounds[:-1], np.diff(bounds))
    ends = np.roll(starts, -1)
    has_words = np.diff(bounds) > 0
    starts[bounds[:-1][has_words]], ends[bounds[1:][has_words] - 1] = (
        0,
        np.diff(text_bounds)[has_words] - 1,
    )
    normalized_words = RaggedArray(
        folded[in_word | is_boundary], lengths_to_bounds(word_ends - word_starts + 1)
    )
    return _Words(normalized_words, starts, ends, bounds)


def _fold_case(character: str) -> int:
    """Return the case-folded code point of a letter, mark or digit, or zero for anything else."""
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])
