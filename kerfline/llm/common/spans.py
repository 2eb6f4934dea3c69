"""Subquadratic column expressions on arrays of half-open spans ``struct<start, end>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerfline.functions.columns import let

_BLOCK_CHARACTERS = 1024


def span(start: Column, end: Column) -> Column:
    """Build a span from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.struct(start.alias("start"), end.alias("end"))


def union(spans: Column) -> Column:
    """Merge overlapping, adjacent and duplicate ``spans`` into sorted, disjoint spans."""

    def merge_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    sorted_bounds = span(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return let(
        sorted_bounds, lambda bounds: merge_bounds(bounds["start"], bounds["end"])
    )


def merge_overlaps(spans: Column) -> Column:
    """Merge overlapping ``spans``, keeping any extra fields from the first span of each group.

    The spans must be sorted by both ``start`` and ``end``. Adjacent spans are not merged.
    """

    def merge_sorted(sorted_spans: Column) -> Column:
        def is_group_end(i: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, i)["end"] <= F.get(sorted_spans, i + 1)["start"],
                F.lit(True),
            )

        first_spans = F.filter(sorted_spans, lambda _, i: is_group_end(i - 1))
        merged_ends = F.filter(sorted_spans["end"], lambda _, i: is_group_end(i))
        return F.zip_with(
            first_spans, merged_ends, lambda first, end: first.withField("end", end)
        )

    return let(spans, merge_sorted)


def subtract(spans: Column, excluded: Column) -> Column:
    """Subtract disjoint ``excluded`` spans from the disjoint ``spans`` containing them, and sort."""
    starts = F.sort_array(F.concat(spans["start"], excluded["end"]))
    ends = F.sort_array(F.concat(spans["end"], excluded["start"]))
    return F.filter(F.zip_with(starts, ends, span), lambda s: s["start"] < s["end"])


def total_length(spans: Column) -> Column:
    """Return the number of positions covered by disjoint ``spans``."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by disjoint ``spans`` from ``data``."""

    def extract_segments(content: Column) -> Column:
        remaining_spans = subtract(
            F.array(span(F.lit(0), F.octet_length(content))), spans
        )
        return F.transform(
            remaining_spans,
            lambda s: F.substring(content, s["start"] + 1, s["end"] - s["start"]),
        )

    # Only string arrays can be joined in one step. The casts leave the bytes unchanged.
    return F.array_join(let(data, extract_segments).cast("array<string>"), "").cast(
        "binary"
    )


def remove_character_spans(text: Column, spans: Column) -> Column:
    """Remove the characters covered by disjoint ``spans`` from ``text``."""

    def extract_segment(blocks: Column, bounds: Column) -> Column:
        first_block, last_block = (
            (bounds[field] / _BLOCK_CHARACTERS).cast("int")
            for field in ("start", "end")
        )
        block_text = F.array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        offset = bounds["start"] % _BLOCK_CHARACTERS
        return F.substring(block_text, offset + 1, bounds["end"] - bounds["start"])

    # ``substring`` scans from the start, so extract each segment from only the blocks it overlaps.
    text_blocks = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}+"), 0
    )
    remaining_spans = subtract(F.array(span(F.lit(0), F.length(text))), spans)
    segments = let(
        text_blocks,
        lambda blocks: F.transform(
            remaining_spans, lambda s: extract_segment(blocks, s)
        ),
    )
    return F.array_join(segments, "")


def without_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the zero-based ``positions`` from the array ``items``."""

    def select_remaining(array: Column) -> Column:
        remaining_indices = F.array_except(
            F.transform(array, lambda _, i: i), positions
        )
        return F.transform(remaining_indices, lambda i: F.get(array, i))

    return let(items, select_remaining)
