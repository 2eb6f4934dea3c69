"""Deduplicate lines, paragraphs or word passages by the digest of their normalized text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerfline.llm.common.documents import (
    DIGEST_COLUMNS,
    DOCUMENT_KEY,
    annotate,
    digest,
    document_key,
    rank_to_doc_id,
)
from kerfline.llm.common.spans import (
    remove_character_spans,
    merge_overlaps,
    without_positions,
)
from kerfline.llm.common.staging import staged_job
from kerfline.llm.substrings.passages import Passages, digested_passages
from kerfline.operators.joins import lookup, salted_join
from kerfline.workspace import stage

# Patterns whose matches cover a text without gaps. A unit includes its trailing line breaks.
LINE_PATTERN = r"[^\n]*+\n?"
PARAGRAPH_PATTERN = r"(?s).*?(?:\n(?:[ \t\r]*+\n)++|\z)"


def remove_repeated_units(
    documents: DataFrame,
    unit: str | Passages = LINE_PATTERN,
    min_characters: int = 1,
    priority: Column | None = None,
) -> DataFrame:
    """Keep the first occurrence of each unit in the corpus and remove the others from ``text``.

    Units are compared word by word on their letters and digits, ignoring case. Normalized text of
    any length is eligible unless ``min_characters`` is raised to exclude shorter units. Units that
    normalize to nothing, such as a blank line or a closing brace, never match and are always kept.
    Occurrences are ordered by ascending ``priority`` (nulls last), then document, then position.

    Adds or replaces ``removed``, which lists each removed unit's ``start`` and ``end`` character
    offsets in the original text, plus ``kept_doc_id`` and ``kept_start`` of the retained
    occurrence. Every row is returned, null texts stay null, and texts are never truncated.
    Duplicate rows get the same result, a null id sorts last, and an empty corpus returns no rows.

    ``Passages`` overlap and are all evaluated against the input: a word is removed if any passage
    containing it also occurs earlier. Overlapping passages are merged into one removal, which
    references the earliest occurrence of its first passage. Shorter repeats within a text are kept,
    even if they fill a line.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        if isinstance(unit, Passages):
            remaining_text = remove_character_spans(
                F.make_valid_utf8("text"), match["spans"]
            )
        else:
            remaining_text = F.array_join(
                without_positions(_extract_units(unit), match["numbers"]), ""
            )
        return {
            "text": F.when(match.isNull(), F.col("text")).otherwise(remaining_text),
            "removed": F.coalesce(match["spans"], F.array()),
        }

    priority = F.lit(0) if priority is None else priority
    repeats = _repeats(documents, unit, min_characters, priority)
    return annotate(documents, repeats, build_columns, bulky=True)


@staged_job
def _repeats(
    documents: DataFrame, unit: str | Passages, min_characters: int, priority: Column
) -> DataFrame:
    priority_nulls_last = F.struct(
        priority.isNull().alias("missing"), priority.alias("value")
    )
    texts = documents.select(
        *document_key(), priority_nulls_last.alias("priority"), "text"
    )
    removal = F.struct(
        F.col("start").cast("long").alias("start"),
        F.col("end").cast("long").alias("end"),
        rank_to_doc_id(F.col("first.doc_rank")).alias("kept_doc_id"),
        F.col("first.start").cast("long").alias("kept_start"),
    )
    spans = F.sort_array(F.collect_list(removal))
    if isinstance(unit, Passages):
        duplicates = _find_later_occurrences(
            digested_passages(texts, unit, min_characters), salted_join
        )
        aggregations = [merge_overlaps(spans).alias("spans")]
    else:
        units = stage(_hash_units(texts, unit, min_characters), "units")
        duplicates = _find_later_occurrences(units, lookup)
        aggregations = [F.collect_list("number").alias("numbers"), spans.alias("spans")]
    return duplicates.groupBy(*DOCUMENT_KEY).agg(*aggregations)


def _find_later_occurrences(
    units: DataFrame, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return units whose digest occurs earlier, with the position of the ``first`` occurrence."""
    position = F.struct(*DOCUMENT_KEY, "start")
    first_position = F.min(F.struct("priority", position.alias("place")))["place"]
    first_occurrences = units.groupBy(*DIGEST_COLUMNS).agg(
        first_position.alias("first"), F.count("*").alias("copies")
    )
    first_occurrences = stage(
        first_occurrences.filter("copies > 1").drop("copies"), "firsts"
    )
    return join_fn(units, first_occurrences, DIGEST_COLUMNS).filter(
        position != F.col("first")
    )


def _hash_units(texts: DataFrame, pattern: str, min_characters: int) -> DataFrame:
    """Return the digest and offsets of each unit that is long enough, without shuffling text."""
    normalized_text = F.trim(
        F.regexp_replace(F.lower("unit"), r"[^\p{L}\p{M}\p{N}]+", " ")
    )
    units = (
        texts.select(
            *DOCUMENT_KEY,
            "priority",
            F.posexplode(_extract_units(pattern)).alias("number", "unit")
        )
        .withColumns({"length": F.length("unit"), "wording": normalized_text})
        .withColumn("counts", F.length("wording") >= max(min_characters, 1))
        .select(
            *DOCUMENT_KEY, "priority", "number", "length", "counts", *digest("wording")
        )
        .groupBy(*DOCUMENT_KEY, "number", "length", "counts", *DIGEST_COLUMNS)
        .agg(F.min("priority").alias("priority"))
    )
    end = F.sum("length").over(Window.partitionBy(*DOCUMENT_KEY).orderBy("number"))
    with_offsets = units.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    return with_offsets.filter("counts").drop("counts", "length")


def _extract_units(pattern: str) -> Column:
    return F.regexp_extract_all("text", F.lit(pattern), 0)
