"""Boilerplate removal: keep only the first line of each near-duplicate group across the corpus.

Texts are split on line feeds. Lines are compared by character shingles, ignoring case and leading
or trailing whitespace. The first line is chosen by document order, then by line number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common.documents import (
    DOCUMENT_KEY,
    annotate,
    document_key,
    has_words,
)
from kerfline.llm.common.spans import without_positions
from kerfline.llm.common.staging import staged_job
from kerfline.llm.similarity.groups import later_copies
from kerfline.llm.similarity.minhash import SimilarityConfig
from kerfline.llm.similarity.shingles import Shingling, characters


def character_similarity(
    shingle_characters: int = 8,
    threshold: float = 0.8,
    band_size: int = 6,
    miss_rate: float = 1e-3,
) -> SimilarityConfig:
    """Build a similarity config that uses character shingles."""
    shingling = Shingling(characters, shingle_characters)
    return SimilarityConfig(shingling, threshold, band_size, miss_rate)


LINE_SIMILARITY = character_similarity()


def dedup_lines(
    documents: DataFrame, config: SimilarityConfig = LINE_SIMILARITY
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and list their 0-based indices in ``removed_lines``.

    Every row is returned, with empty text if all its lines were removed. Blank lines and null texts
    are preserved. Lines are compared in full, regardless of length. Duplicate rows get the same
    result, null ids sort last, an existing ``removed_lines`` column is overwritten, and an empty
    corpus returns no rows.
    """

    def build_columns(matches: Column) -> dict[str, Column]:
        return {
            "text": _remaining_text(matches),
            "removed_lines": F.coalesce(matches["lines"], F.array()),
        }

    return annotate(documents, _later_lines(documents, config), build_columns)


def drop_similar_lines(
    documents: DataFrame, config: SimilarityConfig = LINE_SIMILARITY
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but add no column and drop the rows that become blank."""

    def has_remaining_lines(matches: Column) -> Column:
        non_blank_lines = F.filter(_split_lines(), has_words)
        return matches.isNull() | (F.size(matches["lines"]) < F.size(non_blank_lines))

    duplicates = _later_lines(documents, config)
    return annotate(
        documents,
        duplicates,
        lambda matches: {"text": _remaining_text(matches)},
        keep=has_remaining_lines,
    )


@staged_job
def _later_lines(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    lines = (
        documents.select(*document_key(), "text")
        .select(*DOCUMENT_KEY, F.posexplode_outer(_split_lines()).alias("line", "text"))
        .select(F.struct(*DOCUMENT_KEY, "line").alias("place"), "text")
    )
    duplicates = later_copies(lines, config).select("place.*")
    return duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )


def _remaining_text(matches: Column) -> Column:
    cleaned_text = F.array_join(
        without_positions(_split_lines(), matches["lines"]), "\n"
    )
    return F.when(matches.isNull(), F.col("text")).otherwise(cleaned_text)


def _split_lines() -> Column:
    return F.split("text", "\n")
