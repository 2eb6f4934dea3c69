"""Near-duplicate detection using min-max hashing of word shingles and exact verification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common.documents import (
    annotate,
    document_key,
    rank_to_doc_id,
    drop_duplicate_rows,
)
from kerfline.llm.common.staging import staged_job
from kerfline.llm.similarity.groups import later_copies
from kerfline.llm.similarity.minhash import SimilarityConfig
from kerfline.llm.similarity.shingles import Shingling, words


def word_similarity(
    shingle_words: int = 5,
    threshold: float = 0.8,
    band_size: int = 7,
    miss_rate: float = 1e-6,
) -> SimilarityConfig:
    """Build a similarity config that uses word shingles."""
    shingling = Shingling(words, shingle_words)
    return SimilarityConfig(shingling, threshold, band_size, miss_rate)


DOCUMENT_SIMILARITY = word_similarity()


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DOCUMENT_SIMILARITY
) -> DataFrame:
    """Add or replace the ``n_shingles``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the smallest id in a connected component of similar documents, and that
    document is marked ``kept``. A null or blank text has no shingles and forms its own component.
    Texts are never truncated. Duplicate rows get the same result, a null id sorts last in its
    component, and an empty corpus returns no rows.
    """

    def build_columns(duplicate: Column) -> dict[str, Column]:
        first_id = rank_to_doc_id(duplicate["first"]["doc_rank"])
        return {
            "n_shingles": config.shingling.set_size("text"),
            "component_id": F.when(duplicate.isNull(), F.col("doc_id")).otherwise(
                first_id
            ),
            "kept": duplicate.isNull(),
        }

    return annotate(documents, _copies(documents, config), build_columns, sparse=True)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DOCUMENT_SIMILARITY
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unmodified and deduplicated."""
    duplicates = _copies(documents, config)
    return annotate(
        drop_duplicate_rows(documents), duplicates, keep=F.isnull, sparse=True
    )


@staged_job
def _copies(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    units = documents.select(F.struct(*document_key()).alias("place"), "text")
    return later_copies(units, config).select("place.*", "first").distinct()
