"""Document keys, and helpers for joining operator results back to the input rows.

A corpus has at least the columns ``doc_id`` and ``text``, which together identify a document.
Different texts with the same id are separate documents, while rows equal in both columns are one
document and share a result. Documents are ordered by id, nulls last, and then by text hash.
"""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.operators.joins import BROADCAST_BYTES, fits_broadcast
from kerfline.operators.screening import split_by_bloom_filter

DOCUMENT_KEY = ["doc_rank", "doc_hash"]
DIGEST_COLUMNS = ["digest_high", "digest_low"]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_RANK = 2**63 - 1


def document_key(*also_by: str) -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns, which identify and order documents."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK)).alias("doc_rank"),
        F.xxhash64("text", F.isnull("text"), *also_by).alias("doc_hash"),
    ]


def rank_to_doc_id(rank: Column) -> Column:
    """Convert a ``doc_rank`` back to its ``doc_id``."""
    return F.when(rank != _MAX_RANK, rank)


def digest(*values: Column | str) -> list[Column]:
    """Hash ``values`` into ``DIGEST_COLUMNS``; 128 bits make collisions negligible in practice."""
    return [F.xxhash64(F.lit(name), *values).alias(name) for name in DIGEST_COLUMNS]


def has_words(text: Column) -> Column:
    """Check whether ``text`` contains anything other than ASCII whitespace."""
    return F.ltrim(text, F.lit(string.whitespace)) != ""


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def annotate(
    documents: DataFrame,
    results: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]] = lambda result: {},
    keep: Callable[[Column], Column] = lambda result: F.lit(True),
    also_by: tuple[str, ...] = (),
    bulky: bool = False,
    sparse: bool = False,
) -> DataFrame:
    """Filter and enrich ``documents`` using ``results``, which has one row per ``DOCUMENT_KEY``.

    ``keep`` and ``columns`` receive each document's result as a struct, or null if it has none.
    New columns replace existing columns of the same name; all other input columns are unchanged.

    Results are broadcast if their measured size is small enough. Set ``bulky`` to always use a
    shuffle join for results too large on any real corpus, such as span lists for most documents.
    Set ``sparse`` when most documents have no result, so only possible matches are shuffled.
    """
    key_col = unique_column_name(documents, "key")
    result_col = unique_column_name(documents, "found")
    keyed = documents.withColumn(key_col, F.struct(*document_key(*also_by)))
    result_structs = results.select(F.struct("*").alias(result_col))
    join_condition = [
        F.col(key_col)[name] == F.col(result_col)[name] for name in DOCUMENT_KEY
    ]
    if not bulky and fits_broadcast(result_structs):
        joined = keyed.join(F.broadcast(result_structs), join_condition, "left")
    elif sparse:
        result_keys = results.select(F.struct(*DOCUMENT_KEY).alias(key_col))
        candidates, unmatched = split_by_bloom_filter(
            keyed, result_keys, [key_col], BROADCAST_BYTES
        )
        joined = candidates.join(result_structs, join_condition, "left").union(
            unmatched.withColumn(result_col, F.lit(None))
        )
    else:
        joined = keyed.join(result_structs, join_condition, "left")
    filtered = joined.filter(keep(F.col(result_col)))
    return filtered.withColumns(dict(columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def drop_duplicate_rows(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and ``text``, shuffling the text only if an id is duplicated."""
    duplicate_ids = documents.groupBy("doc_id").count().filter("count > 1")
    return (
        documents
        if duplicate_ids.isEmpty()
        else documents.dropDuplicates(["doc_id", "text"])
    )
