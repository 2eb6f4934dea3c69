"""Detect passages of a training corpus that also appear in a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common.documents import DOCUMENT_KEY, annotate
from kerfline.llm.common.spans import span, total_length, union
from kerfline.llm.common.staging import staged_job
from kerfline.llm.phrase_index import PhraseIndex, tokenize
from kerfline.operators.joins import lookup
from kerfline.workspace import stage, stage_folder

WINDOW_WORDS = 10


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Flag documents sharing a ``window_words``-word n-gram with benchmark ``(item_id, text)`` rows.

    Adds or replaces ``n_words``, ``hit_spans`` (matched word positions), ``n_hit`` (matched word
    count), ``items`` (sorted ids of the matched items) and ``contaminated``. ``slop`` allows
    proximity matches. Pass an ``index`` of these documents to reuse it across benchmarks;
    otherwise a temporary index is built.

    Items shorter than the window form a single n-gram, and items without words match nothing. Items
    sharing an id count as one; null ids still match but are not listed. Null text has no words, and
    text is never truncated. Duplicate rows get the same result. Empty inputs yield no rows or hits.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        return {
            "n_words": F.coalesce(result["n_words"], F.lit(0)),
            "hit_spans": spans,
            "n_hit": total_length(spans),
            "items": F.coalesce(result["items"], F.array()),
            "contaminated": result["spans"].isNotNull(),
        }

    results = _findings(documents, benchmark, window_words, slop, index, of_all=True)
    return annotate(documents, results, build_columns)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, leaving the rest unchanged."""
    results = _findings(documents, benchmark, window_words, slop, index, of_all=False)
    return annotate(
        documents, results.select(*DOCUMENT_KEY), keep=F.isnull, sparse=True
    )


@staged_job
def _findings(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
    index: PhraseIndex | None,
    of_all: bool,
) -> DataFrame:
    """Aggregate hits per document. With ``of_all``, include clean documents and word counts."""
    index = index or PhraseIndex.build(
        documents, stage_folder(documents.sparkSession, "postings")
    )
    ngrams = _build_ngrams(benchmark, window_words)
    phrases = ngrams.select("terms").distinct()
    phrases = stage(
        phrases.withColumn("phrase_id", F.monotonically_increasing_id()), "phrases"
    )
    phrase_items = stage(
        ngrams.join(phrases, "terms").drop("terms").distinct(), "phrase-owners"
    )
    hits = (
        lookup(index.find(phrases, slop), phrase_items, ["phrase_id"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            union(F.collect_set(span(F.col("start"), F.col("end")))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    return index.word_counts().join(hits, DOCUMENT_KEY, "left") if of_all else hits


def _build_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select("item_id", tokenize("text").alias("terms")).filter(
        "size(terms) > 0"
    )
    last_start = F.greatest(F.size("terms") - ngram_size + 1, F.lit(1))
    exploded = items.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
    return exploded.select(
        "item_id", F.slice("terms", F.col("start"), ngram_size).alias("terms")
    )
