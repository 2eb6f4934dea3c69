"""A positional inverted index with phrase search, using only DataFrame operations.

The index is partitioned by document, with postings grouped by term within each partition. Building
it therefore needs no shuffle, and the posting list of a frequent term spans all partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.common.documents import DOCUMENT_KEY, document_key
from kerfline.llm.common.staging import staged_job
from kerfline.operators.joins import lookup
from kerfline.workspace import save, stage

# Any non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"[\p{ASCII}&&\P{Alnum}]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def tokenize(text: Column | str) -> Column:
    """Split ``text`` into index terms, lowercasing ASCII letters only."""
    return F.transform(_words(text), _lower_case)


@dataclass(frozen=True)
class PhraseIndex:
    """Persisted postings of ``term_key``, ``term``, the document key and the word ``position``."""

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, folder: str) -> "PhraseIndex":
        """Index every word of ``documents`` and write the postings to a new ``folder``."""
        postings = (
            documents.select(*document_key(), "text")
            .select(
                *DOCUMENT_KEY, F.posexplode(_words("text")).alias("position", "word")
            )
            .withColumn("term", _lower_case(F.col("word")))
            .select(_term_key(), "term", *DOCUMENT_KEY, "position")
        )
        return cls(save(postings.sortWithinPartitions("term_key"), folder))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PhraseIndex":
        """Load an existing index from ``folder``."""
        return cls(spark.read.parquet(folder))

    def word_counts(self) -> DataFrame:
        """Return ``n_words`` per document key, omitting documents without words."""
        word_count = (F.max("position") + 1).cast("long")
        return self.postings.groupBy(*DOCUMENT_KEY).agg(word_count.alias("n_words"))

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return the document key, ``start`` and ``end`` of each ``(phrase_id, terms)`` match.

        Matches are anchored on the phrase's rarest term. Every other term must be within ``slop``
        words of its expected position. ``start`` and ``end`` enclose the matched words.
        """
        return _matches(self.postings, phrases, slop)


@staged_job
def _matches(postings: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    """Find candidates by intersecting the two rarest terms' postings, then verify all terms."""
    phrase_terms = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("slot", "term"),
    )
    phrase_terms = stage(phrase_terms.select("*", _term_key()), "slots")
    rarest_terms = stage(_find_rarest_terms(postings, phrase_terms), "leads")
    positions = postings.drop("term")

    anchors = lookup(
        positions,
        rarest_terms.withColumn("term_key", F.col("first.term_key")),
        ["term_key"],
    )
    anchors = anchors.select(
        "phrase_id",
        *DOCUMENT_KEY,
        F.expr("position - first.slot AS origin"),
        "second.*"
    )
    second_postings = _filter_postings(
        positions, rarest_terms.select("second.term_key")
    )
    candidate_key = ["phrase_id", *DOCUMENT_KEY, "origin"]
    candidates = (
        _intersect(anchors, second_postings, "term_key", slop)
        .select(*candidate_key)
        .distinct()
    )
    candidates = stage(candidates, "candidates")

    candidate_postings = _filter_postings(
        _filter_postings(postings, phrase_terms.select("term_key")),
        candidates.select("doc_rank"),
    )
    return (
        _intersect(
            lookup(candidates, phrase_terms.drop("term_key"), ["phrase_id"]),
            candidate_postings,
            "term",
            slop,
        )
        .groupBy(*candidate_key, "length")
        .agg(
            F.count_distinct("slot").alias("found"),
            F.min("position").alias("start"),
            (F.max("position") + 1).alias("end"),
        )
        .filter("found = length")
        .select("phrase_id", *DOCUMENT_KEY, "start", "end")
        .distinct()
    )


def _find_rarest_terms(postings: DataFrame, phrase_terms: DataFrame) -> DataFrame:
    """Return the ``first`` and ``second`` rarest terms of phrases whose terms are all indexed."""
    matching_postings = _filter_postings(
        postings.select("term_key"), phrase_terms.select("term_key")
    )
    term_counts = lookup(
        phrase_terms,
        stage(matching_postings.groupBy("term_key").count(), "counts"),
        ["term_key"],
    )
    terms_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "slot", "term_key"))
    )
    return (
        term_counts.groupBy("phrase_id", "length")
        .agg(terms_by_frequency.alias("slots"))
        .filter("size(slots) = length")
        .selectExpr(
            "phrase_id", "slots[0] AS first", "slots[least(1, length - 1)] AS second"
        )
    )


def _filter_postings(postings: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup(postings, keys.distinct(), keys.columns, "left_semi")


def _intersect(
    query_terms: DataFrame, postings: DataFrame, term_col: str, slop: int
) -> DataFrame:
    """Join ``query_terms`` to their postings within ``slop`` words of ``origin + slot``."""
    expected_pos = F.col("origin") + F.col("slot")
    exploded = query_terms.withColumn(
        "position", F.explode(F.sequence(expected_pos - slop, expected_pos + slop))
    )
    return exploded.join(postings, [*DOCUMENT_KEY, "position", term_col])


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _lower_case(word: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = F.length(word) == F.octet_length(word)
    translated = F.translate(word, _CAPITALS, _CAPITALS.lower())
    return F.when(is_ascii, F.lower(word)).otherwise(translated)


def _term_key() -> Column:
    """Hash the term into a sort and join key. The final join on ``term`` resolves collisions."""
    return F.hash("term").alias("term_key")
