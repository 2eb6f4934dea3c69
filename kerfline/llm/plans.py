"""Corpus operators applied to the tables in a data directory, as functions of ``(spark, data_dir)``.

Reports replace long texts and lists with hashes, so that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.chat import format_chats
from kerfline.llm.common.spans import total_length
from kerfline.llm.decontamination import mark_contamination
from kerfline.llm.mixing import cyclic_weights, plan_mix
from kerfline.llm.quality.classifier import score_quality, train_quality_model
from kerfline.llm.quality.rules import RuleEnsemble
from kerfline.llm.search.learned_index import nearest_neighbours
from kerfline.llm.similarity.lines import dedup_lines
from kerfline.llm.similarity.near_duplicates import (
    group_near_duplicates,
    word_similarity,
)
from kerfline.llm.substrings.long_repeats import remove_long_repeats
from kerfline.llm.substrings.passages import Passages
from kerfline.llm.substrings.repeated_units import remove_repeated_units
from kerfline.llm.tables import read_documents, read_table

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)


def is_held_out() -> Column:
    """Return whether a document is in the third of the corpus held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def build_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    scored = score_quality(
        read_documents(spark, data_dir), build_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document goes into a corpus-sized mix, using at most three epochs."""
    documents = read_documents(spark, data_dir)
    mix_plan = plan_mix(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS), max_epochs=3
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on three-word shingles."""
    config = word_similarity(shingle_words=3, threshold=0.85)
    groups = group_near_duplicates(read_documents(spark, data_dir), config)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def similar_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with near-duplicates of earlier lines removed."""
    cleaned = dedup_lines(read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "size(removed_lines) AS n_removed", "removed_lines", "text"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    marked = mark_contamination(
        read_documents(spark, data_dir), benchmark, window_words=10
    )
    items_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML, excluding any that are a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines from each text and report the removed spans."""
    return _summarize_removals(remove_repeated_units(read_documents(spark, data_dir)))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier 50-word passages from each text and report the removed spans."""
    return _summarize_removals(
        remove_repeated_units(read_documents(spark, data_dir), Passages(words=50))
    )


def _summarize_removals(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        "doc_id",
        F.size("removed").alias("n_removed"),
        total_length(F.col("removed")).alias("removed_chars"),
        "removed",
        "text",
    )


def long_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier 100-byte substrings from each text and summarize the result."""
    cleaned = remove_long_repeats(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
