"""Build a training mix from a raw corpus: filter, deduplicate, decontaminate and weight it.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of name. All stages handle nulls, texts of any length and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.common.staging import staged_job
from kerfline.llm.decontamination import drop_contaminated
from kerfline.llm.mixing import cyclic_weights, mix_sources
from kerfline.llm.plans import SOURCE_WEIGHTS, build_quality_model
from kerfline.llm.quality.classifier import drop_low_quality
from kerfline.llm.similarity.lines import drop_similar_lines
from kerfline.llm.similarity.near_duplicates import drop_near_duplicates
from kerfline.llm.tables import read_documents, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a model trained on ``labels``; null text is treated as empty."""
    return drop_low_quality(docs, build_quality_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents left with no lines.

    Recomputes ``n_chars``. Null texts, blank texts and duplicate rows are passed through.
    """
    return drop_similar_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest ID.

    Documents with no words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; null text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    Adds an ``epoch`` to each copy. Null counts as its own source; texts with no words are dropped.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the corpus documents, materializing the output of each stage."""

    @staged_job
    def run_stage(docs: DataFrame, stage_fn) -> DataFrame:
        return stage_fn(spark, docs, sf_dir)

    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = run_stage(docs, stage_fn)
    return docs
