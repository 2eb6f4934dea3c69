"""Train a text quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.llm.quality.rules import RuleEnsemble, fit_rule_ensemble
from kerfline.llm.quality.statistics import STATISTICS, text_statistics

TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.5


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels`` with columns ``(doc_id, quality)``, where 1 is good.

    Trains on a seeded sample of at most ``training_rows`` labelled documents, using only text
    statistics as features. Labels that are null, not 0 or 1, or have no matching document are
    ignored. Duplicate labels count once, and conflicting labels are both kept. With no valid
    labels, all scores are 0.5.
    """
    sample_order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id", "quality"]
    valid_labels = labels.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .distinct()
        .orderBy(*sample_order)
        .limit(training_rows)
    )
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
        .orderBy(*sample_order, "statistics")
        .limit(training_rows)
        .select("quality", "statistics.*")
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(
        features, sample["quality"].to_numpy().astype(np.float64), seed=seed
    )


def quality_score(model: RuleEnsemble, text: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality. Null is scored as empty text."""
    return model.probability(text_statistics(text))


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= QUALITY_THRESHOLD``) without a shuffle.

    Each row is scored independently, regardless of its length, id or duplicates. Existing columns
    with these names are overwritten. An empty corpus returns no rows.
    """
    scored = documents.withColumn("score", quality_score(model))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as high quality, unchanged."""
    return documents.filter(quality_score(model) >= QUALITY_THRESHOLD)
