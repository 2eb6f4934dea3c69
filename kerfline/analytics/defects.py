"""Train a classifier on inspected cuts to predict defects from readings."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.analytics.readings import PARAMETERS, extract_readings
from kerfline.operators.joins import lookup
from kerfline.workspace import save, stage

_DEFAULT_SCORE = 0.5

# Cap on a feature's relative deviation from its baseline. Larger values indicate a sensor failure.
_MAX_DEVIATION = 0.5


@dataclass(frozen=True)
class ScoringResult:
    """Each cut's ``subset``, ``label`` and ``score``, plus the test set metric.

    ``test_auc`` is the area under the ROC curve, or None unless the test set has both classes.
    """

    scores: DataFrame
    test_auc: float | None


def score_defects(
    lines: DataFrame, inspections: DataFrame, train_before: datetime, model_dir: str
) -> ScoringResult:
    """Train on cuts last inspected before ``train_before``, save the model, and score all cuts.

    If the training set lacks either class, no model is trained and every score is 0.5.
    """
    subset = (
        F.when(F.isnull("label"), "unlabeled")
        .when(F.col("inspected_at") < train_before, "train")
        .otherwise("test")
    )
    examples = (
        _build_features(lines, f"{model_dir}/norms")
        .join(_get_latest_inspections(inspections), "CutID", "left")
        .select("CutID", subset.alias("subset"), "label", "features")
    )
    examples = stage(examples, "examples").withColumn(
        "features", array_to_vector("features")
    )
    subsets = (
        examples.groupBy("subset")
        .agg(F.expr("min(label) < max(label) AS mixed"))
        .collect()
    )
    two_class_subsets = {row["subset"] for row in subsets if row["mixed"]}

    if "train" in two_class_subsets:
        estimator = LogisticRegression(regParam=0.01, tol=1e-3)
        estimator.fit(examples.filter(F.col("subset") == "train")).save(
            f"{model_dir}/classifier"
        )
        scored = LogisticRegressionModel.load(f"{model_dir}/classifier").transform(
            examples
        )
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    else:
        scored = examples.withColumn("score", F.lit(_DEFAULT_SCORE))
    scores = scored.select("CutID", "subset", "label", "score")

    if "test" not in two_class_subsets:
        return ScoringResult(scores, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return ScoringResult(
        scores, evaluator.evaluate(scores.filter(F.col("subset") == "test"))
    )


def _get_latest_inspections(inspections: DataFrame) -> DataFrame:
    """Return the latest conclusive inspection (``defect`` is 0 or 1) for each cut."""
    inspection = F.struct(
        "inspected_at", "inspection_id", F.col("defect").alias("label")
    )
    return (
        inspections.filter(F.col("defect").isin(0, 1))
        .groupBy(F.col("cut_id").alias("CutID"))
        .agg(F.max(inspection).alias("verdict"))
        .select("CutID", "verdict.*")
    )


def _build_features(lines: DataFrame, baselines_dir: str) -> DataFrame:
    """Build per-cut features: deviations from the program medians, plus baseline vibration.

    Settings vary widely between programs, so readings are normalized against a program baseline.
    All means are geometric, which excludes zeros and negative error codes from failed sensors and
    dampens their spikes. The baselines are saved because they are needed to score new cuts.
    """
    log_mean_sql = "avg(ln(reading)) FILTER (WHERE ItemName = '{0}') AS {0}"
    log_means = (
        extract_readings(lines, "CutID", "Program")
        .filter(F.isnotnull("CutID"))
        .groupBy("CutID", "Program")
        .agg(*[F.expr(log_mean_sql.format(name)) for name in PARAMETERS])
    )
    log_means = stage(log_means, "cut-levels")
    baselines = log_means.groupBy("Program").agg(
        *[F.percentile_approx(name, 0.5).alias(f"usual_{name}") for name in PARAMETERS]
    )
    baselines = save(baselines, baselines_dir)
    deviation_sql = "greatest(least(coalesce(avg({0} - usual_{0}), 0), {1}), -{1})"
    features = [
        F.expr(deviation_sql.format(name, _MAX_DEVIATION)) for name in PARAMETERS
    ]
    features.append(F.zeroifnull(F.avg("usual_Vibration")))
    return (
        lookup(log_means, baselines, ["Program"])
        .groupBy("CutID")
        .agg(F.array(features).alias("features"))
    )
