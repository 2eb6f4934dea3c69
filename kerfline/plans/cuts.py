"""Reporting and machine learning plans for cuts and their readings."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from kerfline.analytics import anomalies, cuts, defects, lots, readings, regimes
from kerfline.sources.tables import read_table, read_table_for_parsing
from kerfline.workspace import new_folder, save

# Cuts inspected at or after this time form the defect classifier's test set.
TRAIN_BEFORE = datetime(2025, 3, 12, tzinfo=timezone.utc)


def cut_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cut's machine, program, time span, items and progress."""
    return cuts.summarize_cuts(_read_cut_log(spark, data_dir))


def lot_quality_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lot's machines, cuts, first-pass yield and remaining defective cuts."""
    inspections = read_table(spark, data_dir, "cut_inspections")
    return lots.trace_lots(_read_cut_log(spark, data_dir), inspections)


def plant_output_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started and completed cuts per machine, per plant and overall."""
    return cuts.roll_up_output(
        _read_cut_log(spark, data_dir), read_table(spark, data_dir, "machines")
    )


def slowest_cuts_per_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest completed cuts for each program."""
    return cuts.find_slowest_cuts(_read_cut_log(spark, data_dir))


def approx_distinct_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cut counts per day, per program and overall from stored daily sketches."""
    sketches = cuts.sketch_cuts(_read_cut_log(spark, data_dir))
    return cuts.estimate_cuts(save(sketches, new_folder(spark, "cut-sketches")))


def sample_cuts_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of each machine's cuts and save their lines as a new log."""
    return cuts.sample_cuts(
        _read_cut_log(spark, data_dir), new_folder(spark, "sample-log")
    )


def item_value_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each parameter per program."""
    return readings.compute_value_statistics(_read_cut_log(spark, data_dir))


def approx_item_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper quantiles of each parameter per machine."""
    return readings.estimate_quantiles(_read_cut_log(spark, data_dir))


def cut_parameter_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the readings to one row per cut with one numeric column per parameter."""
    return readings.pivot_parameters(_read_cut_log(spark, data_dir))


def out_of_limit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings outside the limits in effect when they were taken."""
    limits = read_table(spark, data_dir, "item_limits")
    return readings.find_limit_violations(_read_cut_log(spark, data_dir), limits)


def clipped_item_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-sigma control limits per program and parameter, excluding outliers."""
    return readings.compute_control_limits(_read_cut_log(spark, data_dir))


def cut_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cuts into four operating regimes and report each cut's distance to its centroid."""
    return regimes.cluster_cuts(
        _read_cut_log(spark, data_dir), new_folder(spark, "regime-model")
    )


def cut_defect_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cut's defect probability and print the ROC AUC on the test set."""
    inspections = read_table(spark, data_dir, "cut_inspections")
    model_dir = new_folder(spark, "defect-model")
    result = defects.score_defects(
        _read_cut_log(spark, data_dir), inspections, TRAIN_BEFORE, model_dir
    )
    print(f"Area under the ROC curve on the test cuts: {result.test_auc}")
    return result.scores


def cut_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cuts by their deviation from their program's baseline."""
    return anomalies.rank_anomalies(_read_cut_log(spark, data_dir))


def _read_cut_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_for_parsing(spark, data_dir, "cutparam_lines")
