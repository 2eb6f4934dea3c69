"""Evaluate the trained models against held-out cuts and simple baselines."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerfline.analytics.anomalies import rank_anomalies
from kerfline.analytics.defects import score_defects
from kerfline.analytics.regimes import FEATURES, cluster_cuts
from kerfline.plans.cuts import TRAIN_BEFORE
from kerfline.plans.sql import load_statements
from kerfline.sources.tables import SCHEMAS, read_table
from tests.builders import make_df, make_log_df, make_report_line
from tests.comparison import assert_rows_equal, records, query_duckdb


def index_by_cut(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).set_index("CutID", verify_integrity=True).sort_index()


def query_mean_readings(data_dir: str) -> pd.DataFrame:
    return index_by_cut(
        query_duckdb(data_dir, load_statements()["cut_parameter_matrix"])
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    margins = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


def test_defect_auc_is_comparable_to_vibration_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    lines_df = read_table(spark, sample_dir, "cutparam_lines")
    inspections_df = read_table(spark, sample_dir, "cut_inspections")
    result = score_defects(
        lines_df, inspections_df, TRAIN_BEFORE, str(tmp_path / "model")
    )
    cuts = index_by_cut(records(result.scores)).join(
        query_mean_readings(sample_dir), how="outer"
    )
    assert cuts["score"].between(0, 1).all()
    test_set = cuts[cuts["subset"] == "test"]
    assert result.test_auc == pytest.approx(
        area_under_curve(test_set["score"], test_set["label"])
    )
    test_set = test_set.dropna(subset="Vibration")
    baseline_auc = area_under_curve(test_set["Vibration"], test_set["label"])
    assert area_under_curve(test_set["score"], test_set["label"]) >= baseline_auc - 0.05

    flipped_label = F.when(F.col("inspected_at") >= TRAIN_BEFORE, 1 - F.col("defect"))
    flipped_df = inspections_df.withColumn(
        "defect", F.coalesce(flipped_label, "defect")
    )
    flipped_result = score_defects(
        lines_df, flipped_df, TRAIN_BEFORE, str(tmp_path / "flipped")
    )
    assert_rows_equal(
        flipped_result.scores.drop("label"), records(result.scores.drop("label"))
    )


def test_scores_default_to_half_for_single_class_training_data(spark, tmp_path):
    lines_df = make_log_df(
        spark, *[make_report_line({}, CutID=cut_id) for cut_id in "abc"]
    )
    before_cutoff = TRAIN_BEFORE - timedelta(seconds=1)
    inspections = [
        ("a", before_cutoff, 0),
        ("a", before_cutoff, 1),
        ("a", TRAIN_BEFORE, None),
    ]
    inspections += [
        ("b", before_cutoff, 1),
        ("b", TRAIN_BEFORE, 0),
        (None, before_cutoff, 0),
    ]
    rows = [
        (inspection_id, *inspection)
        for inspection_id, inspection in enumerate(inspections)
    ]
    inspections_df = make_df(spark, SCHEMAS["cut_inspections"], rows)
    result = score_defects(lines_df, inspections_df, TRAIN_BEFORE, str(tmp_path))
    expected = [
        ("a", "train", 1, 0.5),
        ("b", "test", 0, 0.5),
        ("c", "unlabeled", None, 0.5),
    ]
    assert_rows_equal(result.scores, expected)
    assert result.test_auc is None


def test_cluster_inertia_does_not_exceed_spindle_speed_quartile_baseline(
    spark, plant_dir, tmp_path
):
    features = query_mean_readings(plant_dir)[list(FEATURES)].dropna()
    winsorized = features.clip(
        features.quantile(0.01), features.quantile(0.99), axis="columns"
    )
    points = ((winsorized - winsorized.mean()) / winsorized.std(ddof=0)).fillna(0)
    lines_df = read_table(spark, plant_dir, "cutparam_lines")
    assignments = index_by_cut(records(cluster_cuts(lines_df, str(tmp_path))))
    assert list(assignments.index) == list(points.index) and set(
        assignments["cluster_no"]
    ) <= {0, 1, 2, 3}

    centroids = points.groupby(assignments["cluster_no"]).mean()
    distances = np.linalg.norm(
        points.to_numpy() - centroids.loc[assignments["cluster_no"]], axis=1
    )
    assert assignments["distance"].to_numpy() == pytest.approx(distances, abs=1e-9)
    min_distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.mean(distances <= min_distances + 1e-9) >= 0.99
    buckets = np.array_split(
        points.sort_values("SpindleSpeed", kind="stable").to_numpy(), 4
    )
    assert (distances**2).sum() <= sum(
        bucket.var(axis=0).sum() * len(bucket) for bucket in buckets
    ) + 1e-9
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/means"), centroids.itertuples(name=None)
    )
    assert spark.read.parquet(f"{tmp_path}/scaling").count() == len(FEATURES)


def test_cuts_deviating_from_program_profile_rank_first(spark):
    rng = random.Random(11)

    def make_cut_line(
        cut_id: str, program: str, profile, item: str = "SpindleLoad"
    ) -> str:
        readings = [
            {
                "ItemName": item,
                "ItemValue": rng.gauss(profile(rate), 1),
                "CompleteRate": rate,
            }
            for rate in range(2, 100, 4)
        ]
        return make_report_line(*readings, CutID=cut_id, Program=program)

    spike = {"ItemName": "SpindleLoad", "ItemValue": 1e9, "CompleteRate": 50}
    lines = [
        make_cut_line(f"rising {n}", "rising", lambda rate: rate) for n in range(40)
    ]
    lines += [make_cut_line(f"level {n}", "level", lambda _: 500) for n in range(40)]
    lines += [
        make_cut_line("backwards", "rising", lambda rate: 100 - rate),
        make_cut_line("shifted", "level", lambda _: 505),
        make_cut_line("one spike", "level", lambda rate: 1e9 if rate == 50 else 500),
        make_cut_line("incomparable", "level", lambda _: 1, item="Unknown"),
        make_report_line(spike, CutID="nothing but a spike", Program="level"),
        make_report_line(
            {"ItemName": "SpindleLoad", "ItemValue": 300},
            CutID="rare",
            Program="seen once",
        ),
        make_report_line(CutID="without readings"),
    ]
    ranking = records(rank_anomalies(make_log_df(spark, *lines)).orderBy("place"))
    assert [row["place"] for row in ranking] == list(range(1, 88))
    assert {row["CutID"] for row in ranking[:2]} == {"backwards", "shifted"}
    assert ranking[2]["CutID"] == "nothing but a spike"
    assert ranking[1]["score"] > 2 * ranking[3]["score"]
    by_cut = {row["CutID"]: (row["readings"], row["worst_item"]) for row in ranking}
    assert (by_cut["rare"], by_cut["without readings"]) == (
        (1, "SpindleLoad"),
        (0, None),
    )
