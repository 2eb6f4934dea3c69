"""Tests comparing sketch estimates and samples with exact results."""

import math
from collections import Counter

from kerfline.analytics.cuts import estimate_cuts, sample_cuts, sketch_cuts
from kerfline.messages.traffic import frequent_keys
from kerfline.plans.cuts import (
    approx_distinct_cuts,
    approx_item_quantiles,
    sample_cuts_by_machine,
)
from kerfline.plans.messages import frequent_message_keys
from kerfline.plans.sql import with_shared_ctes
from kerfline.sources.log_files import read_log_files
from tests.builders import make_log_df, make_report_line
from tests.comparison import column, records, query_duckdb


def index_by_key(rows: list[dict], *key_columns: str) -> dict:
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query_exact_results(data_dir: str, query: str, *key_columns: str) -> dict:
    return index_by_key(query_duckdb(data_dir, with_shared_ctes(query)), *key_columns)


def test_approx_distinct_cuts_are_within_five_percent(spark, plant_dir):
    query = """
        SELECT ['day', 'program', 'all'][1 + grouping(dt) + grouping(Program)] AS grain,
            dt, Program, count(*) AS line_count, count(DISTINCT CutID) AS cuts
        FROM cut_lines WHERE CutID IS NOT NULL GROUP BY ROLLUP (Program, dt)"""
    key_columns = ("grain", "dt", "Program")
    exact = query_exact_results(plant_dir, query, *key_columns)
    estimates = index_by_key(
        records(approx_distinct_cuts(spark, plant_dir)), *key_columns
    )
    assert estimates.keys() == exact.keys()
    for group, row in exact.items():
        assert estimates[group]["line_count"] == row["line_count"]
        assert abs(estimates[group]["approx_cuts"] - row["cuts"]) <= 0.05 * row["cuts"]


def test_sketches_have_bounded_size_and_deduplicate_cuts_across_days(spark):
    lines_df = spark.range(200_000).selectExpr(
        "date_from_unix_date(int(id % 2)) AS dt",
        "to_json(struct(id div 2 AS CutID)) AS line_text",
    )
    sketches_df = sketch_cuts(lines_df)
    assert max(map(len, column(sketches_df, "sketch"))) < 17_000
    assert all(
        abs(n - 100_000) < 3_000
        for n in column(estimate_cuts(sketches_df), "approx_cuts")
    )


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, plant_dir
):
    query = """
        SELECT MachineID, ItemName, list(reading ORDER BY reading) AS readings
        FROM flat_rows WHERE reading IS NOT NULL GROUP BY ALL"""
    exact = query_exact_results(plant_dir, query, "MachineID", "ItemName")
    estimates = index_by_key(
        records(approx_item_quantiles(spark, plant_dir)), "MachineID", "ItemName"
    )
    assert estimates.keys() == exact.keys()
    for group, row in estimates.items():
        values = exact[group]["readings"]
        reading_count = row["readings"]
        assert reading_count == len(values)
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            min_rank = math.floor((quantile - 0.01) * reading_count)
            max_rank = math.ceil((quantile + 0.01) * reading_count)
            assert row[name] in values[max(min_rank - 1, 0) : max_rank]


def test_reports_all_frequent_keys_and_excludes_rare_keys(spark, plant_dir):
    query = """
        SELECT topic, msg_key, count(*) AS own, sum(count(*)) OVER (PARTITION BY topic) AS keyed
        FROM machine_messages WHERE msg_key IS NOT NULL GROUP BY topic, msg_key"""
    exact = query_exact_results(plant_dir, query, "topic", "msg_key")
    estimates = index_by_key(
        records(frequent_message_keys(spark, plant_dir)), "topic", "msg_key"
    )
    assert estimates.keys() >= {
        key for key, row in exact.items() if row["own"] >= row["keyed"] / 100
    }
    for key, row in estimates.items():
        exact_count = exact[key]["own"]
        total_keyed_rows = exact[key]["keyed"]
        assert row["keyed_rows"] == total_keyed_rows
        assert (
            abs(row["approx_rows"] - exact_count)
            <= total_keyed_rows / 200
            <= exact_count
        )


def test_detects_frequent_key_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    messages_df = spark.range(500_000).selectExpr(
        "'t' AS topic", f"binary({key_expr}) AS msg_key"
    )
    (row,) = records(frequent_keys(messages_df))
    assert row["msg_key"] == b"frequent" and abs(row["approx_rows"] - 5_000) <= 500


def test_samples_ten_percent_of_cuts_per_machine(spark, plant_dir):
    query = """
        SELECT MachineID, CutID, count(*) OVER (PARTITION BY MachineID) AS machine_cuts,
            count(*) AS line_count
        FROM cut_lines WHERE MachineID IS NOT NULL AND CutID IS NOT NULL GROUP BY 1, 2"""
    exact = query_exact_results(plant_dir, query, "MachineID", "CutID")
    sampled = index_by_key(
        records(sample_cuts_by_machine(spark, plant_dir)), "MachineID", "CutID"
    )
    assert all(row == exact[cut_key] for cut_key, row in sampled.items())
    expected_counts = {
        machine_id: math.ceil(row["machine_cuts"] / 10)
        for (machine_id, _), row in exact.items()
    }
    assert Counter(machine_id for machine_id, _ in sampled) == expected_counts


def test_sample_is_unbiased_and_independent_of_order_and_duplicates(spark, tmp_path):
    def make_cut_line(cut_id: str) -> str:
        return make_report_line(MachineID="M1", CutID=cut_id)

    lines = [make_cut_line(f"{cut_no:04}") for cut_no in range(4_000)]
    sampled_ids = column(
        sample_cuts(make_log_df(spark, *lines), str(tmp_path / "once")), "CutID"
    )
    resampled_ids = column(
        sample_cuts(make_log_df(spark, *lines[::-1], *lines), str(tmp_path / "twice")),
        "CutID",
    )
    assert sorted(sampled_ids) == sorted(resampled_ids)
    assert 160 <= sum(cut_id < "2000" for cut_id in sampled_ids) <= 240
    written_lines = column(read_log_files(spark, str(tmp_path / "twice")), "line_text")
    assert sorted(written_lines) == sorted(map(make_cut_line, sampled_ids * 2))
