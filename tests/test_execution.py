"""Tests of the physical plan properties that determine job cost on a large cluster."""

import json
import re

import pytest

from kerfline.logs.discovery import key_profile, line_findings
from kerfline.plans.catalog import PLANS
from kerfline.tables.event_days import EventDayTable
from tests.builders import timestamp_string_at, make_log_df, make_report_line


@pytest.mark.parametrize(
    "name",
    [
        "flatten_log_rows",
        "flatten_with_extras",
        "log_key_values",
        "completion_report",
        "threshold_integer_compare",
        "log_line_fragments",
        "salvage_damaged_lines",
        "flat_view_scan",
        "preview_first_rows",
    ],
)
def test_row_level_jobs_scan_once_without_shuffle(spark, awkward_dir, explain, name):
    plan = explain(PLANS[name](spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python", plan)


def test_filter_does_not_duplicate_json_parsing(spark, awkward_dir, explain):
    plan_nodes = explain(PLANS["completion_report"](spark, awkward_dir)).split("+- ")
    assert sum("from_json" in node for node in plan_nodes) == 1


def test_unused_fields_are_pruned(spark, awkward_dir, explain):
    plan = explain(PLANS["late_arrival_report"](spark, awkward_dir))
    assert "ItemValue" not in plan
    assert "ReadSchema: struct<dt:date,line_text:string>" in plan


def test_offset_audits_prune_payload_column(spark, awkward_dir, explain):
    for name in ("offset_gap_audit", "consumer_group_lag", "frequent_message_keys"):
        assert "msg_value" not in explain(PLANS[name](spark, awkward_dir))


def test_topic_filter_is_pushed_down(spark, awkward_dir, explain):
    plan = explain(PLANS["machine_utilization_daily"](spark, awkward_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(topic,machine-status\)", plan)


def test_event_day_filter_prunes_partitions(spark, tmp_path, explain):
    table = EventDayTable(spark, str(tmp_path))
    table.load(
        make_log_df(spark, make_report_line({}, EventTime=timestamp_string_at(0)))
    )
    plan = explain(table.read().filter("event_day = DATE '2025-03-04'"))
    assert re.search(
        r"PartitionFilters: \[.*verdict#\d+ = accepted.*event_day#\d+ = 2025", plan
    )


@pytest.mark.parametrize("name", ["offset_range_read", "store_topic_reconcile"])
def test_offset_bounds_are_pushed_down(spark, awkward_dir, explain, name):
    plan = explain(PLANS[name](spark, awkward_dir))
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(msg_offset,\d+\)", plan)


@pytest.mark.parametrize("step", [line_findings, key_profile])
def test_key_discovery_does_not_shuffle_valid_line_text(spark, explain, step):
    lines_with_whitespace = (
        json.dumps({"CutID": n, "RowsData": [{"v": str(n)}]}) for n in range(99)
    )
    result_df = step(make_log_df(spark, *lines_with_whitespace))
    post_shuffle_plan, _, _ = explain(result_df).rpartition("Exchange")
    assert "line_text" not in post_shuffle_plan and result_df.count() == 2
