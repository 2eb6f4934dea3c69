"""Test reports and audits on small synthetic inputs against hand-computed results."""

from datetime import timedelta

import pytest

from kerfline.analytics import calls
from kerfline.analytics.readings import find_limit_violations
from kerfline.documents.maintenance import compute_partition_coverage
from kerfline.logs.completion import daily_progress
from kerfline.logs.parsing import flatten_lines
from kerfline.logs.schema import cut_fields
from kerfline.plans.catalog import PLANS
from kerfline.sources.broker import RecordedSource
from kerfline.sources.tables import DOCUMENT_SCHEMA, SCHEMAS
from kerfline.tables.topic_archive import TopicArchive
from tests.builders import (
    DAY,
    timestamp_string_at,
    write_message_batches,
    make_df,
    make_log_rows,
    make_log_df,
    make_message,
    timestamp_at,
    make_report_line,
    make_status_message,
    write_tables,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables to a data directory and runs a plan on it."""
    return lambda name, **tables: PLANS[name](spark, write_tables(tmp_path, **tables))


def test_both_threshold_reports_preserve_numeric_literals(run):
    rates = [
        "12345678.5",
        "1e2",
        "20.99999999999999999999",
        "1e999",
        "0.0001",
        "20",
        '"21%"',
    ]
    lines = make_log_rows(
        f'{{"RowsData":[{{"CompleteRate":{rate}}}]}}' for rate in rates
    )
    exact_df = run("completion_report", cutparam_lines=lines)
    assert_rows_equal(exact_df.select("line_id", "CompleteRate"), enumerate(rates[:3]))
    integer_df = run("threshold_integer_compare", cutparam_lines=lines)
    assert_rows_equal(
        integer_df.select("CompleteRate", "whole_rate"), [("12345678.5", 12345678)]
    )


def test_flat_view_has_a_column_for_every_key(run):
    line_with_rows = make_report_line({"a": "1"}, {"Note": "row"}, Note="line")
    lines = make_log_rows(
        [line_with_rows, "damaged", make_report_line(b="without rows")]
    )
    view_df = run("flat_view_scan", cutparam_lines=lines).drop("dt", "file_name")
    assert sorted(view_df.columns) == ["Note", "a", "line_id", "row_Note", "row_no"]
    assert_rows_equal(
        view_df.select("row_no", "Note", "row_Note", "a"),
        [(0, "line", None, "1"), (1, "line", "row", None)],
    )


def test_missing_items(run):
    def make_cut_line(cut_id: str, *item_numbers) -> str:
        return make_report_line(
            *({"ItemNo": item_no} for item_no in item_numbers), CutID=cut_id
        )

    lines = make_log_rows(
        [
            make_cut_line("gaps", 2, 2, "x"),
            make_cut_line("gaps", 5),
            make_cut_line("whole", 1, 2),
        ]
    )
    assert_rows_equal(
        run("missing_cut_items", cutparam_lines=lines), [("gaps", 5, 2, 3)]
    )


def test_resent_original_does_not_mask_correction(run):
    def make_item_line(value: str, item_no: str = "1") -> str:
        return make_report_line({"ItemNo": item_no, "ItemValue": value}, CutID="c")

    first_day_rows = make_log_rows(
        [make_item_line("A"), make_item_line("same", "2")], first_id=50
    )
    next_day_rows = make_log_rows(
        [make_item_line("B"), make_item_line("A"), make_item_line("same", "2")],
        DAY + timedelta(1),
        first_id=7,
    )
    corrected_df = run(
        "corrected_cut_items", cutparam_lines=first_day_rows + next_day_rows
    )
    assert_rows_equal(corrected_df, [("c", "1", 3, "A", "B", 7)])


def test_clock_offsets(run):
    messages = [
        make_message(
            offset, {"MachineID": "M1", "EventTime": timestamp_string_at(skew_seconds)}
        )
        for offset, skew_seconds in enumerate([60, 61, -300])
    ]
    clock_offsets_df = run(
        "machine_clock_offsets", machine_messages=messages + messages[1:]
    )
    assert_rows_equal(clock_offsets_df, [("M1", DAY, 3, 1, 1, -300, 61)])


def test_redeliveries_retries_and_reused_ids(run):
    messages = [
        make_status_message(offset, seconds, MsgID="m")
        for offset, seconds in [(0, 0), (0, 0), (1, 0), (2, 9)]
    ]
    assert_rows_equal(
        run("status_retry_audit", machine_messages=messages), [("M1", 3, 1, 1, 1)]
    )


def test_unregistered_machines(run):
    unregistered_df = run(
        "unregistered_machines",
        cutparam_lines=make_log_rows(
            make_report_line(MachineID=machine_id)
            for machine_id in ("M1", " m1", " m1")
        ),
        machine_messages=[
            make_status_message(0, 0, " m1"),
            make_status_message(1, 0, "M9"),
            make_status_message(1, 0, "M9"),
        ],
        machines=[("M1", None, None)],
    )
    assert_rows_equal(unregistered_df, [(" m1", 2, 1, "M1"), ("M9", 0, 1, None)])


def test_lot_quality_uses_first_and_last_inspection_results(run):
    cuts = [("L", "reworked", "M2"), ("L", "reworked", "M1"), ("L", "spoiled", None)]
    cuts += [("K", "new", None)]
    lines = make_log_rows(
        make_report_line(LotNo=lot_no, CutID=cut_id, MachineID=machine_id)
        for lot_no, cut_id, machine_id in cuts
    )
    inspections = [
        ("reworked", 0, 1),
        ("reworked", 1, 0),
        ("spoiled", 0, 0),
        ("spoiled", 0, 1),
    ]
    inspections += [("new", 0, None)]
    lots_df = run(
        "lot_quality_trace",
        cutparam_lines=lines,
        cut_inspections=[
            (n, cut_id, timestamp_at(seconds), defect)
            for n, (cut_id, seconds, defect) in enumerate(inspections)
        ],
    )
    assert_rows_equal(
        lots_df,
        [("L", ["M1", "M2"], 2, 2, 0.5, ["spoiled"]), ("K", [], 1, 0, None, [])],
    )


def test_daily_progress(spark):
    rates = {"CompleteRate": "20"}, {"CompleteRate": "20.5"}
    lines_df = make_log_df(
        spark,
        *(make_report_line(*rates, MachineID="M1", CutID=cut_id) for cut_id in "aab"),
    )
    assert_rows_equal(
        daily_progress(flatten_lines(lines_df, cut_fields())), [(DAY, "M1", 6, 3, 2)]
    )


def test_partition_coverage_detects_duplicate_ids(spark):
    ids = ["a:b:0:4", "a:b:0:4", "a:b:0:9", "a:b:1:2"]
    documents_df = make_df(
        spark, DOCUMENT_SCHEMA, [(doc_id, "{}", None) for doc_id in ids]
    )
    assert_rows_equal(
        compute_partition_coverage(documents_df), [(0, 3, 2, 4, 9), (1, 1, 1, 2, 2)]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_limits_apply_as_of_event_time_with_or_without_broadcast(
    spark, broadcast_bytes
):
    revisions = [
        (1, "P", "Feed", timestamp_at(0), 0.0, 10.0),
        (2, "P", "Feed", timestamp_at(60), 20.0, None),
    ]
    readings = [(-1, 99), (0, 15), (59, 10), (60, 15), (61, 99)]
    lines_df = make_log_df(
        spark,
        *(
            make_report_line(
                {"ItemName": "Feed", "ItemValue": value},
                Program="P",
                EventTime=timestamp_string_at(seconds),
            )
            for seconds, value in readings
        ),
    )
    violations_df = find_limit_violations(
        lines_df, make_df(spark, SCHEMAS["item_limits"], revisions), broadcast_bytes
    )
    assert_rows_equal(
        violations_df.select("line_id", "limit_id", "side"),
        [(1, 1, "high"), (3, 2, "low")],
    )


def test_both_call_jobs_quarantine_invalid_records(spark, tmp_path):
    valid_cells = ["1", "0", timestamp_string_at(0), "5", "21", "101"]
    cell_arrays = [
        valid_cells,
        None,
        valid_cells[:5],
        [None, *valid_cells[1:]],
        [*valid_cells[:2], "noon", *valid_cells[3:]],
    ]
    cell_arrays.append([*valid_cells[:3], "-5", *valid_cells[4:]])
    records_df = make_df(spark, SCHEMAS["call_records"], enumerate(cell_arrays))
    assert calls.load_calls(records_df, f"{tmp_path}/load").count() == 4
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/load"), [(1, None), (2, valid_cells[:5])]
    )
    assert (
        calls.aggregate_switch_traffic(records_df, f"{tmp_path}/traffic").count() == 1
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/traffic").select("record_id", "reason"),
        enumerate(
            ["cell_count", "cell_count", "no_call_id", "bad_time", "bad_duration"], 1
        ),
    )


def test_interrupted_archive_load_resumes_without_duplicates(
    spark, tmp_path, stop_after_write
):
    initial_messages = [
        make_message(3, b"\xff", sent=-1),
        make_message(5, None, sent=0),
        make_message(6, "", sent=-1),
    ]
    source = RecordedSource(
        spark, write_message_batches(tmp_path / "recording", initial_messages * 2)
    )
    archive = TopicArchive(spark, str(tmp_path / "archive"))
    stop_after_write("archive")
    with pytest.raises(InterruptedError):
        archive.load(source, until=timestamp_at(0))
    write_message_batches(
        tmp_path / "recording", [make_message(0, "new", topic="", partition=4)]
    )
    for _ in range(2):
        archive.load(source)
    assert_rows_equal(
        archive.read().selectExpr(
            "length(topic) > 0", "msg_offset", "msg_value", "run_no"
        ),
        [
            (True, 3, b"\xff", 1),
            (True, 5, None, 2),
            (True, 6, b"", 2),
            (False, 0, b"new", 2),
        ],
    )
