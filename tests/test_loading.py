"""Test batch loads and their target tables. The malformed lines are synthetic."""

from datetime import date

import pytest

from kerfline.logs import loading
from kerfline.logs.discovery import discover_keys
from kerfline.operators.profiling import profile_columns
from kerfline.sinks.catalog import new_database
from kerfline.sinks.verdicts import filter_accepted, quarantined
from kerfline.sources.log_files import read_log_files
from kerfline.sources.tables import MESSAGE_SCHEMA
from kerfline.tables.cut_items import CutItemsTable
from kerfline.tables.event_days import EventDayTable
from kerfline.tables.growing import EvolvingSchemaTable
from kerfline.tables.typed_statuses import write_typed_statuses
from tests.builders import (
    DAY,
    timestamp_string_at,
    make_df,
    make_log_df,
    make_message,
    make_report_line,
    make_status_message,
    write_log_file,
)
from tests.comparison import assert_rows_equal, column

NEXT_DAY = date(2025, 3, 5)


def test_load_log_folder_writes_all_targets_and_never_overwrites(spark, tmp_path):
    log_dir, csv_dir, quarantine_dir = (
        tmp_path / name for name in ("logs", "csv", "quarantine")
    )
    write_log_file(
        log_dir,
        "2025-03-04",
        "a.log",
        make_report_line({"CompleteRate": "20"}, CutID="c1"),
        "{",
    )
    write_log_file(
        log_dir,
        "2025-03-05",
        "a.log",
        make_report_line({"CompleteRate": "21", "CutID": "a,b"}),
    )
    table = f"{new_database(spark, str(tmp_path / 'warehouse'))}.{loading.TABLE}"

    result_df = loading.load_log_folder(
        spark, str(log_dir), str(csv_dir), str(quarantine_dir), table
    )
    unused_dirs = [str(tmp_path / name) for name in ("other-csv", "other-quarantine")]
    for targets in (
        [str(csv_dir), unused_dirs[1], f"{table}_other"],
        [*unused_dirs, table],
    ):
        with pytest.raises(FileExistsError):
            loading.load_log_folder(spark, str(log_dir), *targets)

    assert_rows_equal(result_df, [(None, None, None, None, "21")])
    assert spark.table(table).columns == ["CutID", "CompleteRate", "row_CutID"]
    assert_rows_equal(
        spark.table(loading.VIEW), [("c1", "20", None), (None, "21", "a,b")]
    )
    csv_lines = [
        line
        for file in csv_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(csv_lines) == [',21,"a,b"', "c1,20,"]
    quarantined_df = spark.read.parquet(str(quarantine_dir)).drop("line_id")
    assert_rows_equal(quarantined_df, [(DAY, "a.log", "{", "not_object")])
    assert not list(tmp_path.glob("other-*"))


def test_arbitrary_keys_can_be_saved_as_table_columns(spark, tmp_path):
    keys = [
        "",
        "*",
        "0",
        "a,b;{}()=\t\n",
        "@timestamp",
        "İ",
        "i",
        "rowsdata",
        "line_text",
        "count",
    ]
    keys += [
        "_metadata",
        "_position",
        "_element",
        "_corrupt_record",
        "value",
        "column",
        "damaged",
    ]
    lines_df = make_log_df(
        spark, make_report_line(dict.fromkeys(keys, "1"), **dict.fromkeys(keys, "x"))
    )
    table = f"{new_database(spark, str(tmp_path))}.{loading.TABLE}"
    view_df = loading.publish_log(lines_df, discover_keys(lines_df).fields(), table)
    assert_rows_equal(view_df, [["x"] * len(keys) + ["1"] * len(keys)])
    assert column(profile_columns(view_df), "filled") == [1] * len(view_df.columns)


def test_query_log_exposes_all_discovered_columns(spark):
    lines_df = make_log_df(
        spark,
        make_report_line({"v": "2.5"}, {"v": "n/a"}, **{"Tool No": "T1"}),
        make_report_line({"w": "x"}),
    )
    result_df = loading.query_log(
        lines_df, "SELECT * EXCEPT (dt, file_name) FROM cutparam"
    )
    assert result_df.columns == ["line_id", "row_no", "Tool No", "v", "w"]
    expected = [
        (0, 0, "T1", "2.5", None),
        (0, 1, "T1", "n/a", None),
        (1, 0, None, None, "x"),
    ]
    assert_rows_equal(result_df, expected)
    total_df = spark.sql(
        "SELECT sum(as_number(v)) FROM cutparam WHERE `Tool No` = 'T1'"
    )
    assert_rows_equal(total_df, [(2.5,)])


def test_every_line_is_accepted_or_quarantined(spark, tmp_path):
    output_dir = str(tmp_path / "verdicts")
    assert column(
        loading.quarantine_bad_lines(make_log_df(spark, " {} ", ""), output_dir),
        "reason",
    ) == ["blank"]
    assert column(filter_accepted(spark.read.parquet(output_dir)), "line_text") == [
        " {} "
    ]


def test_deduplication_keeps_first_occurrence_of_each_line(spark, tmp_path):
    lines_df = make_log_df(spark, "a", "b", day=NEXT_DAY).union(
        make_log_df(spark, "a", "a ", "a", first_id=5)
    )
    loading.write_deduplicated_lines(lines_df, str(tmp_path / "log"))
    deduplicated_df = read_log_files(spark, str(tmp_path / "log")).select(
        "dt", "line_text"
    )
    assert_rows_equal(deduplicated_df, [(DAY, "a"), (DAY, "a "), (NEXT_DAY, "b")])


def test_reload_overwrites_only_requested_arrival_days(spark, tmp_path):
    def make_batch(day: date, value: str):
        return make_log_df(
            spark,
            make_report_line({"ItemValue": value}, EventTime=timestamp_string_at(0)),
            value,
            day=day,
        )

    table = EventDayTable(spark, str(tmp_path))
    table.load(make_batch(DAY, "on time").union(make_batch(NEXT_DAY, "late")))
    for _ in range(2):
        table.load(make_batch(NEXT_DAY, "corrected"), NEXT_DAY, NEXT_DAY)
    result_df = table.read().select("event_day", "dt", "ItemValue")
    assert_rows_equal(result_df, [(DAY, DAY, "on time"), (DAY, NEXT_DAY, "corrected")])
    assert_rows_equal(
        table.quarantined().select("line_text"), [("on time",), ("corrected",)]
    )


@pytest.mark.parametrize("order", ["old new", "new old old"])
def test_item_merges_are_order_independent(spark, tmp_path, order):
    def make_version(value: str, seconds: int, line_id: int):
        elements = {"ItemNo": "1", "ItemValue": value}, {
            "ItemValue": f"keyless {value}"
        }
        return make_log_df(
            spark,
            make_report_line(
                *elements, CutID="c", EventTime=timestamp_string_at(seconds)
            ),
            first_id=line_id,
        )

    versions = {
        "old": make_version("old", 0, line_id=9),
        "new": make_version("new", 1, line_id=2),
    }
    table = CutItemsTable(spark, str(tmp_path))
    for name in order.split():
        table.merge(versions[name])
    assert column(table.read(), "ItemValue") == ["new"]
    assert sorted(column(table.quarantined(), "ItemValue")) == [
        "keyless new",
        "keyless old",
    ]


def test_schema_evolution_preserves_old_rows_and_is_case_sensitive(spark, tmp_path):
    EvolvingSchemaTable(spark, str(tmp_path)).append(
        make_log_df(spark, make_report_line({"unit": "mm"})), load_no=1
    )
    table = EvolvingSchemaTable(spark, str(tmp_path))
    for _ in range(2):
        table.append(
            make_log_df(spark, make_report_line({"Unit": "rpm"}, **{"Tool No": None})),
            load_no=2,
        )
    result_df = table.read().select("load_no", "row_unit", "env_Tool No", "row_Unit_2")
    assert_rows_equal(result_df, [(1, "mm", None, None), (2, None, None, "rpm")])
    fill_report_df = (
        table.fill_report()
        .filter("load_no = 2")
        .select("column_name", "added_in", "filled")
    )
    assert_rows_equal(
        fill_report_df, [("row_unit", 1, 0), ("env_Tool No", 2, 0), ("row_Unit", 2, 1)]
    )


def test_write_typed_statuses_partitions_by_day_and_quarantines_rejects(
    spark, tmp_path
):
    messages = [
        make_status_message(0, 0, Load="full", Temp="20"),
        make_message(1, b"\xff"),
    ] * 2
    output_dir = tmp_path / "typed"
    typed_df = write_typed_statuses(
        make_df(spark, MESSAGE_SCHEMA, messages), str(output_dir)
    )
    assert_rows_equal(
        typed_df.select("load_pct", "temp_c", "unreadable"), [(None, 20.0, ["Load"])]
    )
    assert (output_dir / "verdict=accepted/msg_day=2025-03-04").is_dir()
    quarantined_df = quarantined(spark.read.parquet(str(output_dir))).select(
        "dead_letter.*"
    )
    assert_rows_equal(
        quarantined_df.select("msg_offset", "reason", "msg_value"),
        [(1, "not_utf8", b"\xff")],
    )
