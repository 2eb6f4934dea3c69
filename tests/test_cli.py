"""End-to-end tests of the CLI commands. All input data is synthetic."""

import re

import pytest

from kerfline.cli import main
from kerfline.sinks.folder_table import FolderTable
from kerfline.sources.tables import SCHEMAS
from kerfline.tables.event_days import EventDayTable
from tests.builders import (
    timestamp_string_at,
    write_message_batches,
    make_df,
    make_message,
    timestamp_at,
    make_report_line,
    make_status_message,
    write_log_file,
)
from tests.comparison import column

SINGLE_DAY_ARGS = ("--first-day", "2025-03-04", "--last-day", "2025-03-04")


@pytest.fixture
def run(setting, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""
    setting("spark.sql.session.timeZone", "UTC")

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def logs(tmp_path):
    line = make_report_line(
        {"ItemValue": "471.0", "CompleteRate": "50"},
        CutID="c1",
        EventTime=timestamp_string_at(0),
    )
    write_log_file(tmp_path / "logs", "2025-03-04", "cutparam-12.log", line)
    write_log_file(
        tmp_path / "logs",
        "2025-03-05",
        "shipper-00.log",
        make_report_line({"Code": "E1"}),
    )
    return tmp_path / "logs"


@pytest.fixture
def stream(tmp_path):
    """Return the CLI options for a bounded streaming job over a few recorded messages."""
    source = write_message_batches(
        tmp_path / "recording",
        [make_status_message(0, 0, State="RUN"), make_message(1, "no JSON")],
    )
    return "--source", source, "--job-folder", tmp_path / "job", "--bounded"


def test_load_logs(run, logs, tmp_path):
    output_args = (
        "--csv",
        tmp_path / "csv",
        "--quarantine",
        tmp_path / "bad",
        "--table",
        "from_cli",
    )
    output = run("load-logs", logs, "--files", "cutparam-*", *output_args)
    assert "471.0" in output.partition("Completion report")[2] and "E1" not in output


def test_load_days_and_scan_days(spark, run, logs, tmp_path):
    run("load-days", logs, *SINGLE_DAY_ARGS, "--table-folder", tmp_path / "table")
    assert column(EventDayTable(spark, str(tmp_path / "table")).read(), "CutID") == [
        "c1"
    ]
    output = run("scan-days", logs, *SINGLE_DAY_ARGS)
    assert "cutparam-12.log" in output and "shipper" not in output


def test_sql_and_fragments(spark, run, logs, tmp_path):
    run(
        "sql",
        logs,
        "SELECT max(Code) AS code FROM cutparam",
        "--output",
        tmp_path / "out",
    )
    assert column(spark.read.parquet(str(tmp_path / "out")), "code") == ["E1"]
    assert '|"Code":"E1"' in run("fragments", logs, "--files", "shipper-*")


def test_load_calls(run, tmp_path):
    record_args = "--record", "1", "0", "--record", "short"
    output = run(
        "load-calls",
        *record_args,
        "--columns",
        "id",
        "from",
        "--quarantine",
        tmp_path / "bad",
    )
    assert "|id |from|" in output and "short" not in output


def test_probe_search_dedup_and_archive_collection(run, tmp_path):
    collection_args = "--store", tmp_path, "--collection", "probes"
    for _ in range(2):
        run("probe-store", *collection_args, "--count", 3)
    output = run("search-documents", *collection_args, "test>1", "test<3")
    assert re.findall(r"probe:\d", output) == ["probe:2"]
    assert run(
        "dedup-documents", *collection_args, "--removed", tmp_path / "removed"
    ).endswith("kept: 3\n")
    run(
        "archive-documents",
        *collection_args,
        "--archive",
        tmp_path / "archive",
        "--before",
        "2999-01-01",
    )
    assert "probe:" not in run("search-documents", *collection_args, "test>0")


def test_compact_table_and_list_obsolete(run, stream, tmp_path):
    run("store-statuses", *stream, "--table-folder", tmp_path / "statuses")
    assert "After: 1 folders, 1 files, 1 rows" in run(
        "compact-table", tmp_path / "statuses"
    )
    assert len(run("list-obsolete", tmp_path / "statuses").splitlines()) == 1


def test_read_archive_and_merge_topic(run, tmp_path):
    statuses = [
        make_status_message(offset, offset, MsgID=f"m{offset}") for offset in range(4)
    ]
    source_args = "--source", write_message_batches(tmp_path / "recording", statuses)
    range_args = "--start", "machine-status:0:1", "--end", "machine-status:0:3"
    assert sorted(
        re.findall(r'"m\d"', run("read-range", *source_args, *range_args))
    ) == ['"m1"', '"m2"']
    run(
        "archive-topics",
        *source_args,
        "--archive",
        tmp_path / "archive",
        "--until",
        "2025-03-05",
    )
    assert list(tmp_path.glob("archive/*/topic=machine-status/dt=2025-03-04"))
    output_args = (
        "--store",
        tmp_path,
        "--collection",
        "merged",
        "--quarantine",
        tmp_path / "bad",
    )
    assert run("merge-statuses", *source_args, *output_args).endswith("documents: 4\n")


def test_rows_option_limits_console_output(spark, run, tmp_path):
    recording = write_message_batches(
        tmp_path / "recording", [make_message(offset, "hello") for offset in range(30)]
    )
    args = "--source", recording, "--bounded", "--rows"
    assert run(*args, "all").count("hello") == 30
    assert run(*args, 3, "--transcript", tmp_path / "transcript").count("hello") == 3
    assert FolderTable(spark, f"{tmp_path}/transcript").read().count() == 30


def test_plan(run, awkward_dir):
    assert "line_index" in run("plan", "line_positional_index", awkward_dir)


def test_default_command_shows_message_values(run, stream):
    assert "no JSON" in run(*stream)


def test_show_new_skips_backlog(run, stream):
    assert "no JSON" not in run("show-new", *stream, "--topic", "machine-status")


def test_store_documents_and_replay_dead_letters(spark, run, stream, tmp_path):
    collection_args = "--store", tmp_path, "--collection", "statuses"
    assert run("store-documents", *stream, *collection_args).endswith(
        "stored documents: 1\n"
    )
    repairs = [
        (offset, "machine-status", 0, offset, b"{}", timestamp_at(0))
        for offset in range(3)
    ]
    make_df(spark, SCHEMAS["dead_letter_repairs"], repairs).write.parquet(
        f"{tmp_path}/repairs"
    )
    input_args = (
        "--dead-letters",
        tmp_path / "job/dead_letters",
        "--repairs",
        tmp_path / "repairs",
    )
    assert run("replay-dead-letters", *input_args, *collection_args).endswith(
        "open dead letters: 0\n"
    )


def test_route_statuses(run, stream, awkward_dir, tmp_path):
    run("route-statuses", *stream, "--machines", f"{awkward_dir}/machines.parquet")
    assert list(tmp_path.glob("job/plants/*/collection=plant-*"))


def test_maintain(run, stream):
    assert "RUN" in run("maintain", "latest-states", *stream)


def test_ingest_logs(spark, run, logs, tmp_path):
    run(
        "ingest-logs",
        logs,
        "--row-keys",
        "Code",
        "--job-folder",
        tmp_path / "job",
        "--bounded",
    )
    assert set(column(spark.read.parquet(f"{tmp_path}/job/rows"), "Code")) == {
        None,
        "E1",
    }
