"""Tests for streaming jobs across micro-batches, with injected failures. All input is synthetic."""

import json
import re
import threading
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from kerfline.documents.building import with_message_origin
from kerfline.logs.schema import declare_fields
from kerfline.plans.sql import load_statements, with_shared_ctes
from kerfline.sinks.collections import FolderCollection
from kerfline.sinks.folder_table import FolderTable
from kerfline.sinks.verdicts import quarantined
from kerfline.sources.broker import RecordedSource
from kerfline.sources.tables import read_table
from kerfline.streaming import (
    alarm_matches,
    cut_log,
    cutoff,
    display,
    monitoring,
    storing,
)
from kerfline.streaming.deliveries import ProcessedOffsets
from kerfline.streaming.runner import Job, run_batches
from tests.awkward_plant import generate_edge_case_tables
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
from tests.comparison import assert_matches_sql, assert_rows_equal, column, records

# Each job's final table must match the named SQL statement run over the full input.
JOBS = {
    "stream_record_count": display.count_records,
    "stream_latest_machine_state": monitoring.track_latest_states,
    "stream_machine_windows": monitoring.track_windows,
    "stream_activity_sessions": monitoring.track_sessions,
    "stream_flatten_cut_log": cut_log.report_completion,
    "stream_dedup_statuses": storing.pass_distinct_statuses,
    "stream_report_alarm_join": alarm_matches.match_reports_with_alarms,
}


@pytest.fixture
def job(tmp_path) -> Job:
    return Job(str(tmp_path / "job"), bounded=True)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends message batches to a recording and returns a source for it."""
    return lambda *batches: RecordedSource(
        spark, write_message_batches(tmp_path / "recording", *batches), 1
    )


@pytest.fixture(scope="module")
def halves() -> tuple[list, list]:
    """Split the shuffled edge-case messages into two batches with many late or duplicate records."""
    messages = generate_edge_case_tables()["machine_messages"]
    return messages[::2], messages[1::2]


def simulate_uncommitted_batch(tmp_path, batch_id: int) -> None:
    """Delete checkpoint commit files to simulate a crash just before ``batch_id`` commits."""
    for commit_file in (tmp_path / "job/checkpoint/commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_streaming_result_matches_batch_sql_after_replay(
    name, job, arrive, halves, awkward_dir, tmp_path, setting
):
    setting("spark.sql.shuffle.partitions", "2")
    JOBS[name](arrive(halves[0]), job)
    simulate_uncommitted_batch(tmp_path, 0)
    assert_matches_sql(
        JOBS[name](arrive(halves[1]), job), awkward_dir, load_statements()[name]
    )


@pytest.mark.parametrize("table", ["collection", "stored_count", "seen_offsets"])
def test_documents_are_stored_exactly_once_across_failures(
    spark, table, job, arrive, halves, stop_after_write, awkward_dir, capsys
):
    source = arrive(*halves)
    collection = FolderCollection(spark, job.path("collection"))
    stop_after_write(table)
    with pytest.raises(StreamingQueryException, match="power cut"):
        storing.store_documents(source, collection, job)
    storing.store_documents(source, collection, job)
    commits_before = collection.table.commits()
    storing.store_documents(source, collection, job)
    assert collection.table.commits() == commits_before

    offsets_sql = "SELECT msg_partition, msg_offset FROM checked WHERE topic = 'machine-status' AND obj"
    stored_df = with_message_origin(collection.read())
    dead_letters = storing.dead_letter_table(spark, job)
    for df, condition in ((stored_df, "IS NOT NULL"), (dead_letters.read(), "IS NULL")):
        expected_sql = with_shared_ctes(f"{offsets_sql} {condition}")
        assert_matches_sql(
            df.select("msg_partition", "msg_offset"), awkward_dir, expected_sql
        )
    assert capsys.readouterr().out.endswith(f"stored documents: {stored_df.count()}\n")


def test_stored_document_contains_payload_and_processing_time(spark, job, arrive):
    payload = '{"log_time":"own","Serial":12345678901234567890,"Diag":{"log_time":null},"Load":1.50}'
    collection = FolderCollection(spark, job.path("collection"))
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    storing.store_documents(
        arrive([make_message(7, payload, partition=2)]), collection, job
    )
    (document,) = records(collection.read())
    assert document["doc_id"] == "machine-status:2:7"
    assert (
        start_time
        <= document["log_time"]
        <= datetime.now(timezone.utc).replace(tzinfo=None)
    )
    iso_timestamp = document["log_time"].isoformat(timespec="milliseconds") + "Z"
    assert json.loads(document["doc_text"]) == {
        **json.loads(payload),
        "log_time": iso_timestamp,
    }


def test_statuses_are_routed_by_plant(spark, job, arrive, awkward_dir):
    first_batch = [make_status_message(0, 0, "M1"), make_status_message(1, 0, "M2")]
    source = arrive(first_batch, [*first_batch, make_status_message(2, 0, "stranger")])
    routed_df = storing.route_by_plant(
        source, read_table(spark, awkward_dir, "machines"), job
    )
    assert_rows_equal(
        routed_df.select("MachineID", "registered", "collection"),
        [
            ("M1", True, "plant-a/b=c"),
            ("M2", True, "no-plant"),
            ("stranger", False, "no-plant"),
        ],
    )


def test_processed_offsets_filter_only_exact_matches(spark, tmp_path):
    def make_offsets_df(offsets, topic="t", partition=0):
        rows = [(topic, partition, offset) for offset in offsets]
        return make_df(
            spark, "topic string, msg_partition int, msg_offset bigint", rows
        )

    tracker = ProcessedOffsets(spark, str(tmp_path))
    seen_offsets = [0, 63, 2**18, 2**62]
    tracker.record(make_offsets_df(seen_offsets), "batch.0")
    other_partitions_df = make_offsets_df([0], topic="u").union(
        make_offsets_df([0], partition=1)
    )
    unseen_df = make_offsets_df([1, 64, 2**18 - 1, 2**62 + 64]).union(
        other_partitions_df
    )
    assert_rows_equal(
        tracker.unseen(make_offsets_df(seen_offsets).union(unseen_df)),
        records(unseen_df),
    )


def test_duplicate_events_are_stored_once_in_state(
    spark, job, arrive, stop_after_write
):
    alarm = make_status_message(0, 299, State="ALARM", CutID="c")
    cut_report = make_message(
        0,
        make_report_line(CutID="c", EventTime=timestamp_string_at(-1)),
        topic="cut-log",
    )
    source = arrive([alarm] * 3_000, [alarm, cut_report], [cut_report])
    join_job, dedup_job = (
        Job(job.path(name), bounded=True) for name in ("matching", "passing")
    )
    stop_after_write("matches")
    with pytest.raises(StreamingQueryException, match="power cut"):
        alarm_matches.match_reports_with_alarms(source, join_job)
    matches_df = alarm_matches.match_reports_with_alarms(source, join_job)
    assert column(matches_df, "seconds_after") == [300]
    assert FolderTable(spark, join_job.path("events")).read().count() == 2
    assert storing.pass_distinct_statuses(source, dedup_job).count() == 1
    assert FolderTable(spark, dedup_job.path("digests")).read().count() == 1


def test_job_leaves_session_config_unchanged(spark, job, arrive):
    original_conf = spark.conf.getAll
    run_batches(arrive([make_status_message(0, 0)]).stream(), job, lambda *_: None)
    assert spark.conf.getAll == original_conf


def test_late_events_do_not_reopen_closed_window(spark, job, arrive, stop_after_write):
    alarm = make_status_message(0, 0, State="ALARM")
    source = arrive(
        [
            alarm,
            make_status_message(1, 2_400),
            make_status_message(2, 2_401),
            make_status_message(3, 0, "M2"),
        ],
        [
            make_status_message(4, 599),
            make_status_message(5, 600),
            make_status_message(10, 10, "M2"),
            alarm,
        ],
    )
    stop_after_write("closed_windows")
    with pytest.raises(StreamingQueryException, match="power cut"):
        cutoff.close_windows(source, job)
    tables = cutoff.close_windows(source, job)
    assert_rows_equal(tables.closed.read(), [("M1", timestamp_at(0), 1, 1)])
    assert_rows_equal(
        tables.diverted.read().select("msg_offset", "reason"), [(4, "late")]
    )
    open_windows = [("M1", 600, 1), ("M1", 2_400, 2), ("M2", 0, 2)]
    assert_rows_equal(
        tables.waiting().drop("alarm_count"),
        [
            (machine, timestamp_at(start), count)
            for machine, start, count in open_windows
        ],
    )


def test_future_timestamps_do_not_grow_state_or_advance_watermark(job, arrive):
    year_seconds = 365 * 86_400
    future_messages = [
        make_message(
            100 + n,
            {
                "MachineID": "M1",
                "EventTime": timestamp_string_at(10 * year_seconds + 600 * n),
            },
            sent=60,
        )
        for n in range(200)
    ]
    on_time_messages = [make_status_message(offset, offset) for offset in range(3, 53)]
    first_batch = [
        make_status_message(0, 0),
        make_status_message(1, 1),
        make_status_message(2, year_seconds),
    ]
    tables = cutoff.close_windows(
        arrive(
            first_batch,
            [
                *on_time_messages,
                make_status_message(53, year_seconds),
                *future_messages,
            ],
        ),
        job,
    )
    assert column(tables.diverted.read(), "reason") == ["future"] * 202
    assert_rows_equal(tables.waiting(), [("M1", timestamp_at(0), 52, 0)])


def test_idle_machine_windows_close_and_machine_can_resume(job, arrive):
    two_days = 2 * 86_400
    source = arrive(
        [make_status_message(0, 0, "idle"), make_status_message(1, 0)],
        [make_status_message(2, two_days), make_status_message(3, two_days + 1)],
        [
            make_status_message(4, 5, "idle"),
            make_status_message(5, 600, "idle"),
            make_status_message(6, two_days, "idle"),
        ],
    )
    summary_df = (
        cutoff.close_windows(source, job).summary().filter("MachineID = 'idle'")
    )
    assert_rows_equal(
        summary_df.select("window_start", "closed", "status_count", "late_count"),
        [
            (timestamp_at(0), True, 1, 1),
            (timestamp_at(600), False, 1, 0),
            (timestamp_at(two_days), False, 1, 0),
        ],
    )


def test_restarted_ingest_reads_only_new_files(spark, job, tmp_path):
    log_dir = tmp_path / "logs"
    fields = declare_fields(row=["v"])
    write_log_file(
        log_dir, "2025-03-04", "a.log", make_report_line({"v": "1"}), "damaged"
    )
    cut_log.ingest_log_folder(spark, str(log_dir), job, fields)
    write_log_file(
        log_dir, "2025-03-04", "a.log", make_report_line({"v": "changed afterwards"})
    )
    write_log_file(
        log_dir, "2025-03-05", "a.log", make_report_line({"v": "2"}), make_report_line()
    )
    ingested_df = cut_log.ingest_log_folder(spark, str(log_dir), job, fields)
    ingested_df = ingested_df.selectExpr("day(dt)", "file_name", "v")
    assert_rows_equal(ingested_df, [(4, "a.log", "1"), (5, "a.log", "2")])
    quarantined_df = quarantined(spark.read.parquet(job.path("rows")))
    assert_rows_equal(
        quarantined_df.select("line_text", "reason"), [("damaged", "not_object")]
    )


def test_ingest_can_archive_processed_files(spark, job, tmp_path, setting):
    setting("spark.sql.streaming.fileSource.cleaner.numThreads", "0")
    log_dir = tmp_path / "logs"
    archive_dir = tmp_path / "archive"
    for file_name in ("a.log", "b.log"):
        write_log_file(
            log_dir, "2025-03-04", file_name, make_report_line({"v": file_name})
        )
        fields = declare_fields(row=["v"])
        ingested_df = cut_log.ingest_log_folder(
            spark, str(log_dir), job, fields, archive=str(archive_dir)
        )
    assert sorted(column(ingested_df, "v")) == ["a.log", "b.log"]
    assert list(archive_dir.rglob("a.log")) and not list(log_dir.rglob("a.log"))


def test_ingest_can_start_on_empty_directory(spark, job, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    assert_rows_equal(
        cut_log.ingest_log_folder(spark, str(log_dir), job, declare_fields(row=["v"])),
        [],
    )
    write_log_file(log_dir, "2025-03-04", "a.log", make_report_line({"v": "1"}))
    ingested_df = cut_log.ingest_log_folder(
        spark, str(log_dir), job, declare_fields(row=["v"])
    )
    assert_rows_equal(ingested_df.selectExpr("day(dt)", "v"), [(4, "1")])


def test_console_skips_backlog(spark, job, tmp_path, capsys):
    send_times = {"old": -5, "early clock": 9, "backlog ends": -1, "new": 0}
    messages = [
        make_message(offset, text, key=b"k", sent=send_times[text])
        for offset, text in enumerate(send_times)
    ]
    source = RecordedSource(
        spark,
        write_message_batches(tmp_path / "in", messages),
        start_moment=timestamp_at(0),
    )
    display.show_new_messages(source, "machine-status", job, display.Console())
    output = capsys.readouterr().out
    assert "msg_offset: long" in output
    assert re.findall(r"\|k +\|(.*?) *\|", output) == ["new"]


def test_restarted_console_shows_messages_sent_during_downtime(job, arrive, capsys):
    for offset, text in enumerate(["backlog", "while stopped"]):
        source = arrive([make_message(offset, text, key=b"k")])
        display.show_new_messages(source, "machine-status", job, display.Console())
    assert re.findall(r"\|k +\|(.*?) *\|", capsys.readouterr().out) == ["while stopped"]


def test_unbounded_job_reports_until_stopped(spark, arrive, tmp_path):
    job = Job(str(tmp_path / "job"), interval="100 milliseconds", report_seconds=0.1)
    batch_processed, reports = threading.Event(), []

    def report_and_stop() -> None:
        reports.append(batch_processed.is_set())
        for query in spark.streams.active if reports.count(True) == 3 else []:
            query.stop()

    run_batches(
        arrive([make_status_message(0, 0)]).stream(),
        job,
        lambda *_: batch_processed.set(),
        report_and_stop,
    )
    assert reports.count(True) == 4 and not spark.streams.active
