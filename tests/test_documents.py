"""Tests for building, merging, cleaning and exporting collections. All documents are synthetic."""

import json
from datetime import datetime

import pytest

from kerfline.documents import cuts, maintenance, retention
from kerfline.documents.replay import replay_dead_letters
from kerfline.documents.search import Condition, search
from kerfline.messages.parsing import DEAD_LETTER_SCHEMA, dead_letters, parse_messages
from kerfline.plans.documents import documents_json_export, documents_retention
from kerfline.plans.sql import with_shared_ctes
from kerfline.plans.streams import dead_letter_replay, stream_documents_to_store
from kerfline.sinks.collections import FolderCollection
from kerfline.sinks.folder_table import FolderTable
from kerfline.sources.tables import DOCUMENT_SCHEMA, MESSAGE_SCHEMA, SCHEMAS
from tests.builders import (
    DAY,
    make_df,
    make_log_df,
    make_message,
    timestamp_at,
    make_report_line,
)
from tests.comparison import assert_rows_equal, column, records, query_duckdb


def parse_with_log_metadata(text: str, log_time) -> dict:
    metadata = (
        {"log_time": log_time.isoformat(timespec="milliseconds") + "Z"}
        if log_time
        else {}
    )
    return {**json.loads(text), **metadata}


def is_json_object(value: bytes | None) -> bool:
    try:
        return isinstance(json.loads((value or b"").decode(), parse_constant=int), dict)
    except ValueError:
        return False


def assert_row_matches_document(row: dict, document: dict) -> None:
    fields = json.loads(row["document"], object_pairs_hook=list)
    assert json.loads(row["document"]) == document
    assert row["field_count"] == len(fields) == len(document)
    assert row["MsgID"] == document.get("MsgID")


def test_export_adds_log_time_and_preserves_other_fields(spark, plant_dir):
    query = """
        SELECT doc_id, obj, timezone('UTC', log_time) AS stamp
        FROM checked WHERE source = 'store' AND obj IS NOT NULL"""
    originals = {
        row["doc_id"]: row for row in query_duckdb(plant_dir, with_shared_ctes(query))
    }
    exported = records(documents_json_export(spark, plant_dir))
    assert sorted(row["doc_id"] for row in exported) == sorted(originals)
    for row in exported:
        original = originals[row["doc_id"]]
        assert_row_matches_document(
            row, parse_with_log_metadata(original["obj"], original["stamp"])
        )


def test_stores_every_status_with_log_time(spark, plant_dir):
    query = with_shared_ctes("SELECT msg_partition, msg_offset, obj FROM statuses")
    statuses = query_duckdb(plant_dir, query)
    payloads = {
        (row["msg_partition"], row["msg_offset"]): row["obj"] for row in statuses
    }
    stored = records(stream_documents_to_store(spark, plant_dir))
    assert len({row["doc_id"] for row in stored}) == len(stored) == len(payloads)
    for row in stored:
        assert_row_matches_document(
            row,
            parse_with_log_metadata(
                payloads[row["msg_partition"], row["msg_offset"]], row["log_time"]
            ),
        )


def test_export_writes_one_json_object_per_line(spark, tmp_path):
    rows = [(',"document":\n', '\n{"a":\r\n"b\\n"} ', None), ("bad", "[1]", None)]
    export_dir = tmp_path / "lines"
    quarantine_dir = str(tmp_path / "quarantine")
    maintenance.export_json_lines(
        make_df(spark, DOCUMENT_SCHEMA, rows), str(export_dir), quarantine_dir
    )
    (line,) = [
        line
        for file in export_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert json.loads(line) == {"doc_id": rows[0][0], "document": {"a": "b\n"}}
    assert_rows_equal(
        maintenance.read_json_lines(spark, str(export_dir)),
        [(rows[0][0], '{"a":"b\\n"}')],
    )
    assert column(spark.read.parquet(quarantine_dir), "doc_id") == ["bad"]


def test_cut_upsert_is_idempotent(spark, tmp_path):
    lines_df = make_log_df(
        spark,
        make_report_line({"ItemNo": ""}, {}, CutID="c"),
        make_report_line({}, CutID="c", MachineID="M1"),
    )
    collection = FolderCollection(spark, str(tmp_path))
    for _ in range(2):
        collection.upsert(cuts.build_cut_documents(lines_df))
    (text,) = column(collection.read(), "doc_text")
    assert json.loads(text) == {
        "CutID": "c",
        "row_count": 3,
        "RowsData": [{"ItemNo": ""}, {}, {}],
    }


def test_large_cut_remains_one_document_after_upsert_with_fewer_rows(spark, tmp_path):
    lines = [
        make_report_line(
            *({"ItemNo": n} for n in range(start, start + 1_000)),
            CutID="c",
            MachineID=start,
        )
        for start in range(0, 51_000, 1_000)
    ]
    collection = FolderCollection(spark, str(tmp_path))
    for row_count in (51_000, 2_000):
        collection.upsert(
            cuts.build_cut_documents(
                make_log_df(spark, *lines[: row_count // 1_000]).repartition(4)
            )
        )
        assert column(collection.read(), "doc_id") == ["c"]
        items = [(str(item_no), None, None, None) for item_no in range(row_count)]
        assert_rows_equal(
            cuts.read_cuts(collection.read()), [("c", "0", row_count, items)]
        )


def test_removed_duplicates_reference_retained_document(spark, tmp_path):
    rows = [
        ("a", "{}", None),
        ("c", "{}", timestamp_at(1)),
        ("b", "{}", timestamp_at(1)),
        ("d", "{ }", None),
    ]
    collection = FolderCollection(spark, str(tmp_path / "clean"))
    removed_dir = str(tmp_path / "removed")
    maintenance.deduplicate_documents(
        make_df(spark, DOCUMENT_SCHEMA, rows), collection, removed_dir
    )
    assert_rows_equal(collection.read(), rows[2:])
    assert_rows_equal(spark.read.parquet(removed_dir), [("a", "b"), ("c", "b")])


def test_repeated_status_upsert_leaves_content_unchanged(spark, tmp_path):
    stored = {
        "1": '{"MsgID":"m","old":1}',
        "2": '{"MsgID":"m"}',
        "3": '{"foreign":1}',
        "4": "[]",
    }
    messages = [
        make_message(0, {"MsgID": "m", "v": 2}, sent=9),
        make_message(1, {"MsgID": "m", "v": 1}),
    ]
    messages += [
        make_message(2, {"MsgID": "n"}),
        *[make_message(3, {"nameless": 1})] * 2,
    ]
    collection = FolderCollection(spark, str(tmp_path / "collection"))
    collection.upsert(
        make_df(spark, DOCUMENT_SCHEMA, [(*row, None) for row in stored.items()])
    )
    for attempt in ("first", "second"):
        quarantine_dir = str(tmp_path / attempt)
        messages_df = make_df(spark, MESSAGE_SCHEMA, messages)
        maintenance.upsert_statuses(
            collection.read(), messages_df, collection, quarantine_dir
        )
        merged = {row["doc_id"]: row for row in records(collection.read())}
        log_time = merged["1"]["log_time"]
        assert log_time and {
            doc_id: json.loads(row["doc_text"]) for doc_id, row in merged.items()
        } == {
            "1": parse_with_log_metadata('{"MsgID":"m","v":2}', log_time),
            "3": {"foreign": 1},
            "4": [],
            "machine-status:0:2": parse_with_log_metadata('{"MsgID":"n"}', log_time),
        }
        assert column(spark.read.parquet(quarantine_dir), "doc_id") == [
            "machine-status:0:3"
        ]


def test_search_matches_exact_field_paths_and_values(spark, tmp_path):
    documents = {
        "nested": '{ "Alarm" : {"Code":"E1"}, "Temp":"60.5"}',
        "spelled": '{"Alarm":"{\\"Code\\":\\"E1\\"}","Temp":61}',
        "elsewhere": '{"Code":"E1","Diag":{"Alarm":{"Code":"E1"},"Temp":99},"Temp":60}',
        "other case": '{"alarm":{"Code":"E1"},"Alarm":{"Code":"e1"},"Temp":"99%"}',
    }
    collection = FolderCollection(spark, str(tmp_path))
    collection.upsert(
        make_df(spark, DOCUMENT_SCHEMA, [(*entry, None) for entry in documents.items()])
    )
    filters = {
        "a": ["Alarm.Code=E1"],
        "t": ["Temp>60"],
        "both": ["Diag.Alarm.Code=E1", "Temp<=60"],
    }
    searches = {
        name: list(map(Condition.of, expressions))
        for name, expressions in filters.items()
    }
    matches_df = search(collection, searches)
    assert_rows_equal(
        matches_df.select("search_name", "doc_id"),
        [("a", "nested"), ("t", "nested"), ("t", "spelled"), ("both", "elsewhere")],
    )


def test_interrupted_retention_recovers_without_loss_or_duplicates(
    spark, tmp_path, stop_after_write
):
    rows = [
        ("old", "{}", timestamp_at(-1)),
        ("at cutoff", "{}", timestamp_at(0)),
        ("unstamped", "{}", None),
    ]
    collection = FolderCollection(spark, str(tmp_path / "collection"))
    collection.upsert(make_df(spark, DOCUMENT_SCHEMA, rows))
    archive = retention.document_archive(spark, str(tmp_path / "archive"))
    stop_after_write("archive")
    with pytest.raises(InterruptedError):
        retention.archive_old_documents(collection, archive, timestamp_at(0))
    assert_rows_equal(collection.read(), rows)
    retention.archive_old_documents(collection, archive, timestamp_at(0))
    assert_rows_equal(collection.read(), rows[1:])
    assert_rows_equal(archive.read(), [(*rows[0], DAY)])
    assert list(tmp_path.glob("archive/*/dt=2025-03-04"))


def test_retention_archives_only_expired_documents_and_preserves_content(
    spark, plant_dir
):
    query = """
        SELECT doc_id, obj, timezone('UTC', log_time) AS stamp
        FROM checked WHERE source = 'store' AND obj IS NOT NULL"""
    originals = {
        row["doc_id"]: row for row in query_duckdb(plant_dir, with_shared_ctes(query))
    }
    actual = records(documents_retention(spark, plant_dir))
    assert sorted(row["doc_id"] for row in actual) == sorted(originals)
    for row in actual:
        original = originals[row["doc_id"]]
        log_time = original["stamp"]
        fields = json.loads(original["obj"])
        is_expired = log_time and log_time < datetime(2025, 3, 4, 12)
        expected_location = (
            ("archive", log_time.date()) if is_expired else ("collection", None)
        )
        assert (row["place"], row["dt"]) == expected_location
        fields.pop("log_time", None)
        assert (row["log_time"], json.loads(row["document"])) == (log_time, fields)


@pytest.mark.parametrize("stop_at", ["settled", "collection"])
def test_dead_letter_is_repaired_exactly_once(
    spark, tmp_path, stop_after_write, stop_at
):
    def make_repairs_df(*rows: tuple):
        return make_df(
            spark,
            SCHEMAS["dead_letter_repairs"],
            [
                (
                    repair_id,
                    "machine-status",
                    0,
                    offset,
                    value,
                    timestamp_at(repaired_at),
                )
                for repair_id, offset, value, repaired_at in rows
            ],
        )

    dead_letter_table = FolderTable(
        spark, str(tmp_path / "letters"), DEAD_LETTER_SCHEMA
    )
    malformed_df = make_df(
        spark, MESSAGE_SCHEMA, [make_message(0, "{"), make_message(1, "")]
    )
    dead_letter_table.write(dead_letters(parse_messages(malformed_df)))
    collection = FolderCollection(spark, str(tmp_path / "collection"))
    repairs = [
        (1, 0, b"[]", 0),
        (3, 0, b'{"n":3}', 5),
        (2, 0, b'{"n":2}', 5),
        (4, 9, b"{}", 0),
    ]
    stop_after_write(stop_at)
    with pytest.raises(InterruptedError):
        replay_dead_letters(dead_letter_table, make_repairs_df(*repairs), collection)
    replay_dead_letters(dead_letter_table, make_repairs_df(*repairs), collection)
    (stored,) = records(collection.read())
    assert stored["doc_id"] == "machine-status:0:0"
    assert json.loads(stored["doc_text"]) == parse_with_log_metadata(
        '{"n":2}', stored["log_time"]
    )

    result = replay_dead_letters(
        dead_letter_table, make_repairs_df(*repairs, (0, 0, b"{}", -9)), collection
    )
    assert records(collection.read()) == [stored]
    assert column(result.settled.read(), "repair_id") == [2]
    unresolved_df = result.open_letters().select("msg_offset", "msg_value", "reason")
    assert_rows_equal(unresolved_df, [(1, b"", "empty")])
    rejected_df = result.quarantine.read().select("repair_id", "reason")
    assert_rows_equal(rejected_df, [(1, "not_object"), (4, "no_dead_letter")])


def test_every_message_has_exactly_one_outcome_after_replay(spark, sample_dir):
    query = """
        SELECT topic, msg_partition, msg_offset, obj
        FROM checked WHERE topic IN ('machine-status', 'cut-log')"""
    messages = [
        tuple(row.values()) for row in query_duckdb(sample_dir, with_shared_ctes(query))
    ]
    expected = {
        row[:3]: ("original" if row[3] else "dead", None, row[3]) for row in messages
    }
    repairs_query = """
        SELECT * EXCLUDE (repaired_at) FROM dead_letter_repairs ORDER BY repaired_at, repair_id"""
    for repair_id, *message_position, value in map(
        dict.values, query_duckdb(sample_dir, repairs_query)
    ):
        if expected.get(tuple(message_position), "?")[0] == "dead" and is_json_object(
            value
        ):
            expected[tuple(message_position)] = ("replayed", repair_id, value.decode())

    actual = records(dead_letter_replay(spark, sample_dir))
    assert len(actual) == len(expected) and any(
        row["outcome"] == "replayed" for row in actual
    )
    for row in actual:
        outcome, repair_id, text = expected[
            row["topic"], row["msg_partition"], row["msg_offset"]
        ]
        assert (row["outcome"], row["repair_id"]) == (outcome, repair_id)
        if text:
            document = json.loads(row["document"])
            assert document == {**json.loads(text), "log_time": document["log_time"]}
            assert row["field_count"] == len(document)
            assert row["MachineID"] == document.get("MachineID")
