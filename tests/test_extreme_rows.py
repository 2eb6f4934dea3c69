"""Stress tests on synthetic rows and groups so large that a quadratic step would take minutes."""

import json

from pyspark.sql import functions as F

from kerfline.documents.paths import profile_json_paths
from kerfline.functions.json_editing import with_member
from kerfline.logs.discovery import discover_keys
from kerfline.logs.open_form import explode_key_values
from kerfline.logs.parsing import flatten_lines
from kerfline.operators.clipping import sigma_clip
from kerfline.plans.catalog import PLANS
from tests.builders import (
    to_compact_json,
    evaluate,
    make_df,
    make_log_rows,
    make_log_df,
    make_message,
    make_report_line,
    write_tables,
)
from tests.comparison import assert_rows_equal, records

WIDE_OBJECT = {f"key {number}": "value" for number in range(30_000)}


def test_edits_wide_long_and_heavily_escaped_documents(spark):
    documents = [
        WIDE_OBJECT,
        {"Trace": list(range(100_000))},
        {"Note": 'a\\"\n,{[' * 100_000},
    ]
    json_strings = [
        to_compact_json({"stamp": "old", **document}) for document in documents
    ]
    edited = evaluate(spark, with_member("raw", "stamp", F.lit("1")), json_strings)
    assert list(map(json.loads, edited)) == [
        {**document, "stamp": 1} for document in documents
    ]


def test_deduplicates_keys_in_wide_object(spark):
    line = make_report_line(WIDE_OBJECT).replace('"key 1"', '"key 2"')
    assert explode_key_values(make_log_df(spark, line)).count() == len(WIDE_OBJECT) - 1


def test_profiles_json_paths_of_long_arrays_and_deeply_nested_objects(spark):
    json_strings = [
        to_compact_json({"a": [{}] * 50_000}),
        '{"[":' * 5_000 + "1" + "}" * 5_000,
    ]
    expected = [("$.a", "array", 1, 1), ("$.a[]", "object", 50_000, 1)]
    expected += [("$" + ".[" * depth, "object", 1, 1) for depth in range(1, 5_000)]
    expected += [("$" + ".[" * 5_000, "number", 1, 1)]
    assert_rows_equal(
        profile_json_paths(make_df(spark, "doc_text string", zip(json_strings))),
        expected,
    )


def test_sigma_clip_handles_max_values_per_task(spark):
    value_expr = "double(if(id = 0, 1e9, id)) AS value"
    counts_df = spark.range(500_000).selectExpr(
        "'a' AS key", value_expr, "1L AS weight"
    )
    assert_rows_equal(
        sigma_clip(counts_df, ["key"], 3.0).select("kept", "passes"), [(499_999, 1)]
    )


def test_discovers_all_keys_in_wide_object(spark):
    assert discover_keys(
        make_log_df(spark, make_report_line(WIDE_OBJECT))
    ).row == sorted(WIDE_OBJECT)


def test_json_exceeding_parser_limits_is_accepted_stored_and_profiled(spark, tmp_path):
    fields = {
        "deep": "[" * 5_000 + "]" * 5_000,
        "digits": "7" * 5_000,
        "k" * 60_000: "true",
    }
    json_strings = [
        f'{{"RowsData":[{{"{key}":{value}}}]}}' for key, value in fields.items()
    ]
    messages = [make_message(offset, text) for offset, text in enumerate(json_strings)]
    data_dir = write_tables(
        tmp_path, cutparam_lines=make_log_rows(json_strings), machine_messages=messages
    )
    assert_rows_equal(PLANS["quarantine_log_lines"](spark, data_dir), [])

    lines_df = make_log_df(spark, *json_strings)
    rows = records(
        flatten_lines(lines_df, discover_keys(lines_df).fields()).orderBy("line_id")
    )
    assert [row[key] for row, key in zip(rows, fields)] == list(fields.values())
    assert_rows_equal(
        explode_key_values(lines_df).select("key_name", "value_text"), fields.items()
    )

    stored = records(
        PLANS["stream_documents_to_store"](spark, data_dir).orderBy("msg_offset")
    )
    assert [
        row["document"].partition(',"log_time"')[0] + "}" for row in stored
    ] == json_strings
    assert [row["field_count"] for row in stored] == [2, 2, 2]
    assert PLANS["document_path_profile"](spark, data_dir).count() == 2 + 5_000 + 2
