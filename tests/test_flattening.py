"""Tests for flattening log lines into rows. The malformed lines are synthetic."""

import pytest

from kerfline.logs import layouts, open_form, raw_text
from kerfline.logs.completion import completion_report, truncated_rate_report
from kerfline.logs.discovery import LogKeys, discover_keys, discover_keys_and_bad_lines
from kerfline.logs.parsing import flatten_lines, validate_lines
from kerfline.logs.schema import cut_fields, declare_fields
from tests.builders import make_log_df, make_report_line
from tests.comparison import assert_rows_equal, column

FIELDS = declare_fields(envelope=["m", "c"], row=["v"])


def flatten_log_lines(spark, *lines: str, fields=FIELDS, outer: bool = False):
    return flatten_lines(make_log_df(spark, *lines), fields, outer).drop(
        "dt", "file_name"
    )


def test_mixed_layouts_in_one_file_flatten_to_same_rows(spark):
    flattened_df = flatten_log_lines(
        spark,
        '{"m":"M1","c":"7","RowsData":[{"v":"a"},{"v":"b"}]}',
        '{"RowsData":[{"v":"a"},{"v":"b"}],"m":"M1","c":"7"}',
        '{"c":"7","RowsData":[{"v":"a"},{"x":"1","v":"b"}],"m":"M1"}',
        ' { "m" : "M1" , "RowsData" : [ { "v" : "a" } , { "v" : "b" } ] , "c" : 7 } ',
    )
    assert_rows_equal(
        flattened_df,
        [
            (line_id, row_no, "M1", "7", v)
            for line_id in range(4)
            for row_no, v in enumerate("ab")
        ],
    )


def test_incomplete_line_does_not_affect_other_lines(spark):
    lines = [
        make_report_line({"v": "a"}),
        make_report_line(m="M1"),
        '{"m":"M2"}',
        "{",
        make_report_line({}, m="M3"),
    ]
    inner_rows = [(0, 0, None, None, "a"), (4, 0, "M3", None, None)]
    assert_rows_equal(flatten_log_lines(spark, *lines), inner_rows)
    outer_only_rows = [(1, None, "M1", None, None), (2, None, "M2", None, None)]
    assert_rows_equal(
        flatten_log_lines(spark, *lines, outer=True), inner_rows + outer_only_rows
    )


def test_preserves_special_characters_in_values(spark):
    values = ["a,b", '":"', "},{", "}]", '"RowsData":[{', "back\\", " ", ""]
    flattened_df = flatten_log_lines(
        spark, *[make_report_line({"v": value}, m=value) for value in values]
    )
    assert_rows_equal(flattened_df.select("m", "v"), zip(values, values))


def test_duplicate_key_uses_last_value(spark):
    flattened_df = flatten_log_lines(
        spark,
        '{"m":"old","RowsData":[{"v":"old","v":"new"}],"m":null}',
        '{"RowsData":"wrong type","m":"M1","RowsData":[{"v":"saved"}]}',
        '{"RowsData":[{"v":"replaced"}],"RowsData":7}',
    )
    assert_rows_equal(
        flattened_df, [(0, 0, None, None, "new"), (1, 0, "M1", None, "saved")]
    )


def test_assigns_rejection_reason_to_each_invalid_line(spark):
    expected_reasons = {
        "": "blank",
        " \t": "blank",
        "plain text": "not_object",
        make_report_line({"v": "a"})[:-3]: "not_object",
        make_report_line({"v": "a"}) * 2: "not_object",
        '{"RowsData":{"v":"a"}}': "bad_rows",
        '{"RowsData":"[{}]"}': "bad_rows",
        '{"RowsData":[{},null]}': "bad_rows",
        '{"RowsData":null}': None,
    }
    lines_df = make_log_df(spark, *expected_reasons)
    assert column(validate_lines(lines_df), "reason") == list(expected_reasons.values())
    _, invalid_df = discover_keys_and_bad_lines(lines_df)
    assert_rows_equal(
        invalid_df.select("line_text", "reason"), list(expected_reasons.items())[:-1]
    )


def test_discovers_keys_only_from_flattened_rows(spark):
    lines_df = make_log_df(
        spark,
        make_report_line({"v": "1"}, m="M1"),
        make_report_line({"v": "2"}, {"Tool No": None}, m="M2", late={"nested": 1}),
        make_report_line(only_without_rows="x"),
        '{"only_damaged":"x","RowsData":[{}',
    )
    expected_keys = LogKeys(envelope=["late", "m"], row=["Tool No", "v"])
    assert (
        discover_keys(lines_df)
        == discover_keys_and_bad_lines(lines_df)[0]
        == expected_keys
    )
    with pytest.raises(ValueError, match="more than 3 different keys"):
        discover_keys(lines_df, max_columns=3)


def test_new_key_preserves_standard_column_order():
    keys = LogKeys(
        envelope=["Added", "CutID", "MachineID"], row=["CompleteRate", "ItemNo"]
    )
    columns = [field.column for field in keys.fields()]
    assert columns == ["MachineID", "CutID", "ItemNo", "CompleteRate", "Added"]


def test_colliding_and_special_character_keys_get_unique_columns(spark):
    envelope = {"Note": "1", "note": "2", "dt": "3", "a.b `c`": "4", "${env:HOME}": "5"}
    lines_df = make_log_df(
        spark,
        make_report_line({"Note": "6", "row_Note": "7", "_record": "8"}, **envelope),
    )
    flattened_df = flatten_lines(
        lines_df, discover_keys(lines_df).fields(taken=lines_df.columns)
    )
    assert flattened_df.drop(*lines_df.columns, "row_no").first().asDict() == {
        "Note": "1",
        "note_2": "2",
        "dt_2": "3",
        "a.b `c`": "4",
        "${env:HOME}": "5",
        "row_Note": "6",
        "row_Note_2": "7",
        "_record": "8",
    }


def test_exact_and_truncated_completion_rate_filters(spark):
    rates = ["20", "20.5", " 30 ", "1e2", "35%", "NaN", "", None]
    flattened_df = flatten_lines(
        make_log_df(spark, make_report_line(*[{"CompleteRate": r} for r in rates])),
        cut_fields(),
    )
    assert column(completion_report(flattened_df), "CompleteRate") == [
        "20.5",
        " 30 ",
        "1e2",
    ]
    assert column(truncated_rate_report(flattened_df), "CompleteRate") == [" 30 "]


def test_undeclared_keys_are_preserved_as_extras(spark):
    lines_df = make_log_df(
        spark, '{"z":null,"RowsData":[{"v":"a","m":[1, 2]}],"m":"M1"}', "{}"
    )
    flattened_df = open_form.flatten_keeping_extras(lines_df, FIELDS).drop(
        "dt", "file_name", "c"
    )
    row_with_extras = (0, 0, "M1", "a", ["envelope.z", "row.m"], [None, "[1,2]"])
    assert_rows_equal(flattened_df, [row_with_extras, (1, None, None, None, [], [])])


def test_fragments_reassemble_into_original_line(spark):
    line = 'front[{a},{},{b "},{" c}]back[{d}]'
    prefix, suffix, *row_fragments = column(
        raw_text.split_into_fragments(make_log_df(spark, line)), "fragment"
    )
    assert (prefix, suffix) == ("front", "back[{d}]")
    assert prefix + "[{" + "},{".join(row_fragments) + "}]" + suffix == line


def test_normalization_is_idempotent(spark):
    lines_df = make_log_df(
        spark,
        '{"RowsData":[{"x":1,"ItemNo":2}], "CutID":"\\u001f\\/é","MachineID":null}',
    )
    normalized_df = layouts.normalize_lines(lines_df).drop("row_count")
    expected = ['{"CutID":"\\u001F/é","RowsData":[{"ItemNo":"2"}]}']
    assert (
        column(normalized_df, "line_text")
        == column(layouts.normalize_lines(normalized_df), "line_text")
        == expected
    )
