"""Tests for parsing raw values into numbers, timestamps and text. Invalid inputs are synthetic."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from kerfline.functions import values
from tests.builders import evaluate

VALID_NUMBERS = {
    "20": 20.0,
    " 30 ": 30.0,
    "+.5": 0.5,
    "21.": 21.0,
    "-1e2": -100.0,
    "007": 7.0,
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "NaN",
    "Infinity",
    "1e999",
    "35%",
    "12,5",
    "1f",
    "\t3",
    "3\n",
]
INVALID_TIMESTAMPS = [
    *[
        None,
        "",
        "2025-03-04",
        "2025-03-04T09:15:00",
        "2025-3-04 09:15:00",
        "2025-03-04 09:15:00 ",
    ],
    *[
        "2025-02-29 00:00:00",
        "2025-03-04 24:00:00",
        "2025-03-04 23:59:60",
        "1899-12-31 23:59:59",
    ],
]


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


VALID_TIMESTAMPS = {
    "2024-02-29 23:59:59": utc_datetime(2024, 2, 29, 23, 59, 59),
    "1900-01-01 00:00:00": utc_datetime(1900, 1, 1),
}


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def test_as_number_parses_or_returns_null(spark, either_ansi_mode):
    values.register_sql_functions(spark)
    cases = {**VALID_NUMBERS, **dict.fromkeys(INVALID_NUMBERS)}
    for expr in (values.as_number("raw"), F.expr("as_number(raw)")):
        assert evaluate(spark, expr, cases) == list(cases.values())


def test_as_time_parses_or_returns_null(spark, either_ansi_mode):
    values.register_sql_functions(spark)
    cases = {**VALID_TIMESTAMPS, **dict.fromkeys(INVALID_TIMESTAMPS)}
    for expr in (values.as_time("raw"), F.expr("as_time(raw)")):
        assert evaluate(spark, expr, cases) == list(cases.values())


def test_as_integer_truncates_fractional_part(spark, either_ansi_mode):
    cases = {"20.9": 20, "+021": 21, " -3. ": -3, "2147483647": 2**31 - 1}
    cases.update(dict.fromkeys(["2147483648", "1e2", ".5", "", None]))
    assert evaluate(spark, values.as_integer("raw"), cases) == list(cases.values())


def test_dates_and_iso_timestamps_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        utc_datetime(2025, 3, 4, 23, 59, 59, 250_999),
        utc_datetime(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    expected_dates = [date(2025, 3, 4), date(1969, 12, 31), None]
    assert (
        evaluate(spark, values.utc_date("raw"), timestamps, "timestamp")
        == expected_dates
    )
    expected_iso = ["2025-03-04T23:59:59.250Z", "1969-12-31T23:59:59.999Z", None]
    assert (
        evaluate(spark, values.format_iso_millis("raw"), timestamps, "timestamp")
        == expected_iso
    )


def test_invalid_utf8_is_replaced_or_returns_null(spark):
    data = ["é".encode(), b"a\xffb\xe2\x82", b"", None]
    expected_lossy = ["é", "a\ufffdb\ufffd", "", None]
    assert (
        evaluate(spark, values.decode_utf8_lossy("raw"), data, "binary")
        == expected_lossy
    )
    assert evaluate(spark, values.try_decode_utf8("raw"), data, "binary") == [
        "é",
        None,
        "",
        None,
    ]
