"""Compare Spark results with DuckDB results or plain Python rows, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against ``data_dir`` and return the rows as dicts."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def records(df: DataFrame) -> list[dict]:
    """Collect ``df`` as dicts, with naive UTC timestamps regardless of the local time zone."""
    return [
        {
            name: _normalize_value(value) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def column(df: DataFrame, name: str) -> list:
    """Collect one column of ``df``, preserving row order."""
    return [row[name] for row in records(df)]


def assert_rows_equal(df: DataFrame, expected: Iterable) -> None:
    """Assert that ``df`` contains exactly the ``expected`` rows, within a float tolerance."""
    actual_rows = sorted(map(_normalize_value, records(df)), key=_sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or _rows_approx_equal(
            got, want
        ), f"got {got!r:.600}, expected {want!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns and rows as a DuckDB query against ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(query)
        assert df.columns == [column[0] for column in result.description]
        assert_rows_equal(df, result.fetchall())


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([0.0 if isinstance(value, float) else value for value in row]), floats


def _rows_approx_equal(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected)
    )
