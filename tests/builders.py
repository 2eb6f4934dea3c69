"""Builders for small, synthetic test inputs."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from kerfline.sources.tables import LOG_LINE_SCHEMA, MESSAGE_SCHEMA, SCHEMAS

DAY = date(2025, 3, 4)
NOON = datetime(2025, 3, 4, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` and a DDL schema such as ``"a int, b string"``."""
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    ]
    records = [
        {name: value for (name, _), value in zip(fields, row, strict=True)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``rows`` and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def evaluate(
    spark: SparkSession, expression: Column, inputs: Iterable, dtype="string"
) -> list:
    """Evaluate ``expression`` against a ``raw`` column containing ``inputs``."""
    df = make_df(spark, f"raw {dtype}", [(value,) for value in inputs])
    return df.select(expression).toArrow().column(0).to_pylist()


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def timestamp_string_at(seconds: int) -> str:
    """Return ``timestamp_at(seconds)`` in the machines' timestamp format."""
    return f"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S}"


def to_compact_json(value) -> str:
    """Serialize ``value`` to JSON without extra whitespace."""
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def make_report_line(*elements: dict, **envelope) -> str:
    """Build a JSON log line with the envelope fields before ``RowsData``."""
    return to_compact_json({**envelope, "RowsData": elements})


def make_log_rows(
    lines: Iterable[str], day: date = DAY, first_id: int = 0
) -> list[tuple]:
    """Build the rows for a single log file."""
    return [
        (line_id, day, "a.log", text) for line_id, text in enumerate(lines, first_id)
    ]


def make_log_df(
    spark: SparkSession, *lines: str, day: date = DAY, first_id: int = 0
) -> DataFrame:
    """Build a DataFrame for a single log file."""
    return make_df(spark, LOG_LINE_SCHEMA, make_log_rows(lines, day, first_id))


def write_log_file(folder: Path, day: str, file_name: str, *lines: str) -> None:
    """Write a text file in the log shipper's ``dt=<day>`` partition layout."""
    path = folder / f"dt={day}" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")


def make_message(
    offset: int,
    value: dict | str | bytes | None,
    topic: str = "machine-status",
    partition: int = 0,
    key: bytes | None = None,
    sent: float = 0,
) -> tuple:
    """Build a broker record timestamped ``sent`` seconds after ``NOON``."""
    value = to_compact_json(value) if isinstance(value, dict) else value
    value = value.encode() if isinstance(value, str) else value
    return key, value, topic, partition, offset, timestamp_at(sent), 0


def make_status_message(
    offset: int, seconds: int, machine_id: str = "M1", partition: int = 0, **fields
) -> tuple:
    """Build a status record whose event time and send time are both ``seconds`` after ``NOON``."""
    value = {
        "MachineID": machine_id,
        "EventTime": timestamp_string_at(seconds),
        **fields,
    }
    return make_message(offset, value, partition=partition, sent=seconds)


def write_message_batches(folder: Path, *batches: Iterable[Sequence]) -> str:
    """Append one Parquet file per batch of broker records, with mtimes set in arrival order."""
    folder.mkdir(exist_ok=True)
    for batch in batches:
        file_index = len(list(folder.iterdir()))
        path = folder / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(MESSAGE_SCHEMA, batch), path)
        os.utime(path, (NOON.timestamp() + file_index,) * 2)
    return str(folder)
