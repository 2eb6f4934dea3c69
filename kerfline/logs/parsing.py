"""Parse log lines into columns in a single pass, without a shuffle.

A *valid line* is a JSON object whose ``RowsData`` is absent, null or an array containing only
objects; every other line is *invalid*. The remaining top-level members form the *envelope*,
regardless of their position. A *flattened row* is one array element plus its line's envelope.

The functions accept any batch or streaming DataFrame with a ``line_text`` column and pass its
other columns through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kerfline.functions.columns import keep_if, named
from kerfline.functions.json_text import (
    TEXT_MAP,
    is_object,
    parse_object,
    build_string_schema,
)
from kerfline.logs.schema import ELEMENTS, ENVELOPE, ROW, ROWS_KEY, Field
from kerfline.operators.evaluation import with_column_once

RECORD = "_record"


def parse_lines(lines: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Add a ``RECORD`` struct of the envelope columns and ``ELEMENTS``; null for invalid lines."""
    envelope_fields = _fields_in_scope(fields, ENVELOPE)
    row_fields = _fields_in_scope(fields, ROW)
    json_schema = build_string_schema(field.key for field in envelope_fields).add(
        ROWS_KEY, ArrayType(build_string_schema(field.key for field in row_fields))
    )
    record_schema = build_string_schema(field.column for field in envelope_fields).add(
        ELEMENTS, ArrayType(build_string_schema(field.column for field in row_fields))
    )
    return _with_record(lines, json_schema, record_schema)


def parse_schemaless(lines: DataFrame) -> DataFrame:
    """Like ``parse_lines`` for unknown keys: omit the envelope and parse each element as a map."""
    json_schema, record_schema = (
        StructType().add(n, ArrayType(TEXT_MAP)) for n in (ROWS_KEY, ELEMENTS)
    )
    return _with_record(lines, json_schema, record_schema)


def validate_lines(lines: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Parse lines and add a rejection ``reason``, keeping ``line_text`` only for invalid lines."""
    return parse_lines(lines, fields).withColumns(
        {
            "reason": rejection_reason(),
            "line_text": F.when(~is_valid_line(), F.col("line_text")),
        }
    )


def is_valid_line() -> Column:
    """Return whether a line from ``parse_lines`` is valid."""
    return F.isnotnull(RECORD)


def elements_column() -> Column:
    """Return the element array from ``parse_lines``; null if the line is invalid or has none."""
    return F.col(f"{RECORD}.{ELEMENTS}")


def rejection_reason() -> Column:
    """Return why a parsed line is invalid: 'blank', 'not_object' or 'bad_rows'; null if valid."""
    return (
        F.when(is_valid_line(), None)
        .when(F.col("line_text").rlike(r"\A[ \t]*\z"), "blank")
        .when(is_object("line_text"), "bad_rows")
        .otherwise("not_object")
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged."""
    return parse_lines(lines).filter(~is_valid_line()).drop(RECORD)


def parse_valid_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per valid line, with its envelope columns and its array as ``elements``."""
    valid_lines = parse_lines(lines, fields).filter(is_valid_line())
    return (
        valid_lines.select("*", f"{RECORD}.*")
        .drop(RECORD)
        .withColumnRenamed(ELEMENTS, "elements")
    )


def flatten(
    parsed: DataFrame, outer: bool = False, position: str | None = "row_no"
) -> DataFrame:
    """Flatten ``parse_lines`` output, replacing ``line_text`` with the element's ``position``.

    With ``outer``, a valid line without elements produces one row with null element columns.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return _explode_elements(
        parsed.filter(is_valid_line()).drop("line_text"),
        explode(elements_column()),
        position,
    )


def flatten_or_reject(validated: DataFrame) -> DataFrame:
    """Flatten ``validate_lines`` output, with one row of text and ``reason`` per invalid line."""
    rows = _explode_elements(validated, F.posexplode_outer(elements_column()), "row_no")
    return rows.filter("row_no IS NOT NULL OR reason IS NOT NULL")


def flatten_lines(
    lines: DataFrame, fields: Sequence[Field], outer: bool = False
) -> DataFrame:
    """Parse lines into one row per element, with a zero-based ``row_no`` and string ``fields``."""
    return flatten(parse_lines(lines, fields), outer)


def _with_record(
    lines: DataFrame, json_schema: StructType, record_schema: StructType
) -> DataFrame:
    record = keep_if(
        parse_object("line_text", json_schema).cast(record_schema),
        lambda line: F.isnull(line[ELEMENTS]) | F.forall(line[ELEMENTS], F.isnotnull),
    )
    return with_column_once(lines, RECORD, record)


def _explode_elements(
    parsed: DataFrame, posexplode_expr: Column, position: str | None
) -> DataFrame:
    passthrough_cols = [named(name) for name in parsed.columns if name != RECORD]
    position_cols = [F.col("_position").alias(position)] if position else []
    return (
        parsed.select("*", posexplode_expr.alias("_position", "_element"))
        .select(*passthrough_cols, *position_cols, f"{RECORD}.*", "_element.*")
        .drop(ELEMENTS)
    )


def _fields_in_scope(fields: Sequence[Field], scope: str) -> list[Field]:
    return [field for field in fields if field.scope == scope]
