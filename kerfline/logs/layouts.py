"""Profile and normalize envelope layouts, and audit their effect on fixed-layout readers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.json_text import last_occurrences, object_keys
from kerfline.logs.parsing import (
    elements_column,
    parse_valid_lines,
    is_valid_line,
    parse_lines,
    parse_schemaless,
)
from kerfline.logs.schema import CUT_ENVELOPE_KEYS, ROWS_KEY, Field, cut_fields
from kerfline.operators.evaluation import with_column_once
from kerfline.operators.joins import lookup
from kerfline.workspace import stage

FILE_KEY = ("dt", "file_name")


def with_envelope_flags(lines: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Parse lines and flag envelope keys before (``has_front``) or after (``has_back``) the array.

    Without a ``RowsData`` key, the whole envelope counts as front. Both flags are null for invalid
    lines.
    """
    array_pos = F.array_position("_keys", ROWS_KEY)
    key_count = F.array_size("_keys")
    flags = {
        "has_front": (array_pos != 1) & (key_count > 0),
        "has_back": array_pos.between(1, key_count - 1),
    }
    return (
        _with_top_level_keys(parse_lines(lines, fields))
        .withColumns(flags)
        .drop("_keys")
    )


def layout_profile(lines: DataFrame) -> DataFrame:
    """Count lines and their flattened rows per file and layout."""
    has_front = F.col("has_front")
    has_back = F.col("has_back")
    row_count = F.array_size(elements_column())
    layout = (
        F.when(~is_valid_line(), "bad")
        .when(F.isnull(row_count), "no_array")
        .when(has_front & has_back, "both")
        .when(has_front, "front")
        .when(has_back, "back")
        .otherwise("rows_only")
    )
    return (
        with_envelope_flags(lines)
        .groupBy(*FILE_KEY, layout.alias("layout"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(row_count == 0).alias("empty_arrays"),
            F.sum(F.zeroifnull(row_count)).alias("flat_rows"),
            F.max(F.zeroifnull(row_count)).alias("max_rows"),
        )
    )


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Rewrite valid cut reports as compact JSON: envelope first, known keys only, string values."""
    rows = F.coalesce("elements", F.array())
    report = F.struct(*CUT_ENVELOPE_KEYS, rows.alias(ROWS_KEY))
    return parse_valid_lines(lines, cut_fields()).select(
        *lines.drop("line_text").columns,
        F.array_size(rows).alias("row_count"),
        F.to_json(report, {"ignoreNullFields": "true"}).alias("line_text"),
    )


def audit_headers(lines: DataFrame) -> DataFrame:
    """Compare each flattened row's keys with those of the first flattened row in its file.

    A reader that infers its header from the first record and binds values by position misreads
    the rows counted in ``reordered`` and ``other_keys``.
    """
    envelope_keys = F.array_remove("_keys", ROWS_KEY)
    key_lists = (
        _with_top_level_keys(parse_schemaless(lines))
        .select("*", F.posexplode(elements_column()).alias("row_no", "element"))
        .groupBy(
            *FILE_KEY,
            envelope_keys.alias("envelope"),
            F.map_keys("element").alias("written"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(F.struct("line_id", "row_no")).alias("first"),
        )
        .withColumn("keys", F.concat("envelope", last_occurrences(F.col("written"))))
    )
    key_lists = stage(key_lists.drop("envelope", "written"), "key-lists")
    headers = key_lists.groupBy(*FILE_KEY).agg(
        F.min("first.line_id").alias("first_line_id"),
        F.min_by("keys", "first").alias("header"),
    )
    exact_match = F.col("keys") == F.col("header")
    unordered_match = F.sort_array("keys") == F.sort_array("header")
    conditions = {
        "same_keys": exact_match,
        "reordered": unordered_match & ~exact_match,
        "other_keys": ~unordered_match,
    }
    return (
        lookup(key_lists, headers, FILE_KEY)
        .groupBy(
            *FILE_KEY, "first_line_id", F.array_join("header", " ").alias("header")
        )
        .agg(
            *[
                F.sum(F.col("rows") * cond.cast("int")).alias(name)
                for name, cond in conditions.items()
            ]
        )
    )


def _with_top_level_keys(parsed: DataFrame) -> DataFrame:
    keys = F.when(is_valid_line(), last_occurrences(object_keys("line_text")))
    return with_column_once(parsed, "_keys", keys)
