"""Infer a log's schema from all of its lines, so that even a key seen once gets a column."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.functions.json_text import object_keys
from kerfline.logs.open_form import explode_key_values
from kerfline.logs.parsing import (
    elements_column,
    is_valid_line,
    parse_schemaless,
    rejection_reason,
)
from kerfline.logs.schema import (
    ENVELOPE,
    ROW,
    ROWS_KEY,
    Field,
    cut_fields,
    declare_fields,
)
from kerfline.workspace import stage


@dataclass(frozen=True)
class LogKeys:
    """The sorted keys that occur in a log's flattened rows."""

    envelope: list[str]
    row: list[str]

    def fields(self, taken: Iterable[str] = ()) -> list[Field]:
        """Return one field per key, avoiding collisions with the column names in ``taken``.

        Standard cut report keys come first, in their standard order, so that a new key does not
        shift their positions in headerless files.
        """
        standard_order = {
            (field.scope, field.key): i for i, field in enumerate(cut_fields())
        }
        fields = declare_fields(self.envelope, self.row, taken)
        return sorted(
            fields,
            key=lambda field: standard_order.get(
                (field.scope, field.key), len(standard_order)
            ),
        )


def discover_keys(lines: DataFrame, max_columns: int | None = None) -> LogKeys:
    """Return the keys of all flattened rows, raising ``ValueError`` if they exceed ``max_columns``.

    Keys are deduplicated within each task, so only distinct keys are shuffled.
    """
    keys_df = parse_schemaless(lines.select("line_text")).select(
        F.inline(_scoped_keys())
    )
    return _collect_keys(keys_df.distinct(), max_columns)


def discover_keys_and_bad_lines(
    lines: DataFrame, max_columns: int | None = None
) -> tuple[LogKeys, DataFrame]:
    """Like ``discover_keys``, but also return invalid lines and their reasons from the same pass.

    ``line_id`` must be unique.
    """
    findings = stage(line_findings(lines), "log-findings")
    keys = _collect_keys(findings.filter(F.isnotnull("key")), max_columns)
    return keys, findings.filter(F.isnotnull("bad")).select("bad.*")


def line_findings(lines: DataFrame) -> DataFrame:
    """Return one row per invalid line and one per distinct key in the flattened rows.

    Invalid lines populate ``bad``; keys populate ``scope`` and ``key``.
    """
    invalid_line = F.when(
        ~is_valid_line(), F.struct(*lines.columns, rejection_reason().alias("reason"))
    )
    per_line = parse_schemaless(lines).select(
        invalid_line.alias("bad"), _scoped_keys().alias("keys")
    )
    return per_line.select("bad", F.inline_outer("keys")).distinct()


def key_profile(lines: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Profile valid lines by scope and key: occurrence count, null count and date range."""
    scope = F.when(F.col("place") == ROW, ROW).otherwise(ENVELOPE)
    return (
        explode_key_values(lines)
        .groupBy(*by, scope.alias("scope"), "key_name")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(F.isnull("value_text")).alias("null_values"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def _scoped_keys() -> Column:
    """Return a ``parse_schemaless`` line's ``(scope, key)`` pairs; null if it has no elements."""

    def tag_with_scope(scope: str, keys: Column) -> Column:
        scope_col = F.lit(scope).alias("scope")
        return F.transform(keys, lambda key: F.struct(scope_col, key.alias("key")))

    envelope_keys = F.array_remove(object_keys("line_text"), ROWS_KEY)
    row_keys = F.array_distinct(F.flatten(F.transform(elements_column(), F.map_keys)))
    all_keys = F.concat(
        tag_with_scope(ENVELOPE, envelope_keys), tag_with_scope(ROW, row_keys)
    )
    return F.when(F.array_size(elements_column()) > 0, all_keys)


def _collect_keys(distinct_keys: DataFrame, max_columns: int | None) -> LogKeys:
    pairs_df = distinct_keys.select("scope", "key")
    pairs = (
        pairs_df.collect() if max_columns is None else pairs_df.take(max_columns + 1)
    )
    if max_columns is not None and len(pairs) > max_columns:
        raise ValueError(
            f"the log has more than {max_columns} different keys, too many for one table; "
            "read it with key_values or flatten_keeping_extras instead"
        )
    return LogKeys(
        envelope=sorted(key for scope, key in pairs if scope == ENVELOPE),
        row=sorted(key for scope, key in pairs if scope == ROW),
    )
