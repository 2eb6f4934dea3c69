"""Read logs with an unknown schema as key-value pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.functions.json_text import members, members_as_text
from kerfline.logs.parsing import elements_column, is_valid_line, parse_schemaless
from kerfline.logs.schema import ENVELOPE, ROW, ROWS_KEY, Field
from kerfline.operators.evaluation import with_column_once


def explode_key_values(lines: DataFrame) -> DataFrame:
    """Explode valid lines into one row per key: ``row_no``, ``key_name``, ``place``, ``value_text``.

    ``place`` is 'row' for element keys, 'back' for envelope keys that follow the array, and
    'front' for all other envelope keys. ``row_no`` is null for envelope keys.
    """

    def build_group(row_no: Column, location: str, entries: Column) -> Column:
        return F.struct(
            row_no.alias("row_no"),
            F.lit(location).alias("place"),
            entries.alias("pairs"),
        )

    null_row_no = F.lit(None).cast("int")
    groups = F.concat(
        F.array(
            build_group(null_row_no, "front", F.col("_front")),
            build_group(null_row_no, "back", F.col("_back")),
        ),
        F.transform(
            "_elements", lambda entries, row_no: build_group(row_no, ROW, entries)
        ),
    )
    metadata_cols = lines.drop("line_text").columns
    return (
        _parse_entries(lines)
        .select(*metadata_cols, F.inline(groups))
        .select("*", F.inline("pairs").alias("key_name", "value_text"))
        .select(*metadata_cols, "row_no", "key_name", "place", "value_text")
    )


def flatten_keeping_extras(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Flatten valid lines into the declared ``fields``, preserving undeclared keys.

    Undeclared entries are stored in ``extra_keys`` and ``extra_values``, sorted by their
    scope-prefixed key. A valid line without elements produces one row with a null ``row_no``.
    """
    metadata_cols = lines.drop("line_text").columns
    rows = _parse_entries(lines).select(
        *metadata_cols,
        F.concat("_front", "_back").alias("_envelope"),
        F.posexplode_outer("_elements").alias("row_no", "_row"),
    )
    entries = {ENVELOPE: F.col("_envelope"), ROW: F.coalesce("_row", F.array())}

    def extract_field(field: Field) -> Column:
        matches = F.filter(
            entries[field.scope], lambda entry: entry["key"] == field.key
        )
        return F.get(matches, 0)["value"].alias(field.column)

    def extract_extras(scope: str) -> Column:
        declared_keys = [field.key for field in fields if field.scope == scope]
        return F.transform(
            F.filter(entries[scope], lambda entry: ~entry["key"].isin(*declared_keys)),
            lambda entry: entry.withField(
                "key", F.concat(F.lit(f"{scope}."), entry["key"])
            ),
        )

    extras = F.sort_array(F.concat(extract_extras(ENVELOPE), extract_extras(ROW)))
    return (
        rows.select(
            *metadata_cols,
            "row_no",
            *map(extract_field, fields),
            extras.alias("_extras"),
        )
        .withColumns(
            {"extra_keys": F.col("_extras.key"), "extra_values": F.col("_extras.value")}
        )
        .drop("_extras")
    )


def _parse_entries(lines: DataFrame) -> DataFrame:
    """Parse valid lines and split their entries into ``_front``, ``_elements`` and ``_back``."""
    valid_lines = parse_schemaless(lines).filter(is_valid_line())
    entries_df = with_column_once(valid_lines, "_top", members_as_text("line_text"))
    entry_count = F.array_size("_top")
    array_pos = F.array_position("_top.key", ROWS_KEY).cast("int")
    split_pos = F.coalesce(F.nullifzero(array_pos), entry_count + 1)
    return entries_df.withColumns(
        {
            "_front": F.slice("_top", 1, split_pos - 1),
            "_back": F.slice("_top", split_pos + 1, entry_count),
            "_elements": F.coalesce(F.transform(elements_column(), members), F.array()),
        }
    )
