"""A flattened table whose schema evolves as machines start sending new keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.columns import named
from kerfline.logs.discovery import discover_keys
from kerfline.logs.parsing import flatten_lines
from kerfline.logs.schema import ENVELOPE, ROW, Field, disambiguate_columns
from kerfline.sinks.folder_table import FolderTable


class EvolvingSchemaTable:
    """A table of flattened rows that adds an ``env_<key>`` or ``row_<key>`` column per new key.

    Each load uses the full current schema, whose metadata records each column's source key and
    the load that added it. Older files are never rewritten; columns they lack are read as null.
    """

    _PREFIXES = {ENVELOPE: "env_", ROW: "row_"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._rows = FolderTable(spark, folder)

    def append(self, lines: DataFrame, load_no: int) -> None:
        """Flatten and append ``lines``, unless load ``load_no`` is already committed."""
        label = f"load-{load_no}"
        if self._rows.has(label):
            return
        first_load_by_field = self._added_in()
        fields = [
            *first_load_by_field,
            *self._new_fields(lines, list(first_load_by_field)),
        ]
        columns = [
            named(f.column).alias(
                f.column,
                metadata={
                    "scope": f.scope,
                    "key": f.key,
                    "added_in": first_load_by_field.get(f, load_no),
                },
            )
            for f in fields
        ]
        lineage_columns = [F.lit(load_no).alias("load_no"), "dt", "line_id", "row_no"]
        self._rows.write(
            flatten_lines(lines, fields).select(*lineage_columns, *columns), label
        )

    def read(self) -> DataFrame:
        """Return all rows using the latest schema."""
        return self._rows.read()

    def fill_report(self) -> DataFrame:
        """Return row and non-null counts per load and column, and the load that added each column."""
        column_stats = [
            F.struct(
                F.lit(self._PREFIXES[field.scope] + field.key),
                F.lit(added_in),
                F.count("*"),
                F.count(named(field.column)),
            )
            for field, added_in in self._added_in().items()
        ]
        stats_type = "struct<column_name: string, added_in: int, row_count: bigint, filled: bigint>"
        return (
            self.read()
            .groupBy("load_no")
            .agg(F.array(*column_stats).cast(f"array<{stats_type}>").alias("entries"))
            .select("load_no", F.inline("entries"))
        )

    def _added_in(self) -> dict[Field, int]:
        columns = self.read().schema if self._rows.commits() else []
        return {
            Field(metadata["scope"], metadata["key"], column.name): metadata["added_in"]
            for column in columns
            if "key" in (metadata := column.metadata)
        }

    def _new_fields(
        self, lines: DataFrame, existing_fields: list[Field]
    ) -> list[Field]:
        discovered_keys = discover_keys(lines)
        existing_keys = {(field.scope, field.key) for field in existing_fields}
        new_fields = [
            Field(scope, key, self._PREFIXES[scope] + key)
            for scope, keys in (
                (ENVELOPE, discovered_keys.envelope),
                (ROW, discovered_keys.row),
            )
            for key in keys
            if (scope, key) not in existing_keys
        ]
        return disambiguate_columns(
            new_fields, taken=[field.column for field in existing_fields]
        )
