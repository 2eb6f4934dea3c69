"""Batch jobs that load log lines into CSV files, catalog tables, views and cleaned logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline import storage
from kerfline.functions.columns import named
from kerfline.functions.values import register_sql_functions
from kerfline.logs.completion import (
    REPORT_COLUMNS,
    COMPLETION_THRESHOLD,
    completion_report,
)
from kerfline.logs.discovery import discover_keys, discover_keys_and_bad_lines
from kerfline.logs.parsing import (
    RECORD,
    flatten_lines,
    flatten,
    is_valid_line,
    parse_lines,
    rejection_reason,
)
from kerfline.logs.raw_text import LOG_ORDER, deduplicate_lines
from kerfline.logs.schema import Field, cut_fields
from kerfline.sinks.catalog import publish_table
from kerfline.sinks.csv_files import write_csv
from kerfline.sinks.log_files import write_log_files
from kerfline.sinks.sorted_files import sort_across_files, write_sorted
from kerfline.sinks.verdicts import VERDICT, quarantined, with_validation_status
from kerfline.sources.log_files import read_log_files
from kerfline.workspace import stage

# Default view and table names for querying the flattened log in SQL.
VIEW = "cutparam"
TABLE = "cutparam2"


def load_log_folder(
    spark: SparkSession,
    input_folder: str,
    csv_folder: str,
    quarantine_folder: str,
    table: str = TABLE,
    file_pattern: str = "*",
    threshold: float = COMPLETION_THRESHOLD,
    max_columns: int | None = None,
) -> DataFrame:
    """Run the main batch load and return the completion report from the ``cutparam`` view.

    Flattened rows, with one string column per discovered key, are written to a new managed table
    and to CSV files in the same column order. Invalid lines are written to the quarantine folder.
    The input is read twice: once to infer the schema and once to load the values. Nothing is
    written if a target already exists, or if ``max_columns`` is set and the log has more keys.
    """
    for folder in (csv_folder, quarantine_folder):
        if storage.exists(spark, folder):
            raise FileExistsError(f"folder {folder} already exists")
    if spark.catalog.tableExists(table):
        raise FileExistsError(f"table {table} already exists")

    lines = read_log_files(spark, input_folder, file_pattern)
    keys, invalid_lines = discover_keys_and_bad_lines(lines, max_columns)
    invalid_lines.write.parquet(quarantine_folder)
    # A table needs at least one column, so fall back to the report columns if the log has no keys.
    fields = keys.fields() or cut_fields(*REPORT_COLUMNS)
    view_df = publish_log(lines, fields, table)
    write_csv(view_df, csv_folder)
    return completion_report(
        _select_keys(view_df, fields, cut_fields(*REPORT_COLUMNS)), threshold
    )


def publish_log(
    lines: DataFrame, fields: Sequence[Field], table: str = TABLE, view: str = VIEW
) -> DataFrame:
    """Save the flattened rows as a new managed table with only ``fields``, and return its view."""
    rows = flatten(parse_lines(lines.select("line_text"), fields), position=None)
    return publish_table(rows, table, view)


def query_log(lines: DataFrame, statement: str, view: str = VIEW) -> DataFrame:
    """Run a SQL ``statement`` on a temporary ``view`` of the flattened rows, without saving them.

    The view has the lines' source metadata columns, ``row_no``, and one string column per
    discovered key. The statement can use ``as_number`` and ``as_time`` to cast strings without
    failing on malformed values.
    """
    spark = lines.sparkSession
    fields = discover_keys(lines).fields(taken=[*lines.columns, "row_no"])
    flatten_lines(lines, fields or cut_fields()).createOrReplaceTempView(view)
    register_sql_functions(spark)
    return spark.sql(statement)


def quarantine_bad_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write each line to the ``verdict=accepted`` or ``verdict=quarantined`` partition in one pass.

    Returns the quarantined lines with their ``reason``, read back from the new ``folder``.
    """
    parsed = parse_lines(lines).withColumn("reason", rejection_reason())
    validated = with_validation_status(parsed, is_valid_line()).drop(RECORD)
    validated.write.partitionBy(VERDICT).parquet(folder)
    return quarantined(lines.sparkSession.read.schema(validated.schema).parquet(folder))


def write_deduplicated_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Deduplicate lines by text and write the first occurrences to a new log ``folder``.

    Returns a DataFrame identifying the retained lines.
    """
    first_occurrences = stage(deduplicate_lines(lines), "first-copies")
    deduplicated = lines.join(first_occurrences, "line_id", "left_semi")
    write_log_files(deduplicated.hint("rebalance", "dt"), folder)
    return first_occurrences


def export_in_log_order(
    lines: DataFrame, fields: Sequence[Field], folder: str, num_files: int | None = None
) -> None:
    """Write flattened rows to a new ``folder`` whose files, sorted by name, are in log order.

    Lines are sorted before flattening because there are fewer records to sort and the sort's
    sampling pass does not have to parse them.
    """
    write_sorted(
        flatten_lines(sort_across_files(lines, LOG_ORDER, num_files), fields), folder
    )


def _select_keys(
    rows: DataFrame, available: Sequence[Field], requested: Sequence[Field]
) -> DataFrame:
    """Select ``requested`` fields by scope and key rather than column name; null if missing."""
    columns = {(field.scope, field.key): named(field.column) for field in available}
    null_col = F.lit(None).cast("string")
    return rows.select(
        *[columns.get((f.scope, f.key), null_col).alias(f.column) for f in requested]
    )
