"""Plans that load the cut log into files, tables and views, then query the output."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.logs import layouts, loading
from kerfline.logs.completion import REPORT_COLUMNS
from kerfline.logs.discovery import discover_keys
from kerfline.logs.parsing import flatten_lines
from kerfline.logs.schema import cut_fields, declare_fields
from kerfline.operators.profiling import PROFILE_SCHEMA, profile_columns
from kerfline.sinks.catalog import new_database
from kerfline.sinks.csv_files import read_csv, write_csv
from kerfline.sinks.log_files import write_log_files
from kerfline.sinks.sorted_files import read_sorted
from kerfline.sources.tables import read_both_logs, read_table, read_table_for_parsing
from kerfline.tables.cut_items import CutItemsTable
from kerfline.tables.event_days import EventDayTable
from kerfline.tables.growing import EvolvingSchemaTable
from kerfline.workspace import new_folder, stage

# The first day of the second load, for plans that load the log in two batches.
SECOND_LOAD_DAY = date(2025, 3, 12)
SECOND_APPEND_DAY = date(2025, 3, 8)

PROGRAM_PROGRESS_SQL = f"""
    SELECT Program, ItemName, count(*) AS flat_rows,
           count_if(as_number(CompleteRate) > 20) AS above_20,
           max(as_number(ItemValue)) AS max_value, max(as_time(EventTime)) AS last_time
    FROM {loading.VIEW}
    GROUP BY Program, ItemName"""


def adhoc_sql_on_flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL summary per program and item against the log's discovered columns."""
    return loading.query_log(
        read_table_for_parsing(spark, data_dir, "cutparam_lines"), PROGRAM_PROGRESS_SQL
    )


def flat_view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows and discovered columns of the flattened log through its SQL view."""
    lines = read_table_for_parsing(spark, data_dir, "cutparam_lines")
    return loading.query_log(lines, f"SELECT * FROM {loading.VIEW}")


def catalog_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the log with all discovered columns as a managed table, and profile that table."""
    lines = read_table_for_parsing(spark, data_dir, "cutparam_lines")
    fields = discover_keys(lines).fields()
    if not fields:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    database = new_database(spark, new_folder(spark, "warehouse"))
    return profile_columns(
        loading.publish_log(lines, fields, f"{database}.{loading.TABLE}")
    )


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened rows, including free-text notes, to CSV and read them back."""
    fields = [
        *cut_fields(*REPORT_COLUMNS),
        *declare_fields(envelope=["Note"], row=["Note"]),
    ]
    rows = flatten_lines(
        read_table_for_parsing(spark, data_dir, "cutparam_lines"), fields
    )
    rows = rows.select("line_id", "row_no", *[field.column for field in fields])
    output_dir = new_folder(spark, "csv")
    write_csv(rows, output_dir)
    return read_csv(spark, output_dir, rows.schema)


def sorted_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flattened rows in log order and return each with its index in the output."""
    output_dir = new_folder(spark, "sorted-export")
    loading.export_in_log_order(
        read_table(spark, data_dir, "cutparam_lines"), cut_fields(), output_dir
    )
    return read_sorted(spark, output_dir).select(
        "row_index", "line_id", "row_no", "CutID", "ItemName", "ItemValue"
    )


def normalize_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid lines to a single compact layout and save them as a new log."""
    normalized = stage(
        layouts.normalize_lines(
            read_table_for_parsing(spark, data_dir, "cutparam_lines")
        ),
        "normal-lines",
    )
    write_log_files(normalized, new_folder(spark, "normal-log"))
    return normalized.select(
        "line_id", "row_count", F.col("line_text").alias("normal_text")
    )


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both logs into accepted and quarantined lines, and return the quarantined ones."""
    quarantined = loading.quarantine_bad_lines(
        read_both_logs(spark, data_dir), new_folder(spark, "verdicts")
    )
    return quarantined.select(
        "log_name", "line_id", "dt", "file_name", "reason", "line_text"
    )


def dedup_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the cut log and return the retained lines."""
    lines = read_table(spark, data_dir, "cutparam_lines")
    return loading.write_deduplicated_lines(lines, new_folder(spark, "distinct-log"))


def event_day_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and rows per event and arrival day after two loads and a rerun of the second."""
    lines = read_table_for_parsing(spark, data_dir, "cutparam_lines")
    table = EventDayTable(spark, new_folder(spark, "event-days"))
    table.load(lines, last_day=SECOND_LOAD_DAY - timedelta(days=1))
    table.load(lines, first_day=SECOND_LOAD_DAY)
    table.load(lines, first_day=SECOND_LOAD_DAY)
    return (
        table.read()
        .groupBy("event_day", "dt")
        .agg(
            F.count_distinct("line_id").alias("line_count"),
            F.count("*").alias("flat_rows"),
        )
    )


def cut_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches, replay the older one, and return the current version of every item."""
    lines = read_table_for_parsing(spark, data_dir, "cutparam_lines")
    in_first_batch = F.col("dt") < SECOND_LOAD_DAY
    table = CutItemsTable(spark, new_folder(spark, "cut-items"))
    for batch_filter in (in_first_batch, ~in_first_batch, in_first_batch):
        table.merge(lines.filter(batch_filter))
    return table.read().drop("row_no")


def schema_evolution_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append with schema evolution and report each column's first load and per-load completeness."""
    lines = read_table_for_parsing(spark, data_dir, "cutparam_lines")
    in_first_batch = F.col("dt") < SECOND_APPEND_DAY
    table = EvolvingSchemaTable(spark, new_folder(spark, "growing-table"))
    table.append(lines.filter(in_first_batch), load_no=1)
    table.append(lines.filter(~in_first_batch), load_no=2)
    return table.fill_report()
