"""CLI commands for batch jobs."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from kerfline.analytics import calls
from kerfline.cli.commands import (
    Commands,
    add_command,
    output_result,
    add_output_option,
)
from kerfline.logs import loading, raw_text
from kerfline.logs.completion import COMPLETION_THRESHOLD
from kerfline.plans.catalog import PLANS
from kerfline.sinks.console import preview
from kerfline.sources.lists import create_cell_records
from kerfline.sources.log_files import read_log_days, read_log_files
from kerfline.tables.event_days import EventDayTable


def load_logs(spark: SparkSession, options: Namespace) -> None:
    """Flatten log files into CSV and a catalog table, and report the readings above a threshold."""
    report = loading.load_log_folder(
        spark,
        options.input,
        options.csv,
        options.quarantine,
        options.table,
        options.files,
        options.threshold,
        options.max_columns,
    )
    preview(spark.table(loading.VIEW), "Flat rows")
    output_result(report, "Completion report", options)


def load_days(spark: SparkSession, options: Namespace) -> None:
    """Load or reload a range of arrival days into a table partitioned by event day."""
    date_range = options.first_day, options.last_day
    lines = read_log_days(spark, options.input, *date_range, options.files)
    EventDayTable(spark, options.table_folder).load(lines, *date_range)


def scan_days(spark: SparkSession, options: Namespace) -> None:
    """Count the lines of each log file in a date range."""
    lines = read_log_days(
        spark, options.input, options.first_day, options.last_day, options.files
    )
    output_result(raw_text.file_sizes(lines), "Log files", options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run an SQL statement on the view 'cutparam', which flattens the log files."""
    lines = read_log_files(spark, options.input, options.files)
    output_result(loading.query_log(lines, options.statement), "Result", options)


def fragments(spark: SparkSession, options: Namespace) -> None:
    """Split each log line into its prefix, suffix and row fragments."""
    lines = read_log_files(spark, options.input, options.files)
    output_result(raw_text.split_into_fragments(lines), "Line fragments", options)


def load_calls(spark: SparkSession, options: Namespace) -> None:
    """Map the positional fields of call records to named columns."""
    if options.input:
        records = spark.read.parquet(options.input)
    else:
        records = create_cell_records(spark, options.record)
    parsed_calls = calls.load_calls(records, options.quarantine, options.columns)
    if options.output:
        parsed_calls.write.parquet(options.output)


def plan(spark: SparkSession, options: Namespace) -> None:
    """Run a named plan on a directory of Parquet tables."""
    output_result(PLANS[options.name](spark, options.data_dir), options.name, options)


def register(subparsers: Commands) -> None:
    """Register the batch subcommands."""
    parser = add_output_option(_add_log_options(add_command(subparsers, load_logs)))
    parser.add_argument("--csv", required=True, help="new folder for the CSV files")
    parser.add_argument(
        "--quarantine", required=True, help="new folder for the bad lines"
    )
    parser.add_argument("--table", default=loading.TABLE, help="name of the new table")
    parser.add_argument(
        "--threshold",
        type=float,
        default=COMPLETION_THRESHOLD,
        help="completion in percent",
    )
    parser.add_argument(
        "--max-columns", type=int, help="refuse a log with more keys than this"
    )

    parser = _add_day_options(_add_log_options(add_command(subparsers, load_days)))
    parser.add_argument(
        "--table-folder", required=True, help="folder of the event-day table"
    )

    add_output_option(
        _add_day_options(_add_log_options(add_command(subparsers, scan_days)))
    )
    add_output_option(_add_log_options(add_command(subparsers, sql))).add_argument(
        "statement"
    )
    add_output_option(_add_log_options(add_command(subparsers, fragments)))

    parser = add_output_option(add_command(subparsers, load_calls))
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--input", help="Parquet table with an array column 'cells'"
    )
    input_group.add_argument(
        "--record", nargs="+", action="append", metavar="CELL", help="one record"
    )
    parser.add_argument(
        "--columns", nargs="+", default=calls.CALL_COLUMNS, metavar="NAME"
    )
    parser.add_argument(
        "--quarantine", required=True, help="new folder for the misfit records"
    )

    parser = add_output_option(add_command(subparsers, plan))
    parser.add_argument(
        "name", choices=sorted(PLANS), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir")


def _add_log_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "input", help="location of the log files, in folders dt=YYYY-MM-DD"
    )
    parser.add_argument(
        "--files", default="*", metavar="GLOB", help="names of the files to read"
    )
    return parser


def _add_day_options(parser: ArgumentParser) -> ArgumentParser:
    for flag in ("--first-day", "--last-day"):
        parser.add_argument(
            flag, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
    return parser
