"""CLI commands that run streaming jobs."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from kerfline.cli.commands import (
    Commands,
    add_command,
    get_collection,
    get_source,
    add_collection_options,
    add_source_options,
)
from kerfline.logs.schema import CUT_ENVELOPE_KEYS, CUT_ROW_KEYS, declare_fields
from kerfline.messages.parsing import STATUS_TOPIC, TEST_TOPIC
from kerfline.sinks.console import PREVIEW_ROWS, preview
from kerfline.sinks.folder_table import FolderTable
from kerfline.streaming import (
    alarm_matches,
    cut_log,
    cutoff,
    display,
    monitoring,
    storing,
)
from kerfline.streaming.runner import Job
from kerfline.workspace import new_folder

LIVE_TABLES = {
    "record-count": display.count_records,
    "distinct-statuses": storing.pass_distinct_statuses,
    "completion-report": cut_log.report_completion,
    "alarm-matches": alarm_matches.match_reports_with_alarms,
    "latest-states": monitoring.track_latest_states,
    "windows": monitoring.track_windows,
    "sessions": monitoring.track_sessions,
    "closed-windows": lambda source, job: cutoff.close_windows(source, job).summary(),
}


def show_values(spark: SparkSession, options: Namespace) -> None:
    """Print a topic's message values, starting from the earliest offset."""
    source = get_source(spark, options)
    job = _build_job(spark, options)
    display.show_values(source, options.topic, job, _build_console(spark, options))


def show_new(spark: SparkSession, options: Namespace) -> None:
    """Print the key and value of each new message in a topic, starting from the latest offset."""
    source = get_source(spark, options)
    job = _build_job(spark, options)
    display.show_new_messages(
        source, options.topic, job, _build_console(spark, options)
    )


def store_documents(spark: SparkSession, options: Namespace) -> None:
    """Timestamp, store and count the JSON documents in a topic."""
    source = get_source(spark, options)
    job = _build_job(spark, options)
    storing.store_documents(source, get_collection(spark, options), job, options.topic)


def store_statuses(spark: SparkSession, options: Namespace) -> None:
    """Append the raw text of each machine status to a table."""
    table = FolderTable(spark, options.table_folder, storing.STATUS_TEXT_SCHEMA)
    storing.store_status_texts(
        get_source(spark, options), table, _build_job(spark, options)
    )


def route_statuses(spark: SparkSession, options: Namespace) -> None:
    """Write machine statuses to one folder per plant."""
    machines = spark.read.parquet(options.machines)
    storing.route_by_plant(
        get_source(spark, options), machines, _build_job(spark, options)
    )


def maintain(spark: SparkSession, options: Namespace) -> None:
    """Run the streaming job that updates the selected live table."""
    table = LIVE_TABLES[options.table](
        get_source(spark, options), _build_job(spark, options)
    )
    preview(table, options.table)


def ingest_logs(spark: SparkSession, options: Namespace) -> None:
    """Watch date-partitioned log folders and flatten each new file into a table."""
    fields = declare_fields(options.envelope_keys, options.row_keys)
    job = _build_job(spark, options)
    cut_log.ingest_log_folder(
        spark, options.input, job, fields, options.files, options.archive
    )


def register(commands: Commands) -> None:
    """Register the streaming commands."""
    for handler, topic in ((show_values, STATUS_TOPIC), (show_new, TEST_TOPIC)):
        parser = _add_job_options(
            add_source_options(add_command(commands, handler)), must_resume=False
        )
        parser.add_argument("--topic", default=topic)
        parser.add_argument(
            "--rows",
            type=_parse_row_count,
            default=PREVIEW_ROWS,
            help="rows shown per batch, or 'all'",
        )
        parser.add_argument(
            "--transcript", help="folder of a table that receives all rows"
        )

    parser = _add_job_options(
        add_source_options(
            add_collection_options(add_command(commands, store_documents))
        )
    )
    parser.add_argument("--topic", nargs="+", default=[STATUS_TOPIC])

    parser = _add_job_options(add_source_options(add_command(commands, store_statuses)))
    parser.add_argument(
        "--table-folder", required=True, help="folder of the status table"
    )

    parser = _add_job_options(add_source_options(add_command(commands, route_statuses)))
    parser.add_argument(
        "--machines", required=True, help="the machine register, as Parquet"
    )

    parser = _add_job_options(add_source_options(add_command(commands, maintain)))
    parser.add_argument("table", choices=LIVE_TABLES)

    parser = _add_job_options(add_command(commands, ingest_logs))
    parser.add_argument("input", help="folder that holds the folders dt=YYYY-MM-DD")
    parser.add_argument(
        "--files", default="*", metavar="GLOB", help="names of the files to read"
    )
    parser.add_argument("--archive", help="folder to which finished files are moved")
    parser.add_argument(
        "--envelope-keys", nargs="*", default=CUT_ENVELOPE_KEYS, metavar="KEY"
    )
    parser.add_argument("--row-keys", nargs="+", default=CUT_ROW_KEYS, metavar="KEY")


def _add_job_options(
    parser: ArgumentParser, must_resume: bool = True
) -> ArgumentParser:
    parser.add_argument(
        "--job-folder",
        required=must_resume,
        help="shared folder for progress and tables",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", help="time between batches, such as '20 seconds'"
    )
    trigger_group.add_argument(
        "--bounded", action="store_true", help="stop at the present end of the input"
    )
    return parser


def _parse_row_count(text: str) -> int | None:
    return None if text == "all" else int(text)


def _build_console(spark: SparkSession, options: Namespace) -> display.Console:
    transcript = FolderTable(spark, options.transcript) if options.transcript else None
    return display.Console(options.rows, transcript)


def _build_job(spark: SparkSession, options: Namespace) -> Job:
    folder = options.job_folder or new_folder(spark, options.command)
    return Job(folder, options.bounded, options.interval)
