"""CLI maintenance commands for collections, stored tables and topics."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from kerfline.cli.commands import (
    Commands,
    add_command,
    get_collection,
    output_result,
    moment,
    get_source,
    add_collection_options,
    add_output_option,
    add_source_options,
)
from kerfline.documents import maintenance, replay, retention
from kerfline.documents.building import generate_test_documents
from kerfline.documents.search import Condition, search
from kerfline.messages.parsing import MESSAGE_ID_COLUMNS, STATUS_TOPIC, decode_messages
from kerfline.sinks import compaction
from kerfline.sinks.console import report_count
from kerfline.sinks.folder_table import FolderTable
from kerfline.sources.offset_ranges import OffsetRange
from kerfline.tables.topic_archive import TopicArchive

_OFFSET_FORMAT = "TOPIC:PARTITION:OFFSET"


def probe_store(spark: SparkSession, options: Namespace) -> None:
    """Bulk upsert numbered test documents into a collection."""
    get_collection(spark, options).upsert(generate_test_documents(spark, options.count))


def search_documents(spark: SparkSession, options: Namespace) -> None:
    """Search a collection for documents whose fields match all conditions."""
    matches = search(get_collection(spark, options), {"": options.condition})
    output_result(matches.drop("search_name"), "Documents found", options)


def dedup_documents(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate a collection by document text, keeping the earliest copy."""
    collection = get_collection(spark, options)
    deduplicated = maintenance.deduplicate_documents(
        collection.read(), collection, options.removed
    )
    report_count("documents kept", deduplicated.count())


def merge_statuses(spark: SparkSession, options: Namespace) -> None:
    """Upsert the machine status topic into a collection, keeping one document per MsgID."""
    collection = get_collection(spark, options)
    messages = get_source(spark, options).read([STATUS_TOPIC], OffsetRange())
    merged = maintenance.upsert_statuses(
        collection.read(), messages, collection, options.quarantine
    )
    report_count("documents", merged.count())


def archive_documents(spark: SparkSession, options: Namespace) -> None:
    """Move documents older than a cutoff from a collection to a date-partitioned archive."""
    archive = retention.document_archive(spark, options.archive)
    retention.archive_old_documents(
        get_collection(spark, options), archive, options.before
    )


def replay_dead_letters(spark: SparkSession, options: Namespace) -> None:
    """Replay repaired dead-letter payloads into a collection."""
    dead_letters = FolderTable(spark, options.dead_letters)
    repairs = spark.read.parquet(options.repairs)
    repair_log = replay.replay_dead_letters(
        dead_letters, repairs, get_collection(spark, options)
    )
    report_count("open dead letters", repair_log.open_letters().count())


def read_range(spark: SparkSession, options: Namespace) -> None:
    """Read an offset range as a batch, dropping duplicate messages."""
    offsets = OffsetRange(dict(options.start), dict(options.end), options.until)
    messages = decode_messages(
        get_source(spark, options).read(options.topic, offsets).distinct()
    )
    output_result(
        messages.select(*MESSAGE_ID_COLUMNS, "msg_time", "key", "value"),
        "Messages",
        options,
    )


def archive_topics(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new messages into a date-partitioned archive."""
    archive = TopicArchive(spark, options.archive)
    archive.load(
        get_source(spark, options), options.topic, dict(options.end), options.until
    )


def compact_table(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's batch folders into one; run only when no job is writing to it."""
    before, after = compaction.compact(
        FolderTable(spark, options.folder), options.file_bytes
    )
    for label, size in (("Before", before), ("After", after)):
        print(f"{label}: {size.folders} folders, {size.files} files, {size.rows} rows")


def list_obsolete(spark: SparkSession, options: Namespace) -> None:
    """List the obsolete subfolders of a stored table."""
    for folder in FolderTable(spark, options.folder).obsolete_folders():
        print(folder)


def register(commands: Commands) -> None:
    """Register the maintenance commands."""
    parser = add_collection_options(add_command(commands, probe_store))
    parser.add_argument("--count", type=int, default=10)

    parser = add_output_option(
        add_collection_options(add_command(commands, search_documents))
    )
    parser.add_argument(
        "condition", nargs="+", type=Condition.of, help="Alarm.Code=E101, Temp>60"
    )

    parser = add_collection_options(add_command(commands, dedup_documents))
    parser.add_argument(
        "--removed", required=True, help="new folder for the ids of the copies"
    )

    parser = add_source_options(
        add_collection_options(add_command(commands, merge_statuses))
    )
    parser.add_argument(
        "--quarantine", required=True, help="new folder for statuses without id"
    )

    parser = add_collection_options(add_command(commands, archive_documents))
    parser.add_argument("--archive", required=True, help="folder of the archive")
    parser.add_argument(
        "--before", required=True, type=moment, help="the cutoff, an ISO time"
    )

    parser = add_collection_options(add_command(commands, replay_dead_letters))
    parser.add_argument(
        "--dead-letters", required=True, help="folder of a job's dead letters"
    )
    parser.add_argument("--repairs", required=True, help="Parquet table of the repairs")

    parser = add_output_option(
        _add_range_end_options(add_source_options(add_command(commands, read_range)))
    )
    parser.add_argument(
        "--start", nargs="+", type=_parse_offset, default=[], metavar=_OFFSET_FORMAT
    )

    parser = _add_range_end_options(
        add_source_options(add_command(commands, archive_topics))
    )
    parser.add_argument("--archive", required=True, help="folder of the archive")

    parser = add_command(commands, compact_table)
    parser.add_argument("folder")
    parser.add_argument("--file-bytes", type=int, default=compaction.TARGET_FILE_BYTES)

    add_command(commands, list_obsolete).add_argument("folder")


def _add_range_end_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--topic", nargs="+", default=[], help="all topics if none is named"
    )
    end_group = parser.add_mutually_exclusive_group()
    end_group.add_argument(
        "--end", nargs="+", type=_parse_offset, default=[], metavar=_OFFSET_FORMAT
    )
    end_group.add_argument(
        "--until", type=moment, help="end at the first message from this ISO time"
    )
    return parser


def _parse_offset(text: str) -> tuple[tuple[str, int], int]:
    topic, partition, offset = text.rsplit(":", 2)
    return (topic, int(partition)), int(offset)
