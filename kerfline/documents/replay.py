"""Replay repaired dead letters into their target collection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline import storage
from kerfline.documents.building import message_id, with_log_time
from kerfline.functions.values import try_decode_utf8
from kerfline.messages.parsing import MESSAGE_ID_COLUMNS, parse_messages
from kerfline.operators.joins import lookup
from kerfline.sinks.collections import Collection
from kerfline.sinks.folder_table import FolderTable, MergeTable
from kerfline.sources.tables import SCHEMAS
from kerfline.workspace import run_writes_concurrently, stage, temporary_stages

_MESSAGE_KEY = list(MESSAGE_ID_COLUMNS)
_RESOLVED_SCHEMA = "topic string, msg_partition int, msg_offset bigint, repair_id bigint, doc_text string"


@dataclass(frozen=True)
class RepairLog:
    """Repair outcomes for a ``dead_letters`` table, stored under that table's folder."""

    dead_letters: FolderTable

    @property
    def settled(self) -> FolderTable:
        """The accepted repair and document text for each resolved dead letter."""
        return self._table("settled", _RESOLVED_SCHEMA)

    @property
    def quarantine(self) -> MergeTable:
        """Deduplicated repairs that are invalid or match no dead letter, each with a ``reason``."""
        table = self._table(
            "refused_repairs", f"{SCHEMAS['dead_letter_repairs']}, reason string"
        )
        return MergeTable(table, lambda repairs: repairs.distinct())

    def open_letters(self) -> DataFrame:
        """Return the unresolved dead letters with their raw payload and failure reason."""
        return self.dead_letters.read().join(
            self.settled.read(), _MESSAGE_KEY, "left_anti"
        )

    def _table(self, name: str, schema: str) -> FolderTable:
        return FolderTable(
            self.dead_letters.spark, f"{self.dead_letters.path}/{name}", schema
        )


def replay_dead_letters(
    dead_letters: FolderTable, repairs: DataFrame, collection: Collection
) -> RepairLog:
    """Store the earliest valid repair of each unresolved dead letter under its message ID.

    Accepted repairs are logged first and never revised. Those missing from the collection are then
    timestamped and inserted. This makes replay idempotent: a rerun completes an interrupted run
    and changes nothing else.
    """
    spark = dead_letters.spark
    repair_log = RepairLog(dead_letters)
    with temporary_stages(spark):
        validated = stage(_validate_repairs(repairs, dead_letters.read()), "repairs")
        rejected = validated.filter("reason IS NOT NULL")
        earliest_repairs = _get_earliest_repairs(validated.filter("reason IS NULL"))
        new_repairs = earliest_repairs.join(
            repair_log.settled.read(), _MESSAGE_KEY, "left_anti"
        )
        run_writes_concurrently(
            spark,
            lambda: repair_log.quarantine.merge(rejected),
            lambda: repair_log.settled.write(new_repairs),
        )
        _store_resolved(repair_log.settled, collection)
    return repair_log


def _store_resolved(resolved: FolderTable, collection: Collection) -> None:
    """Insert missing documents resolved since the last checkpoint, then advance the checkpoint."""
    checkpoint_path = f"{resolved.path}/_delivered.json"
    delivered_version = storage.read_json(resolved.spark, checkpoint_path) or 0
    pending = resolved.read(
        [commit for commit in resolved.commits() if commit.number > delivered_version]
    )
    if not pending.isEmpty():
        pending = pending.withColumn("doc_id", message_id())
        collection.upsert(
            with_log_time(pending.join(collection.read(), "doc_id", "left_anti"))
        )
    storage.write_json(resolved.spark, checkpoint_path, resolved.version())


def _validate_repairs(repairs: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to repairs that are invalid or match no dead letter."""
    parsed = parse_messages(repairs.withColumn("msg_value", F.col("repaired_value")))
    joined = lookup(
        parsed,
        dead_letters.selectExpr(*_MESSAGE_KEY, "true AS dead"),
        _MESSAGE_KEY,
        "left",
    )
    reason = F.coalesce("reason", F.when(F.isnull("dead"), "no_dead_letter")).alias(
        "reason"
    )
    return joined.select(
        "repair_id", *_MESSAGE_KEY, "repaired_value", "repaired_at", reason
    )


def _get_earliest_repairs(valid_repairs: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("repaired_at", "repair_id", "repaired_value")).alias(
        "first"
    )
    return (
        valid_repairs.groupBy(*_MESSAGE_KEY)
        .agg(earliest)
        .select(
            *_MESSAGE_KEY,
            "first.repair_id",
            try_decode_utf8("first.repaired_value").alias("doc_text"),
        )
    )
