"""Streaming jobs that write documents to collections and tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.documents.building import build_message_documents
from kerfline.functions.values import digest, period_number
from kerfline.messages.parsing import (
    MESSAGE_ID_COLUMNS,
    DEAD_LETTER_SCHEMA,
    STATUS_TOPIC,
    dead_letters,
    parse_messages,
    parse_status_deliveries,
)
from kerfline.operators.joins import fits_broadcast, join_groups, salted_join
from kerfline.sinks.collections import COLUMNS, Collection
from kerfline.sinks.console import report_count
from kerfline.sinks.folder_table import FolderTable, MergeTable
from kerfline.sources.broker import MessageSource
from kerfline.sources.tables import DOCUMENT_SCHEMA
from kerfline.streaming.deliveries import run_once_per_message
from kerfline.streaming.memory import StateStore
from kerfline.streaming.runner import Job, run_batches
from kerfline.workspace import cached, run_writes_concurrently

STATUS_TEXT_SCHEMA = (
    "msg_partition int, msg_offset bigint, value string, log_time timestamp"
)


def dead_letter_table(spark: SparkSession, job: Job) -> FolderTable:
    """Return the job's table of rejected messages, with their origin, raw payload and reason."""
    return FolderTable(spark, job.path("dead_letters"), DEAD_LETTER_SCHEMA)


def store_documents(
    source: MessageSource,
    collection: Collection,
    job: Job,
    topics: Sequence[str] = (STATUS_TOPIC,),
) -> None:
    """Run the main streaming job: add ``log_time`` to each document, store it once and count it.

    Invalid messages go to the job's ``dead_letter_table`` and never fail the job. The reported
    count is cumulative across runs and includes only successfully stored documents.
    """
    parsed = parse_messages(source.stream(topics))
    spark = parsed.sparkSession
    dead_letter_sink = dead_letter_table(spark, job)
    count_table = MergeTable(
        FolderTable(spark, job.path("stored_count"), "documents bigint"),
        lambda counts: counts.agg(F.sum("documents").alias("documents")),
    )

    def process_batch(messages: DataFrame, label: str) -> None:
        documents = build_message_documents(messages)

        def store_and_count() -> None:
            collection.insert(documents, label)
            count_table.merge(documents.selectExpr("1L AS documents"), label)

        run_writes_concurrently(
            spark,
            store_and_count,
            lambda: dead_letter_sink.append(dead_letters(messages), label),
        )

    def report_total() -> None:
        total = count_table.read().first()
        report_count("stored documents", (total and total["documents"]) or 0)

    run_once_per_message(drop_valid_payloads(parsed), job, process_batch, report_total)


def drop_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Null out the raw payload of valid messages (null ``reason``) to reduce shuffle size."""
    return parsed.withColumn(
        "msg_value", F.when(F.isnotnull("reason"), F.col("msg_value"))
    )


def route_by_plant(source: MessageSource, machines: DataFrame, job: Job) -> DataFrame:
    """Enrich statuses with their machine's plant and model, and write them partitioned by plant.

    Returns all stored statuses. The partition column ``collection`` is ``plant-<name>`` or
    ``no-plant``; filtering on it prunes the other partitions.
    """
    deliveries = parse_status_deliveries(source.stream([STATUS_TOPIC]), "MachineID")
    machine_schema = (
        "MachineID string, plant string, machine_model string, registered boolean"
    )
    plant_table = FolderTable(
        deliveries.sparkSession,
        job.path("plants"),
        f"{DOCUMENT_SCHEMA}, {machine_schema}, collection string",
        partition_by=["collection"],
    )
    machine_lookup, join_fn = (
        machines.withColumn("MachineID", F.col("machine_id")),
        salted_join,
    )
    if fits_broadcast(machine_lookup):
        machine_lookup, join_fn = F.broadcast(machine_lookup), join_groups

    def process_batch(statuses: DataFrame, label: str) -> None:
        enriched = join_fn(statuses, machine_lookup, ["MachineID"], "left")
        routed = build_message_documents(enriched).selectExpr(
            *COLUMNS,
            "MachineID",
            "plant",
            "machine_model",
            "machine_id IS NOT NULL AS registered",
            "coalesce('plant-' || plant, 'no-plant') AS collection",
        )
        plant_table.append(routed, label)

    projected = deliveries.select(
        *MESSAGE_ID_COLUMNS, "MachineID", "doc_text", "reason"
    )
    run_once_per_message(projected, job, process_batch)
    return plant_table.read()


def store_status_texts(source: MessageSource, table: FolderTable, job: Job) -> None:
    """Append each raw status once to a ``STATUS_TEXT_SCHEMA`` table, with its ingestion time."""
    deliveries = parse_status_deliveries(source.stream([STATUS_TOPIC]))

    def process_batch(statuses: DataFrame, label: str) -> None:
        table.append(
            statuses.drop("topic").withColumn("log_time", F.current_timestamp()), label
        )

    run_once_per_message(
        deliveries.selectExpr(*MESSAGE_ID_COLUMNS, "doc_text AS value"),
        job,
        process_batch,
    )


def pass_distinct_statuses(source: MessageSource, job: Job) -> DataFrame:
    """Deduplicate statuses by content, append them to a table and return that table.

    Duplicates can arrive arbitrarily late, so a 32-byte digest of every status is kept in state.
    Duplicates share an ``EventTime``, so a batch only loads the digests for its own event hours.
    """
    messages = source.stream([STATUS_TOPIC])
    statuses = parse_status_deliveries(
        messages, "MsgID", "MachineID", "event_time"
    ).select(
        F.col("doc_text").alias("value"),
        "MsgID",
        "MachineID",
        F.zeroifnull(period_number("event_time", 3_600)).alias("stretch"),
    )
    spark = statuses.sparkSession
    output_table = FolderTable(
        spark, job.path("statuses"), statuses.drop("stretch").schema
    )
    state_store = StateStore(
        spark, job.path("digests"), "stretch bigint, digest binary"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if state_store.has(label):
            return
        with cached(
            batch_df.distinct().withColumn("digest", digest("value"))
        ) as distinct_df:
            new_df = distinct_df.join(
                state_store.recall(distinct_df), "digest", "left_anti"
            )
            output_table.append(new_df.drop("stretch", "digest"), label)
            state_store.add(new_df.select("stretch", "digest"), label)

    run_batches(statuses, job, process_batch)
    return output_table.read()
