"""Validate, deduplicate, upsert into and export document collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.documents.building import (
    message_id,
    set_json_log_time,
    with_message_origin,
)
from kerfline.documents.reading import with_fields
from kerfline.functions.json_editing import remove_line_breaks, without_members
from kerfline.functions.json_text import is_object
from kerfline.functions.values import digest
from kerfline.messages.parsing import parse_status_deliveries
from kerfline.operators.evaluation import with_column_once
from kerfline.operators.joins import lookup
from kerfline.sinks.collections import COLUMNS, Collection
from kerfline.workspace import cached, run_writes_concurrently, stage

_DOCUMENT_MEMBER = ',"document":'


def compute_partition_coverage(documents: DataFrame) -> DataFrame:
    """Count stored messages and distinct IDs per broker partition; the counts should match."""
    return (
        with_message_origin(documents)
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("stored_count"),
            F.count_distinct("doc_id").alias("id_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def deduplicate_documents(
    documents: DataFrame, target: Collection, removed_folder: str
) -> DataFrame:
    """Overwrite ``target`` with the earliest document per ``doc_text`` and return their metadata.

    Each duplicate's ``doc_id`` is written with its ``kept_doc_id`` to ``removed_folder``, which
    must not already exist.
    """
    hashed = documents.withColumn("digest", digest("doc_text"))
    sort_key = F.struct(
        F.isnull("log_time").alias("unstamped"), "log_time", "doc_id", "doc_text"
    )
    groups = hashed.groupBy("digest").agg(
        F.min(sort_key).alias("kept"),
        F.count("*").alias("copies"),
        F.max("log_time").alias("last_log_time"),
    )
    deduplicated = stage(
        groups.select("digest", "kept.*", "copies", "last_log_time"), "keepers"
    )
    duplicate_groups = deduplicated.filter("copies > 1").selectExpr(
        "digest", "doc_id AS kept_doc_id"
    )
    id_mapping = lookup(
        hashed.select("doc_id", "digest"), duplicate_groups, ["digest"]
    ).drop("digest")
    run_writes_concurrently(
        documents.sparkSession,
        lambda: target.replace(deduplicated),
        lambda: id_mapping.filter("doc_id != kept_doc_id").write.parquet(
            removed_folder
        ),
    )
    return deduplicated.select("doc_id", "log_time", "copies", "last_log_time")


def upsert_statuses(
    documents: DataFrame,
    messages: DataFrame,
    target: Collection,
    quarantine_folder: str,
) -> DataFrame:
    """Upsert status ``messages`` into ``documents`` by ``MsgID`` and overwrite ``target``.

    One document is kept per ``MsgID``. The latest status replaces the stored document with the
    lowest ``doc_id`` and reuses that ID. Stored documents without a ``MsgID`` are unchanged, and
    statuses without one are written to ``quarantine_folder``, which must not already exist.
    Returns every resulting document with its ``MsgID``, ``stored_doc_id`` and ``outcome``:
    'inserted', 'replaced' or 'kept'.
    """
    existing = with_fields(documents, ["MsgID"]).select(
        "MsgID", F.struct(*COLUMNS).alias("stored")
    )
    version_columns = ("msg_time", "msg_partition", "msg_offset")
    incoming = parse_status_deliveries(messages, "MsgID").select(
        "MsgID",
        F.struct(*version_columns, message_id().alias("doc_id"), "doc_text").alias(
            "sent"
        ),
    )
    # Rows with a null MsgID must not match each other, so each gets its own grouping key.
    fallback_key = F.when(F.isnull("MsgID"), F.array("stored.doc_id", "sent.doc_id"))
    pairs = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("MsgID", fallback_key)
        .agg(F.min("stored").alias("stored"), F.max("sent").alias("sent"))
    )
    now = F.current_timestamp()
    outcome = """CASE WHEN sent IS NULL THEN 'kept' WHEN MsgID IS NULL THEN 'quarantined'
                      WHEN stored IS NULL THEN 'inserted' ELSE 'replaced' END"""
    results = pairs.select(
        "MsgID",
        F.expr(outcome).alias("outcome"),
        F.col("stored.doc_id").alias("stored_doc_id"),
        F.coalesce("stored.doc_id", "sent.doc_id").alias("doc_id"),
        F.coalesce(set_json_log_time("sent.doc_text", now), "stored.doc_text").alias(
            "doc_text"
        ),
        F.nvl2("sent", now, "stored.log_time").alias("log_time"),
    )
    results = stage(results, "merge-results")
    is_quarantined = F.col("outcome") == "quarantined"
    results.filter(is_quarantined).select(*COLUMNS).write.parquet(quarantine_folder)
    target.replace(results.filter(~is_quarantined))
    return results.filter(~is_quarantined)


def export_json_lines(
    documents: DataFrame, folder: str, quarantine_folder: str
) -> None:
    """Write lines ``{"doc_id":...,"document":{...}}`` with ``log_time`` inside each document.

    Documents are spliced in as text, so no number loses a digit. Rows that are no JSON object go
    to ``quarantine_folder``. Both folders must be new.
    """
    timestamped = set_json_log_time("doc_text", F.col("log_time"))
    document = remove_line_breaks(F.coalesce(timestamped, without_members("doc_text")))
    json_prefix = F.regexp_replace(
        F.to_json(F.struct("doc_id")), r"\}\z", _DOCUMENT_MEMBER
    )
    with cached(
        with_column_once(documents, "usable", is_object("doc_text"))
    ) as validated:
        validated.filter("usable").select(
            F.concat(json_prefix, document, F.lit("}"))
        ).write.text(folder)
        validated.filter("NOT usable").drop("usable").write.parquet(quarantine_folder)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id`` and ``doc_text`` from a JSON Lines export, exactly as they were written."""
    start = F.instr("value", _DOCUMENT_MEMBER) + len(_DOCUMENT_MEMBER)
    return spark.read.text(folder).select(
        F.get_json_object("value", "$.doc_id").alias("doc_id"),
        F.substring("value", start, F.length("value") - start).alias("doc_text"),
    )
