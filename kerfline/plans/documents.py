"""Plans that load, repair, export and profile document collections."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.documents import building, cuts, maintenance, paths, retention
from kerfline.documents.reading import field_count, with_fields
from kerfline.documents.search import Condition, search
from kerfline.functions.json_editing import without_members
from kerfline.functions.json_text import is_object, object_keys
from kerfline.functions.values import as_number, try_decode_utf8
from kerfline.messages.parsing import (
    MESSAGE_ID_COLUMNS,
    STATUS_TOPIC,
    parse_status_deliveries,
)
from kerfline.operators.evaluation import with_column_once
from kerfline.sinks.collections import FolderCollection
from kerfline.sources.tables import read_table, read_table_for_parsing
from kerfline.workspace import new_folder

# Cutoffs for three archival runs; the third is a rerun of the second.
RETENTION_CUTOFFS = [
    datetime(2025, 3, day, 12, tzinfo=timezone.utc) for day in (3, 4, 4)
]

# The control room's saved searches.
SEARCHES = {
    "machine": [Condition.of("MachineID=M0007")],
    "alarm": [Condition.of("Alarm.Code=E101")],
    "hot": [Condition.of("State=RUN"), Condition.of("Temp>60")],
}

# Metadata fields added by the document store.
_STORE_METADATA_FIELDS = ("_id", building.LOG_TIME_FIELD)

# Distinguishes the opaque ids of imported documents from ids generated for messages.
_IMPORTED_PREFIX = "imported/"


def cut_documents_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk upsert one nested document per cut and read the collection back."""
    collection = FolderCollection(spark, new_folder(spark, "cut-documents"))
    collection.upsert(
        cuts.build_cut_documents(
            read_table_for_parsing(spark, data_dir, "cutparam_lines")
        )
    )
    return cuts.read_cuts(collection.read())


def documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert machine statuses into the stored documents and report the outcome per message id."""
    output_dir = new_folder(spark, "merged-documents")
    results = maintenance.upsert_statuses(
        read_table_for_parsing(spark, data_dir, "stored_documents"),
        read_table_for_parsing(spark, data_dir, "machine_messages"),
        FolderCollection(spark, f"{output_dir}/collection"),
        f"{output_dir}/quarantine",
    )
    return with_fields(results.filter(F.isnotnull("MsgID")), ["State", "Temp"]).select(
        "MsgID", "outcome", "stored_doc_id", "State", as_number("Temp").alias("temp_c")
    )


def stored_documents_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates inserted by restarts and return the remaining documents."""
    output_dir = new_folder(spark, "cleaned-documents")
    return maintenance.deduplicate_documents(
        read_table(spark, data_dir, "stored_documents"),
        FolderCollection(spark, f"{output_dir}/collection"),
        f"{output_dir}/removed",
    )


def documents_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection as JSON Lines with ``log_time`` embedded, then read it back."""
    output_dir = new_folder(spark, "json-export")
    documents = read_table_for_parsing(spark, data_dir, "stored_documents")
    maintenance.export_json_lines(
        documents, f"{output_dir}/lines", f"{output_dir}/quarantine"
    )
    exported = maintenance.read_json_lines(spark, f"{output_dir}/lines")
    return with_fields(exported, ["MsgID", building.LOG_TIME_FIELD]).select(
        "doc_id",
        "MsgID",
        F.col(building.LOG_TIME_FIELD).alias("stamp_text"),
        field_count().alias("field_count"),
        F.col("doc_text").alias("document"),
    )


def documents_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old documents and report whether each document is in the collection or archive."""
    output_dir = new_folder(spark, "retention")
    collection = FolderCollection(spark, f"{output_dir}/collection")
    collection.replace(_read_valid_documents(spark, data_dir))
    archive = retention.document_archive(spark, f"{output_dir}/archive")
    for cutoff in RETENTION_CUTOFFS:
        retention.archive_old_documents(collection, archive, cutoff)

    retained = collection.read().withColumn("place", F.lit("collection"))
    archived = archive.read().withColumn("place", F.lit("archive"))
    document = without_members("doc_text", *_STORE_METADATA_FIELDS).alias("document")
    combined = with_fields(
        retained.unionByName(archived, allowMissingColumns=True), ["MsgID"]
    )
    return combined.select(
        "doc_id", "place", "dt", building.LOG_TIME_FIELD, "MsgID", document
    )


def documents_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``SEARCHES`` against a collection of the stored documents and all statuses."""
    collection = FolderCollection(spark, new_folder(spark, "searched-documents"))
    imported_id = F.concat(F.lit(_IMPORTED_PREFIX), "doc_id")
    collection.insert(
        _read_valid_documents(spark, data_dir).withColumn("doc_id", imported_id),
        "import",
    )
    statuses = parse_status_deliveries(
        read_table_for_parsing(spark, data_dir, "machine_messages")
    )
    statuses = statuses.select(*MESSAGE_ID_COLUMNS, "doc_text", "reason").distinct()
    collection.insert(building.build_message_documents(statuses), "statuses")

    matches = with_fields(search(collection, SEARCHES), ["MsgID", "MachineID"])
    is_imported = F.col("doc_id").startswith(_IMPORTED_PREFIX)
    field_names = F.array_except(
        object_keys("doc_text"), F.lit(list(_STORE_METADATA_FIELDS))
    )
    return building.with_message_origin(matches).select(
        "search_name",
        F.when(is_imported, F.substr("doc_id", F.lit(len(_IMPORTED_PREFIX) + 1))).alias(
            "stored_doc_id"
        ),
        F.when(~is_imported, F.col("msg_partition")).alias("msg_partition"),
        F.when(~is_imported, F.col("msg_offset")).alias("msg_offset"),
        "MsgID",
        "MachineID",
        F.sort_array(field_names).alias("member_names"),
    )


def document_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and frequency of every JSON path in the machine statuses."""
    status_messages = read_table_for_parsing(
        spark, data_dir, "machine_messages"
    ).filter(F.col("topic") == STATUS_TOPIC)
    doc_text = try_decode_utf8("msg_value").alias("doc_text")
    return paths.profile_json_paths(
        status_messages.select("msg_partition", "msg_offset", doc_text)
    )


def _read_valid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table_for_parsing(spark, data_dir, "stored_documents")
    return (
        with_column_once(documents, "usable", is_object("doc_text"))
        .filter("usable")
        .drop("usable")
    )
