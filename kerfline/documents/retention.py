"""Move expired documents from a collection to a date-partitioned archive."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kerfline.documents.building import LOG_TIME_FIELD
from kerfline.functions.values import utc_date
from kerfline.sinks.collections import Collection
from kerfline.sinks.folder_table import FolderTable
from kerfline.sources.tables import DOCUMENT_SCHEMA
from kerfline.workspace import stage, temporary_stages


def document_archive(spark: SparkSession, folder: str) -> FolderTable:
    """Return the document archive table, partitioned by ``dt``, the UTC date of ``log_time``."""
    return FolderTable(
        spark, folder, f"{DOCUMENT_SCHEMA}, dt date", partition_by=["dt"]
    )


def archive_old_documents(
    collection: Collection, archive: FolderTable, cutoff: datetime
) -> None:
    """Archive documents whose ``log_time`` is before ``cutoff``, skipping those where it is null.

    Documents are deleted from the collection only after the archive write succeeds. If a run is
    interrupted between the two steps, the next run completes it without archiving duplicates.
    """
    with temporary_stages(archive.spark):
        expired = (
            collection.read()
            .filter(F.col(LOG_TIME_FIELD) < cutoff)
            .withColumn("dt", utc_date(LOG_TIME_FIELD))
        )
        expired = stage(expired, "due-documents")
        min_date, max_date = expired.agg(F.min("dt"), F.max("dt")).first()
        if min_date is None:
            return
        archived = archive.read().filter(F.col("dt").between(min_date, max_date))
        archive.write(
            expired.join(archived, ["doc_id", LOG_TIME_FIELD], "left_anti").hint(
                "rebalance", "dt"
            )
        )
        collection.remove(expired.select("doc_id"))
