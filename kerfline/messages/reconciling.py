"""Reconcile a topic against the log files and the document store.

Both sides are unioned and aggregated rather than joined, so partial aggregation collapses
duplicates before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.documents.reading import with_fields
from kerfline.functions.values import digest, try_decode_utf8
from kerfline.logs.parsing import parse_valid_lines
from kerfline.logs.schema import cut_fields
from kerfline.messages.offsets import get_group_offsets, get_committed_offsets
from kerfline.messages.parsing import CUT_LOG_TOPIC, get_unique_statuses
from kerfline.operators.joins import lookup
from kerfline.sources.offset_ranges import PARTITION, OffsetRange


def reconcile_with_log(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each machine's distinct cut reports found only in files, only on the topic, or both."""
    file_lines = lines.select("line_text", F.lit(True).alias("from_file"))
    topic_lines = messages.filter(F.col("topic") == CUT_LOG_TOPIC).select(
        try_decode_utf8("msg_value").alias("line_text"), F.lit(False).alias("from_file")
    )
    in_file = F.col("in_file")
    in_topic = F.col("in_topic")
    return (
        parse_valid_lines(file_lines.unionByName(topic_lines), cut_fields("MachineID"))
        .groupBy("MachineID", digest(F.trim("line_text")))
        .agg(
            F.bool_or("from_file").alias("in_file"),
            F.expr("bool_or(NOT from_file) AS in_topic"),
        )
        .groupBy("MachineID")
        .agg(
            F.count_if(in_file & in_topic).alias("in_both"),
            F.count_if(~in_topic).alias("file_only"),
            F.count_if(~in_file).alias("topic_only"),
        )
    )


def reconcile_with_store(
    messages: DataFrame, commits: DataFrame, documents: DataFrame, group: str
) -> DataFrame:
    """Return the ``MsgID``s whose consumed count for ``group`` differs from their stored count."""
    committed = get_committed_offsets(commits.filter(F.col("consumer_group") == group))
    in_range = messages.filter(
        OffsetRange(end=get_group_offsets(commits, group)).holds()
    )
    consumed = lookup(in_range, committed, PARTITION, "left_semi")
    consumed_ids = get_unique_statuses(consumed, "MsgID").select(
        "MsgID", F.lit(False).alias("stored")
    )
    stored_ids = with_fields(documents, ["MsgID"]).select(
        "MsgID", F.lit(True).alias("stored")
    )
    mismatch_type_sql = """CASE WHEN stored_count = 0 THEN 'lost'
                      WHEN consumed_count = 0 THEN 'unexpected'
                      WHEN stored_count > consumed_count THEN 'surplus'
                      ELSE 'short' END"""
    return (
        consumed_ids.unionByName(stored_ids)
        .filter(F.isnotnull("MsgID"))
        .groupBy("MsgID")
        .agg(
            F.count_if(~F.col("stored")).alias("consumed_count"),
            F.count_if("stored").alias("stored_count"),
        )
        .filter("consumed_count != stored_count")
        .withColumn("verdict", F.expr(mismatch_type_sql))
    )
