"""Detect missing and corrected items using each cut's ``ItemNo`` sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.logs.parsing import flatten_lines
from kerfline.logs.raw_text import LOG_ORDER
from kerfline.logs.schema import cut_fields


def find_missing_items(lines: DataFrame) -> DataFrame:
    """Return cuts with gaps in their item numbers between 1 and the highest one received.

    Items missing from the end of a cut leave no gap and cannot be detected.
    """
    item_no = F.regexp_extract("ItemNo", r"\A[0-9]{1,9}\z", 0).try_cast("int")
    return (
        flatten_lines(lines, cut_fields("CutID", "ItemNo"))
        .select("CutID", item_no.alias("number"))
        .filter("CutID IS NOT NULL AND number > 0")
        .groupBy("CutID")
        .agg(
            F.max("number").alias("last_item"),
            F.count_distinct("number").alias("received"),
        )
        .withColumn("missing", F.col("last_item") - F.col("received"))
        .filter("missing > 0")
    )


def find_corrected_items(lines: DataFrame) -> DataFrame:
    """Return items sent with more than one distinct value, counting null as a value.

    Values are ordered by first occurrence in the log, so a resent line does not revert a
    correction. ``old_value`` is the first value, ``new_value`` is the last, and ``line_id``
    identifies the line that introduced ``new_value``.
    """
    first_occurrence = F.min(F.struct(*LOG_ORDER, "row_no", "ItemValue"))
    return (
        flatten_lines(lines, cut_fields("CutID", "ItemNo", "ItemValue"))
        .dropna(subset=["CutID", "ItemNo"])
        .groupBy("CutID", "ItemNo", "ItemValue")
        .agg(F.count("*").alias("sent"), first_occurrence.alias("first"))
        .groupBy("CutID", "ItemNo")
        .agg(
            F.sum("sent").alias("sent"),
            F.min("first").alias("old"),
            F.max("first").alias("new"),
        )
        .filter("old.ItemValue IS DISTINCT FROM new.ItemValue")
        .selectExpr(
            "CutID",
            "ItemNo",
            "sent AS times_sent",
            "old.ItemValue AS old_value",
            "new.ItemValue AS new_value",
            "new.line_id",
        )
    )
