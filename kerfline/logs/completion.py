"""The completion report: readings taken after a cut was more than 20% complete."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerfline.functions.values import as_number, as_integer
from kerfline.logs.raw_text import LOG_ORDER

# The report's columns, and the completion percentage that a reading must exceed.
REPORT_COLUMNS = ("MachineID", "CutID", "Program", "ItemValue", "CompleteRate")
COMPLETION_THRESHOLD = 20


def exceeds_threshold(threshold: float = COMPLETION_THRESHOLD) -> Column:
    """Return whether ``CompleteRate`` exceeds ``threshold``, or null if it is not numeric."""
    return as_number("CompleteRate") > threshold


def completion_report(
    rows: DataFrame, threshold: float = COMPLETION_THRESHOLD
) -> DataFrame:
    """Return the flattened rows above ``threshold``, leaving their string values unchanged."""
    return rows.filter(exceeds_threshold(threshold))


def truncated_rate_report(
    rows: DataFrame, threshold: int = COMPLETION_THRESHOLD
) -> DataFrame:
    """Build the report with Spark's non-ANSI semantics for ``CompleteRate > 20`` on strings.

    The implicit cast truncates decimals, so '20.9' is excluded. ``whole_rate`` holds the truncated
    value.
    """
    return rows.withColumn("whole_rate", as_integer("CompleteRate")).filter(
        F.col("whole_rate") > threshold
    )


def first_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in log order with a ``row_index``, avoiding a full sort."""
    sort_keys = [*LOG_ORDER, "row_no"]
    row_index = F.row_number().over(Window.orderBy(*sort_keys)) - 1
    return rows.orderBy(*sort_keys).limit(limit).withColumn("row_index", row_index)


def daily_progress(rows: DataFrame) -> DataFrame:
    """Count flattened rows, rows above the threshold and cuts per arrival date and machine."""
    return rows.groupBy("dt", "MachineID").agg(
        F.count("*").alias("flat_rows"),
        F.count_if(exceeds_threshold()).alias(f"above_{COMPLETION_THRESHOLD}"),
        F.count_distinct("CutID").alias("cut_count"),
    )
