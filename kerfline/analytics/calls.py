"""Load and analyze call detail records, which arrive as arrays of positional fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.values import as_time, period_start
from kerfline.operators.cells import bind_cells
from kerfline.operators.chains import find_roots
from kerfline.sinks.console import preview

# The fields of a call record in order, and the sentinel oCallId of a call that was not forwarded.
CALL_COLUMNS = ("callId", "oCallId", "callTime", "duration", "calltype", "swId")
NO_ORIGIN = "0"


def load_calls(
    records: DataFrame, quarantine_dir: str, columns: Sequence[str] = CALL_COLUMNS
) -> DataFrame:
    """Map cells to columns, quarantine wrong-length records in a new directory, show a preview."""
    calls, malformed = bind_cells(records, columns)
    malformed.write.parquet(quarantine_dir)
    preview(calls, "Call records")
    return calls


def aggregate_switch_traffic(records: DataFrame, quarantine_dir: str) -> DataFrame:
    """Aggregate hourly calls and talk time per switch and call type, dropping exact duplicates.

    Records with the wrong cell count, a missing ID, an unparseable time or an invalid duration
    are written to ``quarantine_dir``, which must not already exist.
    """
    fields = {name: F.get("cells", index) for index, name in enumerate(CALL_COLUMNS)}
    reject_reason = (
        F.when(~F.array_size("cells").eqNullSafe(len(CALL_COLUMNS)), "cell_count")
        .when(F.isnull(fields["callId"]), "no_call_id")
        .when(F.isnull(as_time(fields["callTime"])), "bad_time")
        .when(fields["duration"].rlike(r"\A[0-9]{1,9}\z"), None)
        .otherwise("bad_duration")
    )
    validated = records.withColumn("reason", reject_reason)
    validated.filter(F.isnotnull("reason")).write.parquet(quarantine_dir)
    calls, _ = bind_cells(
        validated.filter(F.isnull("reason")).select("cells"), CALL_COLUMNS
    )
    seconds = F.col("duration").cast("bigint")
    return (
        calls.distinct()
        .groupBy(
            "swId",
            "calltype",
            period_start(as_time("callTime"), 3600).alias("call_hour"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("callId").alias("call_count"),
            F.count_if(seconds == 0).alias("zero_calls"),
            F.sum(seconds).alias("total_seconds"),
            F.max(seconds).alias("longest_seconds"),
        )
    )


def find_chain_roots(records: DataFrame) -> DataFrame:
    """Find the root of each call's chain, taking a call's parent from its first record."""
    calls, _ = bind_cells(records, CALL_COLUMNS)
    parent_id = F.nullif(F.min_by("oCallId", "record_id"), F.lit(NO_ORIGIN))
    by_call = calls.dropna(subset=["callId"]).groupBy(F.col("callId").alias("node"))
    return find_roots(by_call.agg(parent_id.alias("parent"))).selectExpr(
        "node AS callId",
        "if(broken IS NULL, 'cycle', if(broken, 'broken', 'complete')) AS outcome",
        "root AS root_call",
        "int(depth) AS depth",
    )
