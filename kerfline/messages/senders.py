"""Producer audits for each machine: clock skew and retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.values import digest, utc_date
from kerfline.messages.parsing import (
    MESSAGE_ID_COLUMNS,
    parse_status_deliveries,
    filter_timed_statuses,
)


def audit_clock_skew(messages: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Count the statuses whose clock skew exceeds the tolerance, per machine and message date.

    The skew (``offset``) is ``EventTime`` minus ``msg_time`` in seconds. A status that is ``ahead``
    proves the clock is wrong; one that is ``behind`` may just have been sent late.
    """
    clock_skew = F.col("offset")
    return (
        filter_timed_statuses(
            parse_status_deliveries(messages, "MachineID", "event_time")
        )
        .withColumn("offset", F.unix_seconds("event_time") - F.unix_seconds("msg_time"))
        .select(
            *MESSAGE_ID_COLUMNS,
            "MachineID",
            utc_date("msg_time").alias("msg_day"),
            clock_skew
        )
        .distinct()
        .groupBy("MachineID", "msg_day")
        .agg(
            F.count("*").alias("status_count"),
            F.count_if(clock_skew > tolerance_seconds).alias("ahead"),
            F.count_if(clock_skew < -tolerance_seconds).alias("behind"),
            F.min(clock_skew).alias("min_offset"),
            F.max(clock_skew).alias("max_offset"),
        )
    )


def audit_retries(messages: DataFrame) -> DataFrame:
    """Count three kinds of duplicate status per machine.

    ``redelivered`` counts broker redeliveries of the same offset. ``retries`` counts identical
    payloads resent at a new offset. ``reused_ids`` counts ``MsgID``s sent with different payloads.
    """
    per_payload = (
        parse_status_deliveries(messages, "MachineID", "MsgID")
        .groupBy("MachineID", "MsgID", digest("msg_value"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("msg_partition", "msg_offset").alias("messages"),
        )
    )
    per_id = per_payload.groupBy("MachineID", "MsgID").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("messages").alias("messages"),
        F.count("*").alias("contents"),
    )
    return per_id.groupBy("MachineID").agg(
        F.sum("messages").alias("status_count"),
        F.expr("sum(deliveries - messages) AS redelivered"),
        F.expr("sum(messages - contents) AS retries"),
        F.expr("count_if(MsgID IS NOT NULL AND contents > 1) AS reused_ids"),
    )
