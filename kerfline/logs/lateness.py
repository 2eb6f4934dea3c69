"""Measure late-arriving lines to determine the lookback window for reloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.values import as_time, utc_date
from kerfline.logs.parsing import parse_valid_lines
from kerfline.logs.schema import cut_fields


def arrival_delays(lines: DataFrame) -> DataFrame:
    """Summarize the delay of valid lines, in calendar days, per arrival date and machine."""
    delay = F.col("delay")
    return (
        parse_valid_lines(lines, cut_fields("MachineID", "EventTime"))
        .withColumn("delay", F.datediff("dt", utc_date(as_time("EventTime"))))
        .groupBy("dt", "MachineID")
        .agg(
            F.count_if(delay == 0).alias("on_time"),
            F.count_if(delay > 0).alias("late"),
            F.count_if(delay < 0).alias("early"),
            F.count_if(F.isnull(delay)).alias("untimed"),
            F.max(delay).alias("max_delay"),
        )
    )
