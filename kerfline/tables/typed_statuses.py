"""Convert the machine status topic to a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.values import utc_date
from kerfline.messages.parsing import (
    DEAD_LETTER_COLUMNS,
    FIELDS,
    STATUS_TOPIC,
    TYPED_COLUMNS,
    parse_statuses,
)
from kerfline.sinks.verdicts import VERDICT, filter_accepted, with_validation_status

_COLUMNS = ("MsgID", "MachineID", "State", "CutID", *TYPED_COLUMNS)
_CONVERTED_COLUMNS = ("event_time", "load_pct", "temp_c")


def write_typed_statuses(messages: DataFrame, path: str) -> DataFrame:
    """Write typed statuses to a new table at ``path``, partitioned by ``msg_day``, and return it.

    ``unreadable`` lists the fields that were present but failed to cast. Status messages that are
    not valid documents are quarantined under the same path, in the ``dead_letter`` column.
    """
    cast_failures = []
    for column in _CONVERTED_COLUMNS:
        key, _ = TYPED_COLUMNS[column]
        cast_failures.append(
            F.when(F.isnotnull(f"{FIELDS}.{key}") & F.isnull(column), key)
        )
    deliveries = parse_statuses(
        messages.filter(F.col("topic") == STATUS_TOPIC), _COLUMNS
    ).select(
        "msg_partition",
        "msg_offset",
        *_COLUMNS,
        F.array_compact(F.array(*cast_failures)).alias("unreadable"),
        utc_date("msg_time").alias("msg_day"),
        F.when(F.isnull(FIELDS), F.struct(*DEAD_LETTER_COLUMNS)).alias("dead_letter"),
    )
    output_df = with_validation_status(deliveries.distinct(), F.isnull("dead_letter"))
    output_df.hint("rebalance", "msg_day").write.partitionBy(
        VERDICT, "msg_day"
    ).parquet(path)
    written_df = messages.sparkSession.read.schema(output_df.schema).parquet(path)
    return filter_accepted(written_df).drop("dead_letter")
