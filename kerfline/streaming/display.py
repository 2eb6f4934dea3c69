"""Print a topic's messages to the console and track record counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.messages.parsing import decode_messages
from kerfline.sinks.console import PREVIEW_ROWS, preview, report_count
from kerfline.sinks.folder_table import FolderTable, MergeTable
from kerfline.sources.broker import MessageSource
from kerfline.streaming.runner import Job, run_batches

_TOTALS_SCHEMA = (
    "topic string, record_count bigint, null_values bigint, value_bytes bigint, "
    "last_msg_time timestamp"
)


@dataclass(frozen=True)
class Console:
    """Prints up to ``rows`` rows per batch (all if None); a ``transcript`` table gets every row.

    Spark's console sink would collect the whole batch just to show its first rows.
    """

    rows: int | None = PREVIEW_ROWS
    transcript: FolderTable | None = None

    def show(self, batch_df: DataFrame, label: str) -> None:
        """Print a batch and append it to the transcript, if one is configured."""
        preview(
            batch_df,
            f"Batch {label}",
            batch_df.count() if self.rows is None else self.rows,
        )
        if self.transcript:
            self.transcript.append(batch_df, label)


def show_values(source: MessageSource, topic: str, job: Job, console: Console) -> None:
    """Show a topic's message values as text, starting from the earliest offset."""
    run_batches(
        decode_messages(source.stream([topic])).select("value"), job, console.show
    )


def show_new_messages(
    source: MessageSource, topic: str, job: Job, console: Console
) -> None:
    """Print the broker's record schema, then show the key and value of each new message.

    A resumed job also shows messages that arrived while it was stopped.
    """
    records_df = source.stream_new([topic], job.path("start_offsets.json"))
    records_df.printSchema()
    run_batches(decode_messages(records_df).select("key", "value"), job, console.show)


def count_records(source: MessageSource, job: Job) -> DataFrame:
    """Count deliveries per topic, reporting the running count, and return the final totals.

    Totals are persisted after each batch, so they survive restarts and replays are idempotent.
    """
    records_df = source.stream().selectExpr(
        "topic",
        "1L AS record_count",
        "bigint(msg_value IS NULL) AS null_values",
        "bigint(coalesce(length(msg_value), 0)) AS value_bytes",
        "msg_time AS last_msg_time",
    )
    totals_table = MergeTable(
        FolderTable(records_df.sparkSession, job.path("totals"), _TOTALS_SCHEMA),
        _combine_totals,
    )

    def report_progress() -> None:
        report_count(
            "records", totals_table.read().agg(F.sum("record_count")).first()[0] or 0
        )

    run_batches(records_df, job, totals_table.merge, report_progress)
    return totals_table.read()


def _combine_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("record_count", "null_values", "value_bytes")
    ]
    return totals.groupBy("topic").agg(
        *sum_exprs, F.max("last_msg_time").alias("last_msg_time")
    )
