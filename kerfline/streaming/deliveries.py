"""Deduplicate messages, however late or out of order the broker redelivers them.

``dropDuplicates`` would keep one state row per message indefinitely, and a watermark would drop
late messages. Offsets are nearly consecutive, so a persisted bitmap needs just one bit for each.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.operators.joins import lookup
from kerfline.sources.offset_ranges import PARTITION
from kerfline.streaming.memory import StateStore
from kerfline.streaming.runner import BatchHandler, Job, run_batches
from kerfline.workspace import cached, stage

_WORD_KEY = [*PARTITION, "word"]
_WORD_INDEX_SQL = "shiftright(msg_offset, 6)"
_BIT_MASK_SQL = "shiftleft(1L, int(msg_offset & 63))"

# A bucket (``stretch``) covers 2 ** 18 offsets of one partition. Bucket IDs increase with the
# offset, so old files can be skipped using their min/max statistics.
_BUCKET_SQL = "shiftleft(shiftright(msg_offset, 18), 16) + pmod(hash(topic, msg_partition), 65536)"


class ProcessedOffsets:
    """Tracks a job's processed messages as bitmaps of 64 offsets per row."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "stretch bigint, topic string, msg_partition int, word bigint, bits bigint"
        )
        self._words = StateStore(spark, folder, schema, _merge_bitmaps)

    def has(self, label: str) -> bool:
        """Return whether the batch with this ``label`` has been recorded."""
        return self._words.has(label)

    def record(self, messages_df: DataFrame, label: str) -> None:
        """Mark the messages as processed."""
        self._words.add(_to_offset_bitmaps(messages_df), label)

    def unseen(self, messages_df: DataFrame) -> DataFrame:
        """Return the messages that have not been processed yet.

        Only their offsets are compared with the stored bitmaps. The few bitmap words that contain
        a redelivery are then joined back to the messages.
        """
        if self._words.is_blank():
            return messages_df
        bitmaps_df = _to_offset_bitmaps(messages_df)
        incoming_df = _merge_bitmaps(bitmaps_df).withColumnRenamed("bits", "arriving")
        redelivered_df = (
            self._words.recall(bitmaps_df)
            .join(incoming_df, _WORD_KEY)
            .filter("bits & arriving != 0")
        )
        redelivered_df = stage(
            redelivered_df.select(*_WORD_KEY, "bits"), "redeliveries"
        )
        return (
            lookup(
                messages_df.withColumn("word", F.expr(_WORD_INDEX_SQL)),
                redelivered_df,
                _WORD_KEY,
                "left",
            )
            .filter(f"bits IS NULL OR (bits & {_BIT_MASK_SQL}) = 0")
            .select(*messages_df.columns)
        )


def run_once_per_message(
    stream_df: DataFrame,
    job: Job,
    handler: BatchHandler,
    report_progress: Callable[[], None] | None = None,
) -> None:
    """Run ``run_batches`` on deduplicated messages; all rows for one message must be identical.

    A batch is marked as processed only after ``handler`` finishes, so a replay gets the same rows.
    """
    processed_offsets = ProcessedOffsets(
        stream_df.sparkSession, job.path("seen_offsets")
    )

    def process_new_messages(batch_df: DataFrame, label: str) -> None:
        if processed_offsets.has(label):
            return
        with cached(batch_df.distinct()) as deduped_df:
            new_df = processed_offsets.unseen(deduped_df)
            handler(new_df, label)
            processed_offsets.record(new_df, label)

    run_batches(stream_df, job, process_new_messages, report_progress)


def _to_offset_bitmaps(messages_df: DataFrame) -> DataFrame:
    return messages_df.selectExpr(
        f"{_BUCKET_SQL} AS stretch",
        *PARTITION,
        f"{_WORD_INDEX_SQL} AS word",
        f"{_BIT_MASK_SQL} AS bits",
    )


def _merge_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    return bitmaps_df.groupBy("stretch", *_WORD_KEY).agg(F.bit_or("bits").alias("bits"))
