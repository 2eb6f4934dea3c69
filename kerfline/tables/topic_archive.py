"""A durable archive of broker topics, loaded incrementally by scheduled batch runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline import storage
from kerfline.functions.values import utc_date
from kerfline.sinks.folder_table import Commit, FolderTable
from kerfline.sources.broker import MessageSource
from kerfline.sources.offset_ranges import OffsetRange, Offsets, collect_offsets
from kerfline.sources.tables import MESSAGE_SCHEMA


class TopicArchive:
    """Stores each raw message exactly once, partitioned by ``topic`` and UTC send date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._progress = f"{folder}/_progress.json"
        schema = f"{MESSAGE_SCHEMA}, run_no int, dt date"
        self._files = FolderTable(spark, folder, schema, partition_by=["topic", "dt"])

    def load(
        self,
        source: MessageSource,
        topics: Sequence[str] = (),
        end_offsets: Offsets | None = None,
        until: datetime | None = None,
    ) -> None:
        """Archive each partition from its checkpoint to ``end_offsets``, ``until`` or its latest offset.

        The new checkpoint is derived from the written data. If the previous run failed before
        checkpointing, its offsets are recovered first, so no messages are lost or duplicated.
        """
        run_count, start_offsets = self._record_ends()
        messages = source.read(
            topics, OffsetRange(start_offsets, end_offsets or {}, until)
        ).distinct()
        output_df = messages.withColumns(
            {"run_no": F.lit(run_count + 1), "dt": utc_date("msg_time")}
        )
        self._files.write(
            output_df.hint("rebalance", "topic", "dt"), _run_label(run_count + 1)
        )
        self._record_ends()

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Return the messages with their ``dt`` and the ``run_no`` that archived them."""
        # Partition paths don't distinguish empty strings from nulls, and topics are never null.
        return self._files.read(commits).fillna({"topic": ""})

    def _record_ends(self) -> tuple[int, Offsets]:
        """Update the checkpoint and return the run count and end offsets."""
        progress = storage.read_json(self._spark, self._progress) or {
            "runs": 0,
            "ends": [],
        }
        run_count = progress["runs"]
        offsets = {tuple(partition): offset for partition, offset in progress["ends"]}
        if self._files.has(_run_label(run_count + 1)):
            latest_run_df = self.read(self._files.commits()[-1:])
            run_count = run_count + 1
            offsets = offsets | collect_offsets(latest_run_df, F.max("msg_offset") + 1)
            storage.write_json(
                self._spark,
                self._progress,
                {"runs": run_count, "ends": [*offsets.items()]},
            )
        return run_count, offsets


def _run_label(run_no: int) -> str:
    return f"run.{run_no}"
