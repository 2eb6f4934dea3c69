"""Message sources backed by a live Kafka cluster or a recording of one.

Both sources return the same schema: ``msg_key``, ``msg_value``, ``topic``, ``msg_partition``,
``msg_offset``, ``msg_time`` and ``time_type``, so a job runs unchanged on either. An empty
``topics`` argument always selects all topics.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline import storage
from kerfline.sources.offset_ranges import OffsetRange, Offsets, collect_offsets
from kerfline.sources.tables import MESSAGE_SCHEMA, repartition_small_input

KAFKA_SCHEME = "kafka://"

# Maps Spark's Kafka source columns to the names used in this library.
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "timestampType": "time_type",
}

# The Kafka source's sentinel values for a partition's earliest and latest offsets.
_EARLIEST, _LATEST = -2, -1


class MessageSource(Protocol):
    """Interface for reading messages as a stream or a batch."""

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        """Stream ``topics`` from their earliest offsets."""

    def stream_new(self, topics: Sequence[str], offsets_path: str) -> DataFrame:
        """Stream ``topics`` from their latest offsets as of the job's first run.

        ``offsets_path`` is a per-job file in which the source may persist those offsets.
        """

    def read(self, topics: Sequence[str], offsets: OffsetRange) -> DataFrame:
        """Read an offset range as a batch, without fetching records outside it."""


@dataclass(frozen=True)
class KafkaSource:
    """A source backed by a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    A partition with more than ``messages_per_task`` messages to read is split over several tasks.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    messages_per_batch: int = 50_000_000
    messages_per_task: int = 500_000
    connector: str = "kafka"

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        """Stream ``topics`` from their earliest offsets."""
        return self._stream(topics, "earliest")

    def stream_new(self, topics: Sequence[str], offsets_path: str) -> DataFrame:
        """Stream ``topics`` from their latest offsets, which the connector checkpoints itself."""
        return self._stream(topics, "latest")

    def read(self, topics: Sequence[str], offsets: OffsetRange) -> DataFrame:
        """Read an offset range as a batch."""
        assignment: dict[str, list[int]] = {}
        for topic, partition_id in filter(offsets.may_hold, self.partitions(topics)):
            assignment.setdefault(topic, []).append(partition_id)
        if not assignment:
            return self.spark.read.schema(MESSAGE_SCHEMA).parquet()

        def serialize_offsets(bounds: Offsets, default: int) -> str:
            return json.dumps(
                {
                    topic: {
                        partition_id: bounds.get((topic, partition_id), default)
                        for partition_id in partition_ids
                    }
                    for topic, partition_ids in assignment.items()
                }
            )

        range_options = {
            "assign": json.dumps(assignment),
            "startingOffsets": serialize_offsets(offsets.start, _EARLIEST),
        }
        if offsets.until:
            range_options["endingTimestamp"] = str(
                round(offsets.until.timestamp() * 1000)
            )
        else:
            range_options["endingOffsets"] = serialize_offsets(offsets.end, _LATEST)
        records = (
            self.spark.read.format(self.connector)
            .options(**self._options(range_options))
            .load()
        )
        return records.withColumnsRenamed(_KAFKA_COLUMNS)

    def partitions(self, topics: Sequence[str]) -> list[tuple[str, int]]:
        """Fetch the partitions of ``topics`` from Kafka, as an offset range must list them all."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self._options({}).items():
            if key.startswith("kafka."):
                properties.put(key.removeprefix("kafka."), value)
        admin = getattr(jvm, "org.apache.kafka.clients.admin.AdminClient").create(
            properties
        )
        try:
            names = list(topics or admin.listTopics().names().get())
            descriptions = admin.describeTopics(names).allTopicNames().get()
            return [
                (name, info.partition())
                for name in names
                for info in descriptions[name].partitions()
            ]
        finally:
            admin.close()

    def _stream(self, topics: Sequence[str], starting_offsets: str) -> DataFrame:
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        offset_options = {
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }
        reader = self.spark.readStream.format(self.connector)
        records = reader.options(**self._options(subscription | offset_options)).load()
        return records.withColumnsRenamed(_KAFKA_COLUMNS)

    def _options(self, read_options: Mapping[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "maxRecordsPerPartition": str(self.messages_per_task),
            **read_options,
            **self.options,
        }


@dataclass(frozen=True)
class RecordedSource:
    """A source backed by Kafka records in a Parquet file or a directory that may receive new files.

    ``start_moment`` simulates a job that first started at that time: the latest offsets are
    resolved as of that timestamp rather than the end of the recording.
    """

    spark: SparkSession
    location: str
    files_per_batch: int = 1_000
    start_moment: datetime | None = None

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        """Stream ``topics`` from their earliest offsets."""
        return self._stream(_topic_filter(topics))

    def stream_new(self, topics: Sequence[str], offsets_path: str) -> DataFrame:
        """Stream ``topics`` from the offsets saved to ``offsets_path`` on the first run."""
        start_offsets = storage.read_json(self.spark, offsets_path)
        if start_offsets is None:
            backlog = self._recorded(topics)
            if self.start_moment:
                backlog = backlog.filter(F.col("msg_time") < self.start_moment)
            start_offsets = list(
                collect_offsets(backlog, F.max("msg_offset") + 1).items()
            )
            storage.write_json(self.spark, offsets_path, start_offsets)
        offset_range = OffsetRange(
            start={tuple(partition): offset for partition, offset in start_offsets}
        )
        return self._stream(_topic_filter(topics) & offset_range.holds())

    def read(self, topics: Sequence[str], offsets: OffsetRange) -> DataFrame:
        """Read an offset range as a batch, pushing its bounds down to the Parquet scan."""
        records = self._recorded(topics)
        if offsets.until:
            later_records = records.filter(F.col("msg_time") >= offsets.until)
            offsets = OffsetRange(
                offsets.start, collect_offsets(later_records, F.min("msg_offset"))
            )
        return records.filter(offsets.holds())

    def _recorded(self, topics: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .parquet(self.location)
            .filter(_topic_filter(topics))
        )

    def _stream(self, predicate: Column) -> DataFrame:
        records = (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d")
            .parquet(self._watched_path())
        )
        return repartition_small_input(
            records.filter(predicate), self.location, "msg_offset"
        )

    def _watched_path(self) -> str:
        """Wrap a single file's path in a glob, as Spark only streams from directories and globs."""
        if not storage.is_file(self.spark, self.location):
            return self.location
        directory, separator, name = self.location.rpartition("/")
        return f"{directory}{separator}{{{name}}}"


def open_source(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> MessageSource:
    """Open a Kafka source for ``kafka://host:port,host:port``, or else a recording at that path."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaSource(spark, address.removeprefix(KAFKA_SCHEME), options or {})
    return RecordedSource(spark, address)


def _topic_filter(topics: Sequence[str]) -> Column:
    return F.col("topic").isin(*topics) if topics else F.lit(True)
