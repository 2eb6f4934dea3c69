"""Start streaming queries and await their termination."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerfline.workspace import temporary_stages

BatchHandler = Callable[[DataFrame, str], None]

# Default Spark config for streaming queries; values set on the session take precedence.
_STREAM_DEFAULTS = {
    # Let AQE match a cached batch's partition count, and so its output file count, to its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class Job:
    """A streaming job's trigger settings and the location of its checkpoint and tables.

    Restarting a job with the same ``folder`` resumes it. A ``bounded`` job ends once it has
    processed the input available at startup. Otherwise it runs until stopped, triggering a batch
    every ``interval`` (such as ``"20 seconds"``), or back to back if no interval is set.
    """

    folder: str
    bounded: bool = False
    interval: str | None = None
    report_seconds: float = 60

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the job's directory."""
        return f"{self.folder}/{name}"


def run_batches(
    stream_df: DataFrame,
    job: Job,
    handler: BatchHandler,
    report_progress: Callable[[], None] | None = None,
) -> None:
    """Pass each micro-batch to ``handler`` until the stream ends, reporting progress periodically.

    After a restart, Spark may replay the last batch. The replay has the same label, which is
    unique to this query and batch, so sinks can distinguish it from new rows.
    """
    query_id_future: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch_df.sparkSession):
            handler(batch_df, f"{query_id_future.result()}.{batch_id}")

    query = _start_query(
        stream_df.sparkSession, stream_df.writeStream.foreachBatch(process_batch), job
    )
    query_id_future.set_result(query.id)
    _await_termination(query, job, report_progress or (lambda: None))


def run_into_table(
    stream_df: DataFrame, job: Job, table_name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to a job's table with Spark's exactly-once file sink, and return the table."""
    spark = stream_df.sparkSession
    output_path = job.path(table_name)
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", output_path)
        .partitionBy(*partition_by)
    )
    _await_termination(_start_query(spark, writer, job), job, lambda: None)
    return spark.read.schema(stream_df.schema).parquet(output_path)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, job: Job
) -> StreamingQuery:
    """Start the query with the job's trigger and checkpoint location.

    A query copies the session config at startup, so the defaults can be unset right afterwards.
    """
    if job.bounded:
        writer = writer.trigger(availableNow=True)
    elif job.interval:
        writer = writer.trigger(processingTime=job.interval)
    unset_keys = [key for key in _STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STREAM_DEFAULTS[key])
        return writer.start(checkpointLocation=job.path("checkpoint"))
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _await_termination(
    query: StreamingQuery, job: Job, report_progress: Callable[[], None]
) -> None:
    try:
        while not query.awaitTermination(job.report_seconds):
            report_progress()
    finally:
        query.stop()
        report_progress()
