"""Streaming ingestion of cut reports from a topic or files, parsed exactly as in batch jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.values import try_decode_utf8
from kerfline.logs.completion import (
    REPORT_COLUMNS,
    COMPLETION_THRESHOLD,
    completion_report,
)
from kerfline.logs.parsing import (
    flatten,
    flatten_or_reject,
    validate_lines,
    parse_lines,
    rejection_reason,
)
from kerfline.logs.schema import Field, cut_fields, disambiguate_columns
from kerfline.messages.parsing import CUT_LOG_TOPIC, dead_letters, payload_error
from kerfline.sinks.folder_table import FolderTable
from kerfline.sinks.verdicts import VERDICT, filter_accepted, with_validation_status
from kerfline.sources.broker import MessageSource
from kerfline.sources.log_files import stream_log_files
from kerfline.streaming.deliveries import run_once_per_message
from kerfline.streaming.runner import Job, run_into_table
from kerfline.streaming.storing import dead_letter_table, drop_valid_payloads
from kerfline.workspace import run_writes_concurrently


def report_completion(
    source: MessageSource, job: Job, threshold: float = COMPLETION_THRESHOLD
) -> DataFrame:
    """Append the completion report of the cut topic to a table, and return that table.

    Messages that are not valid log lines go to the job's ``dead_letter_table``.
    """
    parsed_df = parse_lines(stream_topic_lines(source), cut_fields(*REPORT_COLUMNS))
    validated_df = parsed_df.withColumn(
        "reason", F.coalesce(payload_error(), rejection_reason())
    )

    def build_report(messages_df: DataFrame) -> DataFrame:
        report_df = completion_report(flatten(messages_df), threshold)
        return report_df.select(
            "msg_partition", "msg_offset", "row_no", *REPORT_COLUMNS
        )

    spark = parsed_df.sparkSession
    report_table = FolderTable(
        spark, job.path("report"), build_report(validated_df).schema
    )
    rejected_table = dead_letter_table(spark, job)

    def process_batch(messages_df: DataFrame, label: str) -> None:
        run_writes_concurrently(
            spark,
            lambda: report_table.append(build_report(messages_df), label),
            lambda: rejected_table.append(dead_letters(messages_df), label),
        )

    run_once_per_message(
        drop_valid_payloads(validated_df).drop("line_text"), job, process_batch
    )
    return report_table.read()


def ingest_log_folder(
    spark: SparkSession,
    folder: str,
    job: Job,
    fields: Sequence[Field],
    file_pattern: str = "*",
    archive: str | None = None,
) -> DataFrame:
    """Flatten each new log file in ``folder`` into a table exactly once, and return the valid rows.

    Invalid lines are quarantined in the same table, with their text and rejection reason. For
    ``archive``, see ``stream_log_files``.
    """
    lines_df = stream_log_files(spark, folder, file_pattern, archive=archive)
    fields = disambiguate_columns(
        fields, taken=[*lines_df.columns, "row_no", "reason", VERDICT]
    )
    validated_df = with_validation_status(
        flatten_or_reject(validate_lines(lines_df, fields)), F.isnull("reason")
    )
    ingested_df = run_into_table(validated_df, job, "rows", partition_by=[VERDICT])
    return filter_accepted(ingested_df).drop("line_text", "reason")


def stream_topic_lines(source: MessageSource) -> DataFrame:
    """Stream the cut topic, decoding each message value into ``line_text``."""
    return source.stream([CUT_LOG_TOPIC]).withColumn(
        "line_text", try_decode_utf8("msg_value")
    )
