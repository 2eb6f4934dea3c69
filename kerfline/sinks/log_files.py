"""Writer for log lines as text files in ``dt=YYYY-MM-DD`` partitions."""

from pyspark.sql import DataFrame


def write_log_files(lines: DataFrame, path: str, keep_file_names: bool = False) -> None:
    """Write ``line_text`` to a new directory, partitioned by ``dt``.

    With ``keep_file_names``, each source file becomes a ``file_name=<name>`` partition of part
    files, so multiple tasks can write a large file. The log readers treat it as a single file.
    """
    partition_columns = ["dt", "file_name"] if keep_file_names else ["dt"]
    (
        lines.sortWithinPartitions("dt", "file_name", "line_id")
        .select(*partition_columns, "line_text")
        .write.mode("errorifexists")
        .partitionBy(*partition_columns)
        .text(path)
    )
