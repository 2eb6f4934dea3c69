"""Run-length encoding (gaps and islands) for sequences too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerfline.operators.joins import join_groups
from kerfline.operators.ordering import CHUNK_ID, CHUNK_POSITION, sort_into_chunks
from kerfline.workspace import stage


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``value_col`` into one row.

    Rows are ordered by ``time_col``, then ``tiebreakers``. Returns the keys, a zero-based
    ``run_no``, the value, ``start_time``, ``end_time`` (the start of the next run, null for the
    last) and ``row_count``.
    """
    chunks = sort_into_chunks(
        rows.select(*keys, time_col, *tiebreakers, value_col),
        [*keys, time_col, *tiebreakers],
    )
    partial_runs = stage(_partial_runs(chunks, keys, time_col, value_col), "run-pieces")
    numbered = join_groups(
        partial_runs,
        _first_run_numbers(partial_runs, keys, value_col),
        [CHUNK_ID, *keys],
    )

    # Emit each partial run twice: for its own run, and to supply the previous run's end time.
    is_current_run = F.col("_back") == 0
    return (
        numbered.withColumn("_back", F.explode(F.lit([0, 1])))
        .groupBy(*keys, F.expr("_first_run + _piece - _back").alias("run_no"))
        .agg(
            F.min(F.when(is_current_run, F.col(value_col))).alias(value_col),
            F.min("_start").alias("start_time"),
            F.min(F.when(~is_current_run, F.col("_start"))).alias("end_time"),
            F.sum(F.when(is_current_run, F.col("_rows"))).alias("row_count"),
        )
        .filter(F.col("run_no") >= 0)
    )


def _partial_runs(
    chunks: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Find the runs within each chunk, numbered from 0 per chunk and key."""
    chunk_window = Window.partitionBy(CHUNK_ID, *keys).orderBy(CHUNK_POSITION)
    return (
        chunks.withColumn(
            "_changed", F.col(value_col) != F.lag(value_col).over(chunk_window)
        )
        .withColumn("_piece", F.count_if("_changed").over(chunk_window))
        .groupBy(CHUNK_ID, *keys, "_piece", value_col)
        .agg(F.min(time_col).alias("_start"), F.count("*").alias("_rows"))
    )


def _first_run_numbers(
    partial_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the run number of the first partial run for each chunk and key."""
    boundaries = partial_runs.groupBy(CHUNK_ID, *keys).agg(
        F.min_by(value_col, "_piece").alias("_opening"),
        F.max_by(value_col, "_piece").alias("_closing"),
        F.count("*").alias("_pieces"),
    )
    key_window = Window.partitionBy(*keys).orderBy(CHUNK_ID)
    cumulative_runs = F.sum("_pieces").over(key_window) - F.count_if("_continues").over(
        key_window
    )
    return boundaries.withColumn(
        "_continues", F.col("_opening") == F.lag("_closing").over(key_window)
    ).select(CHUNK_ID, *keys, (cumulative_runs - F.col("_pieces")).alias("_first_run"))
