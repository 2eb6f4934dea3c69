"""Compaction of a table's small batch directories into one. Requires no concurrent writers."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerfline.functions.columns import named
from kerfline.sinks.folder_table import COMPACTED, Commit, FolderTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


class TableSize(NamedTuple):
    """A table's directory count, non-empty file count, row count and size in bytes."""

    folders: int
    files: int
    rows: int
    file_bytes: int


def compact(
    table: FolderTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> tuple[TableSize, TableSize]:
    """Compact the commits since the last compaction and return the table size before and after.

    The new files are committed only after a checksum over all columns matches the old ones, so an
    interruption never loses or duplicates rows. Committed streaming batch ids are preserved.
    """
    commits = table.commits()
    first_pending = max(
        (i + 1 for i, commit in enumerate(commits) if commit.label == COMPACTED),
        default=0,
    )
    size_before = _measure_table_size(table, commits)
    pending_commits = commits[first_pending:]
    if not pending_commits:
        return size_before, size_before
    source_df = table.read(pending_commits)

    def verify_checksum(compacted_df: DataFrame) -> None:
        if _checksum(compacted_df.select(*map(named, source_df.columns))) != _checksum(
            source_df
        ):
            raise RuntimeError(
                f"the compacted rows of {table.path} differ from the stored ones"
            )

    pending_size = (
        _measure_table_size(table, pending_commits) if first_pending else size_before
    )
    num_files = max(math.ceil(pending_size.file_bytes / target_file_bytes), 1)
    repartitioned_df = source_df.repartitionByRange(
        num_files, *map(named, table.partitioning()), _row_hash(source_df)
    )
    table.write(
        repartitioned_df, COMPACTED, replacing=pending_commits, check=verify_checksum
    )
    return size_before, _measure_table_size(table, table.commits())


def _measure_table_size(table: FolderTable, commits: Sequence[Commit]) -> TableSize:
    if not commits:
        return TableSize(0, 0, 0, 0)
    file_stats = (
        table.read(commits)
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .count()
    )
    totals = file_stats.agg(F.count("*"), F.sum("count"), F.sum("file_size")).first()
    return TableSize(len(commits), *(total or 0 for total in totals))


def _checksum(df: DataFrame) -> Row:
    return df.agg(F.count("*"), F.sum(_row_hash(df).cast("decimal(38)"))).first()


def _row_hash(df: DataFrame) -> Column:
    columns = [named(name) for name in df.columns]
    return F.xxhash64(*columns, *map(F.isnull, columns))
