"""Tests for log directory and Parquet table sources."""

import gzip
from datetime import date

import pytest

from kerfline.sinks.log_files import write_log_files
from kerfline.sources.log_files import read_log_days, read_log_files
from kerfline.sources.tables import LOG_LINE_SCHEMA
from tests.builders import DAY, make_df, write_log_file
from tests.comparison import assert_rows_equal, column

NEXT_DAY = date(2025, 3, 5)


@pytest.fixture
def folder(tmp_path) -> str:
    write_log_file(tmp_path, "2025-03-04", "cut 1+é.log", "first", "", " last ")
    write_log_file(tmp_path, "2025-03-05", "cut-2.log", "next day")
    write_log_file(tmp_path, "2025-03-05", "other.log", "other log")
    return str(tmp_path)


def test_date_and_file_name_are_parsed_from_path(spark, folder):
    lines_df = read_log_files(spark, folder, "cut*")
    first_day_rows = [(DAY, "cut 1+é.log", text) for text in ("first", "", " last ")]
    assert_rows_equal(
        lines_df.drop("line_id"), [*first_day_rows, (NEXT_DAY, "cut-2.log", "next day")]
    )


@pytest.mark.parametrize("part", ["dt=2025-03-05/other.log", "dt=*/oth*"])
def test_single_file_or_glob_preserves_partition_date(spark, folder, part):
    lines_df = read_log_files(spark, f"{folder}/{part}")
    assert_rows_equal(lines_df.drop("line_id"), [(NEXT_DAY, "other.log", "other log")])


def test_unpartitioned_file_has_null_date(spark, tmp_path):
    (tmp_path / "loose.log.gz").write_bytes(gzip.compress(b"one\r\n"))
    lines_df = read_log_files(spark, str(tmp_path))
    assert_rows_equal(lines_df.drop("line_id"), [(None, "loose.log.gz", "one")])


def test_line_ids_increase_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "500")
    lines = [str(number) for number in range(1_000)]
    write_log_file(tmp_path, "2025-03-04", "a.log", *lines)
    assert (
        column(read_log_files(spark, str(tmp_path)).orderBy("line_id"), "line_text")
        == lines
    )


def test_partitions_outside_date_range_are_pruned(spark, folder, tmp_path):
    # Deliberately invalid gzip, so the read fails if this partition is scanned.
    write_log_file(tmp_path, "2025-03-06", "unreadable.log.gz", "plain")
    assert read_log_days(spark, folder, date(2025, 3, 1), NEXT_DAY).count() == 5
    assert read_log_days(spark, folder, date(2025, 1, 1), date(2025, 1, 2)).count() == 0


def test_write_log_files_preserves_file_names(spark, tmp_path):
    rows = [(1, DAY, "007", "a"), (2, DAY, "007", ""), (3, NEXT_DAY, "08", "b")]
    output_dir = str(tmp_path / "log")
    write_log_files(
        make_df(spark, LOG_LINE_SCHEMA, rows), output_dir, keep_file_names=True
    )
    assert_rows_equal(
        read_log_files(spark, output_dir).drop("line_id"), [row[1:] for row in rows]
    )
