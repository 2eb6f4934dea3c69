"""Tests for file, table and collection sinks. Edge-case values are synthetic."""

import itertools
import json
import shutil
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kerfline import storage
from kerfline.sinks.catalog import new_database, publish_table
from kerfline.sinks.collections import FolderCollection
from kerfline.sinks.compaction import compact
from kerfline.sinks.csv_files import read_csv, write_csv
from kerfline.sinks.folder_table import FolderTable, MergeTable
from kerfline.sinks.sorted_files import read_sorted, sort_across_files, write_sorted
from kerfline.sources.tables import DOCUMENT_SCHEMA
from tests.builders import make_df
from tests.comparison import assert_rows_equal, records


def test_csv_round_trip_preserves_values(spark, tmp_path):
    tokens = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "é\U0001f600",
    ]
    texts = ["".join(parts) for parts in itertools.product(tokens, repeat=3)]
    texts += [None, "NULL", "null", "\\N", "x" * 2_000_000]
    rows = [(number, text, text) for number, text in enumerate(texts)]
    schema = "number int, middle string, last string"
    output_dir = str(tmp_path / "csv")
    write_csv(make_df(spark, schema, rows), output_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), output_dir)
    assert_rows_equal(read_csv(spark, output_dir, schema), rows)


def test_publish_table_does_not_overwrite_existing_table(spark, tmp_path):
    table = f"{new_database(spark, str(tmp_path))}.numbers"
    publish_table(spark.range(2), table, "numbers_view")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        publish_table(spark.range(5), table, "numbers_view")
    assert spark.catalog.getTable(table).tableType == "MANAGED"
    assert_rows_equal(spark.sql("SELECT * FROM numbers_view"), [(0,), (1,)])


def test_file_name_order_matches_global_sort_order(spark, tmp_path):
    output_dir = tmp_path / "sorted"
    unsorted_df = spark.range(1_000).selectExpr("id * 37 % 1000 AS n")
    write_sorted(sort_across_files(unsorted_df, ["n"], files=12), str(output_dir))
    values_per_file = [
        pq.read_table(file)["n"].to_pylist()
        for file in sorted(output_dir.glob("part-*"))
    ]
    assert len(values_per_file) == 12 and sum(values_per_file, []) == list(range(1_000))
    assert_rows_equal(
        read_sorted(spark, str(output_dir)), [(n, n) for n in range(1_000)]
    )


def test_partial_write_failure_leaves_table_unchanged(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "with space"), "id bigint")
    table.append(spark.range(2), "first")
    failing_df = spark.range(0, 80, 1, 4).selectExpr(
        "if(id < 79, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        table.write(failing_df, "second", replacing=table.commits())
    assert not table.has("second")
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_uncommitted_files_are_ignored(spark, tmp_path):
    def failing_check(_) -> None:
        raise InterruptedError

    table = FolderTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(InterruptedError):
        table.write(spark.range(1), "batch.0", check=failing_check)
    assert_rows_equal(table.read(), [])
    for _ in range(2):
        table.append(spark.range(1), "batch.0")
    assert_rows_equal(table.read(), [(0,)])
    assert table.obsolete_folders() == [f"{tmp_path}/commit=00000001"]


def test_storage_calls_per_batch_do_not_grow_with_history(spark, monkeypatch):
    """Use a dict as an in-memory file system and mock the DataFrame writes."""
    files, call_counts = {}, Counter()

    def patch_storage(name: str, fake) -> None:
        def counting_wrapper(_, *args):
            call_counts[name] += 1
            return fake(*args)

        monkeypatch.setattr(storage, name, counting_wrapper)

    patch_storage("exists", files.__contains__)
    patch_storage("list_names", lambda _: list(files))
    patch_storage("read_json", lambda path: json.loads(files.get(path, "null")))
    patch_storage(
        "write_json", lambda path, value: files.update({path: json.dumps(value)})
    )
    patch_storage("remove", files.pop)
    mock_df = Mock(schema=spark.range(0).schema)
    mock_df.unionByName.return_value = mock_df
    mock_df.write.partitionBy().parquet = lambda path: files.update({path: ""})
    monkeypatch.setattr(FolderTable, "read", lambda *_: mock_df)

    append_table = FolderTable(spark, "/appended")
    merge_table = MergeTable(
        FolderTable(spark, "/merged", grace_seconds=0), lambda df: df
    )
    calls_by_batch = {}
    for batch_id in range(5_003):
        call_counts.clear()
        append_table.append(mock_df, f"stream.{batch_id}")
        merge_table.merge(mock_df, f"stream.{batch_id}")
        calls_by_batch[batch_id] = dict(call_counts)
    assert (
        calls_by_batch[10] == calls_by_batch[5_002]
        and "list_names" not in calls_by_batch[10]
    )
    assert max(map(len, files.values())) < 400
    assert sum(path.startswith("/merged/commit") for path in files) <= 13


def test_cleanup_removes_only_replaced_folders_written_by_this_process(spark, tmp_path):
    FolderTable(spark, str(tmp_path / "first")).write(spark.range(1))
    shutil.copytree(tmp_path / "first", tmp_path / "inherited")
    table = FolderTable(spark, str(tmp_path / "inherited"), grace_seconds=0)
    for row_count in (2, 3):
        table.write(spark.range(row_count), replacing=table.commits())
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "commit=00000001"
    ]
    assert table.read().count() == 3


def test_compaction_preserves_rows_partitions_and_batch_ids(spark, tmp_path):
    def make_batch(batch_id: int):
        return spark.range(0, 4, 1, 1).selectExpr(
            "nullif(id, 0) AS id", f"{batch_id % 2} AS side"
        )

    for batch_id in range(4):
        writer = FolderTable(spark, str(tmp_path), partition_by=["side"])
        writer.append(make_batch(batch_id), f"s.{batch_id}")
    table = FolderTable(spark, str(tmp_path), grace_seconds=0)
    expected_rows = records(table.read())
    stats_before, stats_after = compact(table)
    assert (stats_before[:3], stats_after[:3]) == ((4, 4, 16), (1, 2, 16))
    assert [path.name for path in sorted(tmp_path.glob("commit=*/side=*"))] == [
        "side=0",
        "side=1",
    ]
    table.append(make_batch(2), "s.2")
    assert compact(table) == (stats_after, stats_after) and table.version() == 5
    assert_rows_equal(table.read(), expected_rows)


def test_compaction_that_alters_data_is_not_committed(spark, tmp_path, monkeypatch):
    table = FolderTable(spark, str(tmp_path), grace_seconds=0)
    table.append(spark.range(3), "s.0")
    with monkeypatch.context() as patch:
        patch.setattr(
            type(table.read()), "repartitionByRange", lambda *_: spark.range(1, 4)
        )
        with pytest.raises(RuntimeError, match="differ"):
            compact(table)
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert compact(table, target_file_bytes=600)[1].files > 1


def test_merge_is_idempotent_and_consolidates_commits(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), "id bigint, n bigint")
    totals = MergeTable(table, lambda df: df.groupBy("id").agg(F.sum("n").alias("n")))
    for batch_id in [1, 2, 2, 3, 4, 1, 5, 6]:
        totals.merge(
            spark.range(0, batch_id, 1, 1).selectExpr("id", "1L AS n"),
            f"batch.{batch_id}",
        )
    assert_rows_equal(totals.read(), [(key, 6 - key) for key in range(6)])
    assert [commit.span for commit in table.commits()] == [4, 2]
    assert len(table.obsolete_folders()) == 4
    compact(table)
    assert_rows_equal(totals.read(), [(key, 6 - key) for key in range(6)])


def test_collection_keeps_one_document_per_id(spark, tmp_path):
    def make_documents(**texts_by_id: str):
        return make_df(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, text, None) for doc_id, text in texts_by_id.items()],
        )

    collection = FolderCollection(spark, str(tmp_path))
    for _ in range(2):
        collection.insert(make_documents(a='{"n":1}', b='{"n":1}'), "batch.0")
    collection.upsert(make_documents(b='{"n":2}', c="{}"))
    assert collection.table.read(collection.table.commits()[-1:]).count() == 2
    compact(collection.table)
    stored_df = collection.read().drop("log_time")
    assert_rows_equal(stored_df, [("a", '{"n":1}'), ("b", '{"n":2}'), ("c", "{}")])
