"""Test that the Bloom filter before large joins has no false negatives and few false positives."""

import pytest
from pyspark.sql import functions as F

from kerfline.operators.joins import lookup, salted_join
from kerfline.operators.screening import split_by_bloom_filter
from tests.comparison import assert_rows_equal

MEGABYTE = 1024 * 1024


def ids(rows) -> list:
    return sorted(row.id for row in rows.collect())


@pytest.mark.parametrize(("max_bytes", "strangers"), [(MEGABYTE, 0.02), (1_200, 0.2)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, strangers
):
    splits = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 10), ["id"], max_bytes
    )
    candidate_ids, unmatched_ids = map(ids, splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert set(candidate_ids) >= set(range(0, 20_000, 10))
    assert len(candidate_ids) - 2_000 <= strangers * 18_000


def test_bloom_filter_passes_all_rows_for_oversized_table_and_none_for_empty_table(
    spark,
):
    df = spark.range(5)
    assert ids(
        split_by_bloom_filter(df, spark.range(10, 9_000), ["id"], 1_200).possible
    ) == [0, 1, 2, 3, 4]
    assert ids(split_by_bloom_filter(df, spark.range(0), ["id"], 1_200).unmatched) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_bloom_filter_handles_nulls_duplicates_mixed_key_types_and_name_collisions(
    spark,
):
    matching_rows = [
        (1, "a", {"x": 1}),
        (1, "a", {"x": 1}),
        (None, "b", None),
        (None, None, None),
    ]
    schema = "block int, words string, extra map<string, int>"
    df = spark.createDataFrame([*matching_rows, (2, "a", None)], schema)
    lookup_df = spark.createDataFrame(
        [row[:2] for row in matching_rows], "block long, words string"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, lookup_df, ["block", "words"], MEGABYTE
    )
    assert candidates_df.schema == unmatched_df.schema == df.schema
    assert_rows_equal(candidates_df.drop("extra"), [row[:2] for row in matching_rows])
    assert_rows_equal(unmatched_df, [(2, "a", None)])


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_large_table_lookup_matches_plain_join(spark, how):
    df = spark.range(9_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = df.filter("key % 7 = 0").groupBy("key").count()
    joined_df = lookup(df, lookup_df, ["key"], how, broadcast_bytes=4_096)
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup_df, "key", how).collect()
    )


def test_salted_join_matches_hot_key_against_wider_key_type(spark):
    df = spark.range(5_000).withColumn("key", F.lit(7))
    assert salted_join(df, spark.range(10).toDF("key"), ["key"]).count() == 5_000
