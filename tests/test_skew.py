"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    length,
    lit,
    shiftright,
    size,
    spark_partition_id,
    when,
)

from noticemill.operators import skew
from noticemill.operators.gather import GroupAggregator
from noticemill.operators.ranking import number_rows, top_per_group
from noticemill.operators.sizes import fits_broadcast
from noticemill.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.support import sort_rows, get_physical_plan, settings, to_sorted_tuples


def create_keyed_df(spark, value_col, keys):
    rows = [(key, index % 5) for index, key in enumerate(keys)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, f"key string, {value_col} int")


def create_duplicate_rows_df(spark, *columns):
    """Create identical rows in many partitions, with values the optimizer cannot constant-fold."""
    zeros = [shiftright("id", 20).alias(name) for name in columns]
    return spark.range(6400, numPartitions=16).select(zeros)


def largest_task_share(df):
    partition_sizes = [
        count for _, count in to_sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_sampling_detects_only_the_hot_key(spark):
    df = spark.range(90_000).select(when(col("id") % 3 > 0, col("id")).alias("key"))
    with settings(spark, {HOT_KEY_ROWS.key: 10_000}):
        hot_keys = skew.find_hot_keys(df, ["key"])
    assert to_sorted_tuples(df.filter(hot_keys.holds(["key"])).distinct()) == [(None,)]
    assert not skew.find_hot_keys(df, ["key"])


def test_salt_count_is_proportional_to_key_row_count(spark):
    df = spark.range(1000).select((col("id") < 150).alias("key"))
    with settings(spark, {HOT_KEY_ROWS.key: 100, "spark.sql.shuffle.partitions": 64}):
        hot_keys = skew.find_hot_keys(df, ["key"])
    salt_counts_df = df.select("key", size(hot_keys.salts(["key"]))).distinct()
    assert dict(to_sorted_tuples(salt_counts_df)) == {True: 2, False: 9}


def test_hot_key_count_scales_with_shuffle_partitions(spark):
    df = spark.range(15_000).select(
        (col("id") % 1500).alias("key"), lit(0).alias("same")
    )
    for num_partitions, expected_count in ((8000, 1500), (4, 0)):
        with settings(
            spark,
            {HOT_KEY_ROWS.key: 10, "spark.sql.shuffle.partitions": num_partitions},
        ):
            hot_keys, constant_hot_keys = skew.find_hot_key_sets(
                df, [["key"], ["same"]]
            )
        assert (len(hot_keys.ways), len(constant_hot_keys.ways)) == (expected_count, 1)


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = skew.apply_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 100), "id"
    )
    assert filtered_df.filter("id % 100 = 0").count() == 2000
    assert filtered_df.count() < 2020


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, as_if_huge, how):
    df = create_keyed_df(
        spark, "left", ["hot"] * 30 + [None] * 20 + ["lone"] * 10 + ["a", "b", ""]
    )
    lookup_df = create_keyed_df(spark, "right", ["hot", "hot", None, "a", "", "unused"])
    joined_df = skew.lookup_join(df, lookup_df, ["key"], how)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_null_safe_lookup_join_matches_null_keys(spark, at_any_size):
    df = create_keyed_df(spark, "left", [None] * 10 + [""])
    joined_df = skew.lookup_join(
        df, create_keyed_df(spark, "right", [None]), ["key"], null_safe=True
    )
    assert Counter(to_sorted_tuples(joined_df.select("key", "right"))) == {
        (None, 0): 10,
        ("", None): 1,
    }


def test_skew_join_matches_plain_join(spark, as_if_huge):
    left_df = create_keyed_df(
        spark, "left", ["l"] * 20 + ["both"] * 9 + ["r", "cold", None] * 2
    )
    right_df = create_keyed_df(
        spark, "right", ["r"] * 20 + ["both"] * 7 + ["l", "cold", None] * 2
    )
    assert to_sorted_tuples(
        skew.skew_join(left_df, right_df, ["key"])
    ) == to_sorted_tuples(left_df.join(right_df, "key"))


def test_duplicate_rows_are_distributed_across_tasks(spark, as_if_huge):
    duplicates_df = create_duplicate_rows_df(spark, "key")
    lookup_df = spark.range(3).toDF("key")
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        assert largest_task_share(duplicates_df.join(lookup_df, "key")) == 1
        assert (
            largest_task_share(skew.lookup_join(duplicates_df, lookup_df, ["key"]))
            <= 0.25
        )
        assert (
            largest_task_share(skew.skew_join(lookup_df, duplicates_df, ["key"]))
            <= 0.25
        )


def test_fits_broadcast_uses_measured_size(spark):
    wide_df = spark.createDataFrame([("x" * 1000,)], "text string")
    with settings(spark, {BROADCAST_BYTES.key: 500}):
        assert not fits_broadcast(wide_df)
        assert fits_broadcast(wide_df.select(length("text").alias("length")))


def test_rows_are_numbered_in_order_without_gaps(spark, at_any_size):
    df = create_keyed_df(
        spark, "value", ["hot"] * 200 + [None] * 60 + ["a", "a", "", "b"]
    )
    expected = []
    for key in {key for key, _ in to_sorted_tuples(df)}:
        values = sorted(
            (value for row_key, value in to_sorted_tuples(df) if row_key == key),
            reverse=True,
        )
        expected += [
            (key, value, position, len(values))
            for position, value in enumerate(values, 1)
        ]
    assert to_sorted_tuples(number_rows(df, ["key"], [desc("value")])) == sort_rows(
        expected
    )


def test_number_rows_distributes_tied_hot_key_rows_across_tasks(spark, as_if_huge):
    df = create_duplicate_rows_df(spark, "key", "value")
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        numbered_df = number_rows(df, ["key"], ["value"])
        assert sorted(row.position for row in numbered_df.collect()) == list(
            range(1, 6401)
        )
        assert largest_task_share(numbered_df.filter("position > 0")) <= 0.35


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        create_keyed_df(spark, "value", ["a"] * 10 + ["b"]), ["key"], ["value"], 3
    )
    assert "row_number(), 3, Partial" in get_physical_plan(top_df)
    assert to_sorted_tuples(top_df) == [
        ("a", 0, 1),
        ("a", 0, 2),
        ("a", 1, 3),
        ("b", 0, 1),
    ]


def test_group_aggregation_is_independent_of_batching(spark, at_any_size):
    aggregator = GroupAggregator(
        keys=["key"], first=["id", "name"], distinct="url", repeated=["source"]
    )
    df = spark.createDataFrame(
        [
            ("k", None, "a", "u2", "s1"),
            ("k", 10, "a", "u1", "s1"),
            ("k", 9, None, "u1", None),
            ("k", 9, "z", None, ""),
            ("k", 11, "a", "𠮷", "s0"),
            ("k", 11, "a", "Ｚ", "s0"),
            (None, None, None, None, None),
        ],
        "key string, id int, name string, url string, source string",
    )
    expected = [
        ("k", 9, "z", ["u1", "u2", "Ｚ", "𠮷"], ["", "s0", "s0", "s1", "s1"]),
        (None, None, None, [], []),
    ]
    assert to_sorted_tuples(aggregator.of_rows(df)) == expected
    first_df, second_df = (
        aggregator.of_rows(df.filter(f"(id <=> 10) = {is_first}"))
        for is_first in (True, False)
    )
    assert to_sorted_tuples(aggregator.merge(first_df.union(second_df))) == expected
