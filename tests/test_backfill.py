"""Tests for backfill shuffles, point-in-time labels and partitioning that limits file counts."""

import re
from collections import Counter

from pyspark.sql.functions import col, floor, least, lit, spark_partition_id

from noticemill.functions.labels import A_SHARE_LABEL, DUAL_LABEL, HONG_KONG_LABEL
from noticemill.operators.slices import plan_date_slices
from noticemill.plans.results.table import build_point_in_time_results
from noticemill.settings import TASK_ROWS
from noticemill.sources.tables import read_table
from tests.support import (
    add_file,
    sort_rows,
    get_physical_plan,
    settings,
    get_shuffle_columns,
    to_sorted_tuples,
)


def rebuild_results(spark, data_dir):
    tables = ("landed_events", "listed_a", "listed_h")
    landed_df, a_share_df, hong_kong_df = (
        read_table(spark, str(data_dir), name) for name in tables
    )
    return build_point_in_time_results(landed_df, {"a": a_share_df, "h": hong_kong_df})


def test_urls_are_shuffled_once_and_company_names_are_not_broadcast(spark, odd_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        results_df = rebuild_results(spark, odd_dir)
        shuffles = get_shuffle_columns(results_df)
        plan = get_physical_plan(results_df)
    assert not any(
        columns & {"related_news_url", "news_source"} for columns in shuffles
    )
    assert sum("url" in columns for columns in shuffles) == 1
    assert not re.search("Broadcast.*Join.*event_subject", plan)


def test_handles_null_keys_duplicates_and_listing_changes(spark, at_any_size, tmp_path):
    # The companies and URLs are synthetic.
    input_columns = (
        "dt",
        "subject_id",
        "id",
        "event_subject",
        "news_type",
        "url",
        "unique_id",
    )
    landed_rows = [
        ("20210301", "x", 1, "甲", 6, None, None),
        *[("20210302", "x", 2, "甲", 6, "u", "d")] * 5,
        ("20210302", "y", 2, "乙", None, "v", "e"),
        ("20210302", "y", 3, "甲", 5, "u", "d"),
        ("20210303", None, None, "甲", None, None, "d"),
        ("20210303", "", 4, None, 5, "", None),
        ("20210304", "x", 5, "甲", 5, None, None),
        (None, "x", 6, "甲", None, None, None),
    ]
    a_shares = [
        ("甲", "20210302"),
        ("甲", "20210302"),
        (None, "20210302"),
        ("乙", "20210304"),
    ]
    add_file(
        tmp_path,
        "landed_events",
        [dict(zip(input_columns, row)) for row in landed_rows],
    )
    add_file(
        tmp_path,
        "listed_a",
        [{"company_name": name, "dt": dt} for name, dt in a_shares],
    )
    add_file(tmp_path, "listed_h", [{"company_name": "甲", "dt": "20210303"}])
    output_columns = (
        "dt",
        "subject_id",
        "id",
        "subject_type",
        "related_news_url",
        "news_source",
    )
    assert to_sorted_tuples(
        rebuild_results(spark, tmp_path).select(*output_columns)
    ) == sort_rows(
        [
            ("20210301", "x", "GG1", HONG_KONG_LABEL, [], []),
            ("20210302", "x", "GG2", A_SHARE_LABEL, ["u"], ["d"] * 5),
            ("20210302", "y", "GG2", "", ["u", "v"], ["d", "e"]),
            ("20210303", None, None, DUAL_LABEL, [], ["d"]),
            ("20210303", "", "GG4", A_SHARE_LABEL, [""], []),
            ("20210304", "x", "GG5", HONG_KONG_LABEL, [], []),
            (None, "x", "GG6", "", [], []),
        ]
    )


def test_date_slices_combine_small_dates_and_split_skewed_date(spark):
    day_offset = least(floor(col("id") / 100), lit(20))
    df = spark.range(10_000).withColumn("dt", (20210301 + day_offset).cast("string"))
    with settings(spark, {TASK_ROWS.key: 1_000}):
        slices = plan_date_slices(df, ["id"])
    assignments = to_sorted_tuples(
        slices.deal(slices.mark(df)).select(spark_partition_id(), "dt")
    )
    partition_sizes = Counter(partition_id for partition_id, _ in assignments)
    assert len(partition_sizes) == 10
    assert max(partition_sizes.values()) < 1_150
    assert len(set(assignments)) <= 10 + 21
