"""Test that task count scales with text volume, bounding task size without changing results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from noticemill.jobs import JOBS
from noticemill.operators.portions import plan_partitions
from noticemill.settings import BROADCAST_BYTES, TASK_ROWS
from tests.support import settings, to_sorted_tuples
from tests.test_models import create_announcement_tables

ROWS_PER_TASK = 1000


@pytest.fixture
def many_terms(tmp_path):
    """Write synthetic announcements on two topics, plus one with too many terms for two tasks."""
    rng = random.Random(0)

    def make_line(prefix, term_ids):
        return "，".join(f"{prefix}{term_id:03x}" for term_id in term_ids)

    documents = [
        (
            f"{prefix}{n}",
            event_type if n % 2 else None,
            [make_line(prefix, rng.sample(range(50), 40))],
        )
        for prefix, event_type in (("甲", "盈利"), ("乙", "处罚"))
        for n in range(100)
    ]
    documents.append(
        ("long", None, [make_line("丙", range(n, n + 20)) for n in range(0, 2400, 20)])
    )
    return create_announcement_tables(tmp_path, documents)


def run_in_small_tasks(spark, job_name, data_dir, broadcast_bytes):
    """Run a job and return its rows and the maximum groups per task in any term aggregation."""
    df_class, group_key_dfs = type(spark.range(0)), []
    original_group_by = df_class.groupBy
    original_distinct = df_class.distinct

    def record_keys(df, keys):
        if {"news_id", "term"} <= set(df.columns):
            group_key_dfs.append(df.select(spark_partition_id().alias("task"), *keys))
        return df

    limits = {TASK_ROWS.key: ROWS_PER_TASK, BROADCAST_BYTES.key: broadcast_bytes}
    with settings(spark, limits), pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "groupBy",
            lambda df, *keys: original_group_by(record_keys(df, keys), *keys),
        )
        patch.setattr(
            df_class,
            "distinct",
            lambda df: original_distinct(record_keys(df, df.columns)),
        )
        rows = to_sorted_tuples(JOBS[job_name](spark, data_dir))
    group_counts = (
        to_sorted_tuples(keys_df.distinct().groupBy("task").count())
        for keys_df in group_key_dfs
    )
    return rows, max(count for task_counts in group_counts for _, count in task_counts)


def test_partition_plan_preserves_rows_for_regular_hot_and_null_keys(spark):
    keys = ["heavy"] * 50 + [None] * 30 + [f"k{n}" for n in range(10)] * 2
    df = spark.createDataFrame(
        [(key, n % 7) for n, key in enumerate(keys)], "key string, n int"
    )

    def count_by_group(input_df):
        return input_df.groupBy("key", "n").count()

    with settings(spark, {TASK_ROWS.key: 10}):
        plan = plan_partitions(df, "key", F.count("*"))
        empty_plan = plan_partitions(df.limit(0), "key", F.count("*"))
    assert (plan.tasks, sorted(plan.hot.ways.values())) == (10, [3, 5])
    assert to_sorted_tuples(plan.apply(df, count_by_group)) == to_sorted_tuples(
        count_by_group(df)
    )
    assert empty_plan.apply(df.limit(0), count_by_group).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_classifier_groups_terms_in_bounded_tasks(spark, many_terms, broadcast_bytes):
    actual, max_groups = run_in_small_tasks(
        spark, "event_type_classifier", many_terms, broadcast_bytes
    )
    assert max_groups <= 2 * ROWS_PER_TASK
    assert actual == to_sorted_tuples(JOBS["event_type_classifier"](spark, many_terms))


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_topics_group_terms_in_bounded_tasks(spark, many_terms, broadcast_bytes):
    actual, max_groups = run_in_small_tasks(
        spark, "announcement_topics", many_terms, broadcast_bytes
    )
    assert max_groups <= 2 * ROWS_PER_TASK
    assert actual == to_sorted_tuples(JOBS["announcement_topics"](spark, many_terms))
