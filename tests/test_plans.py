"""Test that physical plans prune scans, limit shuffles and avoid Python UDFs."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import collect_list, collect_set, size, sort_array, split

from noticemill.jobs import JOBS
from noticemill.operators import matching
from noticemill.operators.projection import with_columns_no_pushdown
from noticemill.operators.sizes import is_small, repartition_if_small
from noticemill.plans.results.grouping import EVENT_KEY, group_events
from noticemill.settings import SMALL_INPUT_BYTES
from noticemill.sources.tables import read_table
from tests.support import get_physical_plan, settings, to_sorted_tuples

# Maximum number of shuffles allowed for each single-query job.
EXPECTED_SHUFFLE_COUNTS = {
    "company_daily_sentiment": 2,
    "event_episodes": 1,
    "event_follow_ups": 4,
    "event_links": 2,
    "event_original_text": 2,
    "event_row_context": 1,
    "event_sentiment_heat": 2,
    "event_status_asof": 3,
    "hottest_events": 3,
    "ingest_loss_report": 2,
    "landing_profile": 2,
    "listing_dimension": 1,
    "new_events_today": 1,
    "status_transitions": 2,
    "token_counts": 2,
}


@pytest.fixture
def landed(spark, odd_dir):
    return read_table(spark, odd_dir, "landed_events")


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_job_stays_within_shuffle_limit_and_avoids_slow_operators(spark, odd_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(JOBS[name](spark, odd_dir))
    assert plan.count("Exchange") <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_group_events_shuffles_once_and_prunes_columns(landed):
    plan = get_physical_plan(group_events(landed))
    assert plan.count("Exchange") == 1
    assert "search_id" not in plan


def test_group_events_matches_window_aggregation(at_any_size, landed):
    window = Window.partitionBy(*EVENT_KEY)
    urls = collect_set("url").over(window)
    sources = collect_list("unique_id").over(window)
    expected_df = landed.select(
        *EVENT_KEY, sort_array(urls), sort_array(sources)
    ).distinct()
    grouped_df = group_events(landed).select(
        *EVENT_KEY, "related_news_url", "news_source"
    )
    assert to_sorted_tuples(grouped_df) == to_sorted_tuples(expected_df)


def test_backfill_samples_input_once(spark, as_if_huge, odd_dir, landed, monkeypatch):
    calls, original_sample = [], type(landed).sample
    monkeypatch.setattr(
        type(landed),
        "sample",
        lambda *args, **kwargs: calls.append(args) or original_sample(*args, **kwargs),
    )
    JOBS["event_result_backfill"](spark, odd_dir)
    assert len(calls) == 1


def test_name_matching_shuffles_only_candidate_start_positions(
    spark, as_if_huge, monkeypatch
):
    join_inputs = []
    original_join = matching.lookup_join
    monkeypatch.setattr(
        matching,
        "lookup_join",
        lambda *args: join_inputs.append(args[0]) or original_join(*args),
    )
    texts_df = spark.createDataFrame(
        [(1, "无关文字" * 5000 + "甲乙丙公司")], "number int, text string"
    )
    names_df = spark.createDataFrame([("甲乙丙公司",), ("丁戊",)], "name string")
    assert to_sorted_tuples(
        matching.find_contained_names(texts_df, ["number"], "text", names_df)
    ) == [(1, "甲乙丙公司")]
    assert [df.count() for df in join_inputs] == [1, 1]


def test_computed_column_is_not_inlined_into_filters(landed):
    split_df = with_columns_no_pushdown(
        landed.select("id", "url"), url=split("url", "/")
    )
    filtered_df = split_df.filter(size("url").between(2, 3))
    assert get_physical_plan(filtered_df).count("split(") == 1
    expected_df = landed.select("id", split("url", "/").alias("url"))
    assert to_sorted_tuples(split_df) == to_sorted_tuples(expected_df)


def test_only_small_files_count_as_small_input(spark, landed):
    assert is_small(landed.groupBy("dt").count())
    assert not is_small(landed.select("id").union(spark.range(1)))
    assert "Exchange" in get_physical_plan(repartition_if_small(landed))
    with settings(spark, {SMALL_INPUT_BYTES.key: 100}):
        assert not is_small(landed)
        assert repartition_if_small(landed) is landed
