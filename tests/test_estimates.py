"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from noticemill.functions.dates import shift_dt, format_dt
from noticemill.jobs import JOBS
from noticemill.plans.trends.coverage import CoverageSketches, find_frequent_subjects
from tests.support import (
    make_input_df,
    sample_dir,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(params=["odd", "sample", "empty"])
def data_dir(request, odd_dir, tmp_path):
    if request.param == "empty":
        return write_tables(tmp_path)
    return odd_dir if request.param == "odd" else sample_dir("sf0.1")


def test_coverage_counts(spark, data_dir):
    landed_rows = read_table_rows(data_dir, "landed_events")
    estimates = to_sorted_tuples(JOBS["approx_coverage_counts"](spark, data_dir))
    assert [row[0] for row in estimates] == sorted({row["dt"] for row in landed_rows})
    for dt, row_count, *approx_counts in estimates:
        start_dt = shift_dt(dt, -29)
        window_rows = [row for row in landed_rows if start_dt <= row["dt"] <= dt]
        exact_counts = [
            len({row[name] for row in window_rows} - {None, ""})
            for name in ("subject_id", "url")
        ]
        assert row_count == len(window_rows)
        assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_sketch_is_overwritten_without_reading_other_dates(spark, tmp_path):
    def make_landed_df(*rows):
        return make_input_df(
            spark, "landed_events", [{"dt": dt, "url": url} for dt, url in rows]
        )

    initial_df = make_landed_df(("20210101", "a"), ("20210102", "b"), ("20210301", ""))
    CoverageSketches(spark, str(tmp_path)).summarise(
        initial_df, ["20210101", "20210102", "20210301"]
    )
    sketches = CoverageSketches(spark, str(tmp_path))
    sketches.summarise(make_landed_df(("20210102", "a")), ["20210102"])
    expected = [("20210101", 1, 0, 1), ("20210102", 2, 0, 1), ("20210301", 1, 0, 0)]
    assert to_sorted_tuples(sketches.rolling(days=30)) == expected


def test_delay_quantiles(spark, data_dir):
    announcements_by_id = defaultdict(list)
    delays = defaultdict(list)
    for row in read_table_rows(data_dir, "announcements"):
        if row["news_id"] is not None and row["news_type"] in (5, 6) and row["pubdate"]:
            announcements_by_id[row["news_id"]].append(row)
    for event in read_table_rows(data_dir, "announcement_events"):
        for row in announcements_by_id[event["news_id"]] if event["created_at"] else []:
            dt = format_dt((row["pubdate"] + timedelta(hours=7, minutes=40)).date())
            delay = event["created_at"] - row["pubdate"]
            delays[dt, row["news_type"]].append(delay.total_seconds())

    estimates = to_sorted_tuples(JOBS["approx_delay_quantiles"](spark, data_dir))
    pair_counts = {key: len(values) for key, values in delays.items()}
    assert {row[:2]: row[2] for row in estimates} == pair_counts
    for dt, news_type, count, *quantiles in estimates:
        sorted_delays = sorted(delays[dt, news_type])
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = math.floor((prob - 0.002) * count) - 1
            high = math.ceil((prob + 0.002) * count)
            assert (
                sorted_delays[max(low, 0)]
                <= estimate
                <= sorted_delays[min(high, count - 1)]
            )


def test_frequent_subjects(spark, data_dir):
    landed_rows = read_table_rows(data_dir, "landed_events")
    counts = Counter(row["subject_id"] for row in landed_rows if row["subject_id"])
    total = counts.total()
    expected = {
        (key, count, total) for key, count in counts.items() if count * 200 >= total
    }
    assert (
        set(to_sorted_tuples(JOBS["approx_frequent_subjects"](spark, data_dir)))
        == expected
    )


def test_finds_subject_at_frequency_threshold_in_high_cardinality_data(spark):
    subject_expr = "IF(id % 200 = 0, 'heavy', string(id)) AS subject_id"
    subjects_df = spark.range(200_000).selectExpr(subject_expr)
    assert to_sorted_tuples(find_frequent_subjects(subjects_df)) == [
        ("heavy", 1000, 200_000)
    ]
