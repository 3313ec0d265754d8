"""Landing table checks: source reconciliation, volume anomaly detection and column profiling."""

import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    lit,
    percentile,
    sequence,
    unix_date,
    when,
)

from noticemill.functions.dates import (
    day_number_to_dt,
    dt_to_day_number,
    in_run_window,
    format_dt,
)
from noticemill.operators.skew import lookup_join
from noticemill.plans.ingest.pull import stock_announcements
from noticemill.plans.results.table import DEFAULT_RUN_DATE
from noticemill.sources.landing import normalize_landed_text
from noticemill.sources.tables import read_table


def reconcile(
    landed: DataFrame,
    events: DataFrame,
    announcements: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Return events on ``run_dates`` missing from ``landed``, withdrawn from the source or changed.

    An event has changed if any (subject_id, event_type, news_type) combination is on one side only.
    """
    in_any_window = reduce(
        operator.or_, (in_run_window("pubdate", day) for day in run_dates)
    )
    announcement_counts = (
        stock_announcements(announcements.filter(in_any_window))
        .groupBy("news_id", "dt", "news_type")
        .agg(count("*").alias("expected_rows"))
    )
    linked_events = events.filter(col("news_id").isNotNull())
    expected = lookup_join(
        linked_events, announcement_counts, ["news_id"], "inner"
    ).select(
        "dt",
        col("auto_inc").alias("id"),
        normalize_landed_text("subject_id").alias("subject_id"),
        normalize_landed_text("event_type").alias("event_type"),
        "news_type",
        "expected_rows",
        lit(0).alias("landed_rows"),
    )
    in_scope = (
        col("dt").isin([format_dt(day) for day in run_dates]) & col("id").isNotNull()
    )
    actual = landed.filter(in_scope).withColumns(
        {"expected_rows": lit(0), "landed_rows": lit(1)}
    )

    sum_exprs = [F.sum(name).alias(name) for name in ("expected_rows", "landed_rows")]
    finding = (
        when(col("landed_rows") == 0, "missing")
        .when(col("expected_rows") == 0, "withdrawn")
        .otherwise("changed")
    )
    return (
        expected.unionByName(actual.select(expected.columns))
        .groupBy("dt", "id", "subject_id", "event_type", "news_type")
        .agg(*sum_exprs)
        .groupBy("dt", "id")
        .agg(
            *sum_exprs,
            bool_or(least("expected_rows", "landed_rows") == 0).alias("differs")
        )
        .filter("differs")
        .select("dt", "id", finding.alias("finding"), "expected_rows", "landed_rows")
    )


def profile_by_date(df: DataFrame) -> DataFrame:
    """Compute row, null, empty and distinct counts and the maximum length per column and dt."""
    profiled_cols = [name for name in df.columns if name != "dt"]
    value_counts = (
        df.select("dt", *(col(name).cast("string") for name in profiled_cols))
        .unpivot("dt", profiled_cols, "column_name", "value")
        .groupBy("dt", "column_name", "value")
        .count()
    )
    value = col("value")
    return value_counts.groupBy("dt", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(value.isNull(), col("count")).otherwise(0)).alias("null_count"),
        F.sum(when(value == "", col("count")).otherwise(0)).alias("empty_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )


def detect_volume_anomalies(
    landed: DataFrame, run_date: date, weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Classify the row count of every calendar date from the first landed date to the run date.

    Weekend volume is low, so the baseline is the median for the same weekday over the preceding
    ``weeks``, excluding missing dates. A count is low or high if it is off by more than ``factor``.
    """
    history = landed.filter(col("dt") <= format_dt(run_date))
    daily_counts = (
        history.groupBy("dt").count().select(dt_to_day_number().alias("day"), "count")
    )
    last_day = unix_date(lit(run_date))
    calendar = daily_counts.agg(
        sequence(coalesce(F.min("day"), last_day), last_day).alias("days")
    )
    baseline_window = (
        Window.partitionBy(col("day") % 7).orderBy("day").rangeBetween(-7 * weeks, -7)
    )
    row_count = col("count")
    baseline = col("usual_count")
    verdict = (
        when(row_count.isNull(), "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return (
        calendar.select(explode("days").alias("day"))
        .join(daily_counts, "day", "left")
        .withColumn("usual_count", percentile(row_count, 0.5).over(baseline_window))
        .select(
            day_number_to_dt("day").alias("dt"),
            coalesce(row_count, lit(0)).alias("row_count"),
            baseline,
            verdict.alias("verdict"),
        )
    )


def landing_reconcile(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reconcile landed events for the run date and the previous day against the current source."""
    return reconcile(
        read_table(spark, data_dir, "landed_events"),
        read_table(spark, data_dir, "announcement_events"),
        read_table(spark, data_dir, "announcements"),
        [run_date - timedelta(days=1), run_date],
    )


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column for each landed date to catch broken loads before delivery."""
    return profile_by_date(read_table(spark, data_dir, "landed_events"))


def landing_volume_check(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag dates that are missing from the landing table or have unusually low or high row counts."""
    return detect_volume_anomalies(
        read_table(spark, data_dir, "landed_events"), run_date
    )
