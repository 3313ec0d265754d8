"""Source table audits for events that the daily pull drops, duplicates or receives late."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    percentile_approx,
    size,
    when,
)

from noticemill.functions.dates import (
    cutoff_timestamp,
    timestamp_to_run_dt,
    seconds_between,
)
from noticemill.functions.labels import is_stock_news
from noticemill.functions.text import true_condition_names
from noticemill.operators.skew import lookup_join
from noticemill.plans.ingest.pull import pair_with_announcements, stock_announcements
from noticemill.sources.tables import read_table

_COMPARED_COLUMNS = ("stock_name", "news_type", "url", "pubdate")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the number of delay values divided by this accuracy.
_QUANTILE_ACCURACY = 2000


def count_late_events_by_date(events: DataFrame, announcements: DataFrame) -> DataFrame:
    """Count the events of each run date that were stored after its pull window closed."""
    run_dates = stock_announcements(announcements).select("news_id", "dt").distinct()
    valid_events = events.filter(
        col("created_at").isNotNull() & col("news_id").isNotNull()
    )
    late_seconds = seconds_between(cutoff_timestamp("dt"), col("created_at"))
    return (
        lookup_join(valid_events, run_dates, ["news_id"], "inner")
        .select(
            "dt",
            when(col("created_at") >= cutoff_timestamp("dt"), late_seconds).alias(
                "late_seconds"
            ),
        )
        .groupBy("dt")
        .agg(
            count("*").alias("event_count"),
            count("late_seconds").alias("late_count"),
            (count("late_seconds") / count("*")).alias("late_share"),
            F.max("late_seconds").alias("max_late_seconds"),
        )
    )


def compute_delay_quantiles(events: DataFrame, announcements: DataFrame) -> DataFrame:
    """Approximate publication-to-extraction delay quantiles, in seconds, by run date and market."""
    timestamped_events = events.filter(col("created_at").isNotNull())
    delay = seconds_between(col("pubdate"), col("created_at"))
    quantiles = percentile_approx(delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        pair_with_announcements(timestamped_events, stock_announcements(announcements))
        .groupBy("dt", "news_type")
        .agg(
            count("*").alias("pair_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def audit_pull_outcomes(events: DataFrame, announcements: DataFrame) -> DataFrame:
    """Count the rows pulled per event across all dates, with the reason if not exactly one."""
    announcement_counts = announcements.groupBy("news_id").agg(
        count("*").alias("announcement_rows"),
        count_if(is_stock_news()).alias("stock_rows"),
        count_if(is_stock_news() & col("pubdate").isNotNull()).alias("pulled_rows"),
    )
    outcome = (
        when(col("news_id").isNull(), "no_news_id")
        .when(col("announcement_rows") == 0, "no_announcement")
        .when(col("stock_rows") == 0, "other_news_type")
        .when(col("pulled_rows") == 0, "no_pubdate")
        .when(col("pulled_rows") == 1, "pulled")
        .otherwise("multiplied")
    )
    joined = lookup_join(
        events.select("auto_inc", "news_id"), announcement_counts, ["news_id"]
    ).fillna(0)
    return joined.select(
        "auto_inc", "announcement_rows", "pulled_rows", outcome.alias("outcome")
    )


def find_duplicate_announcements(announcements: DataFrame) -> DataFrame:
    """Return each duplicated news_id and the columns in which its rows differ.

    Duplicates are rare, so a cheap count identifies them before any text columns are compared.
    """

    def has_conflicting_values(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return is_partially_null | (F.min(name) != F.max(name))

    with_id = announcements.filter(col("news_id").isNotNull())
    duplicate_ids = (
        with_id.groupBy("news_id").count().filter(col("count") > 1).drop("count")
    )
    duplicates = lookup_join(with_id, duplicate_ids, ["news_id"], "semi")
    versions = duplicates.groupBy("news_id", *_COMPARED_COLUMNS).count()
    return versions.groupBy("news_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        true_condition_names(
            **{name: has_conflicting_values(name) for name in _COMPARED_COLUMNS}
        ).alias("differing"),
        size(collect_set(timestamp_to_run_dt("pubdate")))
        .cast("bigint")
        .alias("run_dates"),
    )


def _read_source_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    events = read_table(spark, data_dir, "announcement_events")
    return events, read_table(spark, data_dir, "announcements")


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each run date's pull misses because they arrived after the cut-off."""
    return count_late_events_by_date(*_read_source_tables(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail extraction delays, to decide how long after the cut-off to pull."""
    return compute_delay_quantiles(*_read_source_tables(spark, data_dir))


def ingest_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source event is pulled once, duplicated or dropped, and why."""
    return audit_pull_outcomes(*_read_source_tables(spark, data_dir))


def announcement_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate announcements, which cause duplicate events, and their conflicting columns."""
    return find_duplicate_announcements(read_table(spark, data_dir, "announcements"))
