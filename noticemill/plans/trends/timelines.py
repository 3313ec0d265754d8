"""Time-series analysis of company events: spike detection, sessionization and follow-up events.

Rows for high-volume companies are reduced to one per date before any window is applied, so the
number of dates bounds how much a task has to sort.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    when,
)

from noticemill.functions.dates import day_number_to_dt, dt_to_day_number, min_dt
from noticemill.functions.text import all_non_empty
from noticemill.operators.sizes import broadcast_if_small
from noticemill.operators.skew import find_hot_keys, lookup_join
from noticemill.sources.scratch import materialize
from noticemill.sources.tables import read_table

_SERIES_KEY = ("subject_id", "event_type")


def detect_spikes(
    landed_events: DataFrame,
    baseline_days: int = 14,
    factor: int = 3,
    min_sources: int = 5,
) -> DataFrame:
    """Find days when a company's source document count exceeds ``factor`` times its baseline mean.

    Dates without a full baseline period in the table are excluded.
    """
    first_day = (
        landed_events.agg(min_dt(col("dt")).alias("dt"))
        .select(dt_to_day_number())
        .scalar()
    )
    baseline_window = (
        Window.partitionBy("subject_id")
        .orderBy(dt_to_day_number())
        .rangeBetween(-baseline_days, -1)
    )
    source_count = col("source_count")
    return (
        landed_events.filter(all_non_empty("subject_id", "unique_id"))
        .groupBy("subject_id", "dt")
        .agg(count_distinct("unique_id").alias("source_count"))
        .withColumn(
            "prior_count", coalesce(F.sum(source_count).over(baseline_window), lit(0))
        )
        .filter(source_count >= min_sources)
        .filter(baseline_days * source_count > factor * col("prior_count"))
        .filter(dt_to_day_number() >= first_day + baseline_days)
    )


def sessionize_events(landed_events: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Group events per company and type into sessions of dates at most ``max_gap_days`` apart.

    Non-skewed keys are sessionized and aggregated with a single shuffle. Hot keys are sessionized
    on their distinct dates, which are few enough to broadcast and join back to the rows.
    """

    def assign_sessions(df: DataFrame) -> DataFrame:
        series_window = Window.partitionBy(*_SERIES_KEY).orderBy("day")
        running_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        gap = coalesce(
            col("day") - lag("day").over(series_window), lit(max_gap_days + 1)
        )
        session_start = when(col("gap") > max_gap_days, col("day"))
        return df.withColumn("gap", gap).withColumn(
            "start", F.max(session_start).over(running_window)
        )

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return df.groupBy(*_SERIES_KEY, "start").agg(
            F.max("day").alias("end"),
            count_if(col("gap") > 0).alias("active_days"),
            count_distinct("url").alias("url_count"),
        )

    events = landed_events.filter(all_non_empty(*_SERIES_KEY)).select(
        *_SERIES_KEY, dt_to_day_number().alias("day"), "url"
    )
    hot_keys = find_hot_keys(events, _SERIES_KEY)
    sessions = aggregate_sessions(assign_sessions(hot_keys.light(events, _SERIES_KEY)))
    if hot_keys:
        skewed_events = hot_keys.heavy(events, _SERIES_KEY)
        session_days = materialize(
            assign_sessions(skewed_events.drop("url").distinct()), "days"
        )
        session_urls = lookup_join(
            skewed_events,
            broadcast_if_small(session_days.drop("gap")),
            [*_SERIES_KEY, "day"],
        )
        sessions = sessions.union(
            aggregate_sessions(
                session_days.unionByName(session_urls, allowMissingColumns=True)
            )
        )
    boundary_dates = (
        day_number_to_dt(boundary).alias(f"{boundary}_dt")
        for boundary in ("start", "end")
    )
    return sessions.select(*_SERIES_KEY, *boundary_dates, "active_days", "url_count")


def count_follow_ups(landed_events: DataFrame, within_days: int = 7) -> DataFrame:
    """Count how often one event type is followed by another at the same company.

    Avoids a self-join by using a window to collect the event types in the days after each event.
    """
    events = (
        landed_events.filter(all_non_empty(*_SERIES_KEY))
        .select(*_SERIES_KEY, "dt")
        .distinct()
    )
    lookahead_window = (
        Window.partitionBy("subject_id")
        .orderBy(dt_to_day_number())
        .rangeBetween(1, within_days)
    )
    # Also count every event under a null type to get each type's total in the same pass.
    next_type = explode(array_append("next_types", lit(None).cast("string")))
    type_total = F.max("followed_count").over(Window.partitionBy("first_type"))
    return (
        events.withColumn(
            "next_types", collect_set("event_type").over(lookahead_window)
        )
        .select(col("event_type").alias("first_type"), next_type.alias("next_type"))
        .groupBy("first_type", "next_type")
        .agg(count("*").alias("followed_count"))
        .withColumn("first_count", type_total)
        .filter(col("next_type").isNotNull())
        .withColumn("follow_rate", col("followed_count") / col("first_count"))
    )


def event_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a company's announcement count spikes relative to the previous two weeks."""
    return detect_spikes(read_table(spark, data_dir, "landed_events"))


def event_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated daily reports of a company's event into episodes of ongoing coverage."""
    return sessionize_events(read_table(spark, data_dir, "landed_events"))


def event_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often one event type follows another within a week, as an early warning signal."""
    return count_follow_ups(read_table(spark, data_dir, "landed_events"))
