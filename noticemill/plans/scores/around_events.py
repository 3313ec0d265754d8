"""Company status and scores as of, before and after each event.

Both jobs avoid a range join by unioning a company's events and score dates into one timeline and
applying window functions. Each side is first reduced to one row per date and event type, so even
for a skewed company the window partition is bounded by the number of dates and event types.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, avg, col, count, last, unix_date

from noticemill.functions.dates import dt_to_day_number
from noticemill.plans.results.grouping import EVENT_KEY
from noticemill.plans.scores.records import aggregate_daily_scores
from noticemill.sources.tables import read_table


def _build_timeline(landed_events: DataFrame, scores: DataFrame) -> DataFrame:
    """Union daily scores and distinct events, keyed by company and ``day``; only events have ``dt``."""
    daily_scores = (
        aggregate_daily_scores(scores)
        .withColumnRenamed("qiye_id", "subject_id")
        .withColumn("day", unix_date("record_date"))
    )
    events = (
        landed_events.select(*EVENT_KEY)
        .distinct()
        .withColumn("day", dt_to_day_number())
    )
    return daily_scores.unionByName(events, allowMissingColumns=True)


def get_status_as_of_events(landed_events: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each event with its company's latest status and mean score as of the event date."""
    as_of_window = (
        Window.partitionBy("subject_id")
        .orderBy("day", asc_nulls_first("dt"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fill_columns = ("record_date", "is_live", "score")
    return (
        _build_timeline(landed_events, scores)
        .withColumn("score", col("score_sum") / col("score_count"))
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(as_of_window)
                for name in fill_columns
            }
        )
        .filter(col("dt").isNotNull())
        .select(*EVENT_KEY, *fill_columns)
    )


def compute_scores_around_events(
    landed_events: DataFrame, scores: DataFrame, days: int = 30
) -> DataFrame:
    """Compute the mean score in the ``days`` before and after events, per event type.

    Only events with scores in both periods are included.
    """

    def mean_score(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("subject_id")
            .orderBy("day")
            .rangeBetween(start_offset, end_offset)
        )
        return F.sum("score_sum").over(window) / F.sum("score_count").over(window)

    valid_events = landed_events.filter(
        col("event_type").isNotNull() & col("subject_id").isNotNull()
    )
    before = mean_score(-days, -1).alias("before")
    after = mean_score(1, days).alias("after")
    return (
        _build_timeline(valid_events, scores)
        .select("event_type", before, after)
        .dropna()
        .groupBy("event_type")
        .agg(
            count("*").alias("event_count"),
            avg("before").alias("mean_before"),
            avg("after").alias("mean_after"),
        )
    )


def event_status_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the company's latest status and score as of the event date."""
    landed_events = read_table(spark, data_dir, "landed_events")
    return get_status_as_of_events(
        landed_events, read_table(spark, data_dir, "company_scores")
    )


def score_change_around_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare company scores in the 30 days before and after events, per event type."""
    landed_events = read_table(spark, data_dir, "landed_events")
    return compute_scores_around_events(
        landed_events, read_table(spark, data_dir, "company_scores")
    )
