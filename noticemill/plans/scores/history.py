"""Company history: score summary statistics and status transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit, struct, when

from noticemill.operators.ranking import number_rows, sliced_running_total
from noticemill.operators.skew import find_hot_keys, lookup_join
from noticemill.plans.scores.records import (
    aggregate_daily_status,
    get_valid_score_records,
)
from noticemill.sources.scratch import materialize
from noticemill.sources.tables import read_table


def summarise_scores(scores: DataFrame) -> DataFrame:
    """Compute each company's record count, date range, mean, median and latest score, and standing.

    The exact median is selected by row number, so no task holds a company's scores in memory.
    ``standing`` is the fraction of companies with a lower latest score.
    """
    hot_keys = find_hot_keys(scores, ["qiye_id"])
    ranked = number_rows(
        get_valid_score_records(scores), ["qiye_id"], ["score"], hot_keys
    )
    is_median_row = F.abs(2 * col("position") - col("group_size") - 1) <= 1
    summary = ranked.groupBy("qiye_id").agg(
        count("*").alias("record_count"),
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
        avg("score").alias("avg_score"),
        avg(when(is_median_row, col("score"))).alias("median_score"),
        F.max(struct("record_date", "score"))["score"].alias("latest_score"),
    )
    companies = materialize(summary, "companies")

    score_counts = (
        companies.groupBy("latest_score")
        .count()
        .withColumn("field", lit("all companies"))
    )
    lower_count = col("position") - col("count")
    percentile_ranks = sliced_running_total(
        score_counts, ["field"], ["latest_score"], col("count")
    ).select("latest_score", (lower_count / col("group_size")).alias("standing"))
    return lookup_join(companies, percentile_ranks, ["latest_score"]).select(
        *summary.columns, "standing"
    )


def find_status_changes(scores: DataFrame) -> DataFrame:
    """Find the dates on which a company's active status differs from its previous record date."""
    company_window = Window.partitionBy("qiye_id").orderBy("record_date")
    with_previous = aggregate_daily_status(scores).withColumns(
        {
            "previous_date": lag("record_date").over(company_window),
            "was_live": lag("is_live").over(company_window),
        }
    )
    return with_previous.filter(col("is_live") != col("was_live")).select(
        "qiye_id",
        col("record_date").alias("change_date"),
        "previous_date",
        when(col("is_live"), "reopened").otherwise("closed").alias("direction"),
    )


def company_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's mean and median score and its percentile rank among all companies."""
    return summarise_scores(read_table(spark, data_dir, "company_scores"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates on which each company became inactive or was reactivated."""
    return find_status_changes(read_table(spark, data_dir, "company_scores"))
