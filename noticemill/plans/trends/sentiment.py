"""Event sentiment aggregated by company, event type and market."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    nullif,
    sort_array,
    when,
)

from noticemill.functions.dates import dt_to_day_number, max_dt, shift_dt
from noticemill.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from noticemill.functions.text import all_non_empty
from noticemill.operators.ranking import top_per_group
from noticemill.plans.listings.lists import read_latest_listings
from noticemill.plans.results.grouping import EVENT_KEY
from noticemill.plans.vocabulary import (
    negative_types,
    filter_by_vocabulary,
    with_sentiment,
)
from noticemill.sources.tables import get_latest_dt, read_table

_SENTIMENT_COUNTS = {
    "positive_events": POSITIVE,
    "negative_events": NEGATIVE,
    "neutral_events": NEUTRAL,
}
_LOOKBACK_DAYS = 30


def aggregate_daily_sentiment(
    landed_events: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Count distinct event types by sentiment per company and day, with a rolling 7-day balance."""
    labelled_events = with_sentiment(
        landed_events.filter(all_non_empty("subject_id")), vocabulary
    )
    known_type = when(col("event_property") != "", col("event_type"))
    count_exprs = (
        count_if(col("event_property") == sentiment).alias(name)
        for name, sentiment in _SENTIMENT_COUNTS.items()
    )
    window_7d = (
        Window.partitionBy("subject_id").orderBy(dt_to_day_number()).rangeBetween(-6, 0)
    )
    return (
        labelled_events.select("subject_id", "dt", "event_property", known_type)
        .distinct()
        # Each company now has at most one row per date and known type, so it fits in one partition.
        .repartition("subject_id")
        .groupBy("subject_id", "dt")
        .agg(*count_exprs)
        .withColumn("balance", col("positive_events") - col("negative_events"))
        .withColumn("balance_7d", F.sum("balance").over(window_7d))
    )


def compute_volume_rollup(landed_events: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count rows, events and companies by date, sentiment and type, with subtotals and a total."""
    events = with_sentiment(landed_events.groupBy(*EVENT_KEY).count(), vocabulary)
    dimensions = ["dt", "event_property", "event_type"]
    grain = (
        when(grouping("dt") == 1, "total")
        .when(grouping("event_property") == 1, "date")
        .when(grouping("event_type") == 1, "property")
        .otherwise("type")
    )
    totals = events.rollup(*dimensions).agg(
        grain.alias("grain"),
        F.sum("count").alias("row_count"),
        count("*").alias("event_count"),
        count_distinct(nullif("subject_id", lit(""))).alias("company_count"),
    )
    return totals.select(
        "grain", *dimensions, "row_count", "event_count", "company_count"
    )


def find_most_negative_companies(
    landed_events: DataFrame,
    vocabulary: DataFrame,
    listings: DataFrame,
    top_n: int = 100,
) -> DataFrame:
    """Return the ``top_n`` listed companies per market by distinct (date, negative type) count."""
    negative_counts = (
        filter_by_vocabulary(landed_events, negative_types(vocabulary))
        .select(col("event_subject").alias("company_name"), "dt", "event_type")
        .distinct()
        .groupBy("company_name")
        .agg(
            count("*").alias("negative_events"),
            max_dt(col("dt")).alias("last_dt"),
            sort_array(collect_set("event_type")).alias("negative_types"),
        )
    )
    markets = listings.groupBy("company_name").agg(
        collect_set("market").alias("markets")
    )
    listed_companies = negative_counts.join(markets, "company_name").withColumn(
        "market", explode("markets")
    )
    sort_order = [desc("negative_events"), "company_name"]
    top_companies = top_per_group(listed_companies, ["market"], sort_order, top_n)
    return top_companies.select("market", "rk", *negative_counts.columns)


def company_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily positive and negative event counts per company, with a rolling 7-day balance."""
    landed_events = read_table(spark, data_dir, "landed_events")
    return aggregate_daily_sentiment(
        landed_events, read_table(spark, data_dir, "event_types")
    )


def event_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event volumes by date, sentiment and type, with subtotals and a grand total."""
    landed_events = read_table(spark, data_dir, "landed_events")
    return compute_volume_rollup(
        landed_events, read_table(spark, data_dir, "event_types")
    )


def negative_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 listed companies per market with the most negative events in the last 30 days."""
    landed_events = read_table(spark, data_dir, "landed_events")
    if latest_dt := get_latest_dt(spark, data_dir, "landed_events"):
        landed_events = landed_events.filter(
            col("dt") > shift_dt(latest_dt, -_LOOKBACK_DAYS)
        )
    vocabulary = read_table(spark, data_dir, "event_types")
    return find_most_negative_companies(
        landed_events, vocabulary, read_latest_listings(spark, data_dir)
    )
