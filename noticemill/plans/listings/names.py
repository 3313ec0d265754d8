"""Find where labelling by exact company name fails, and suggest the intended listed company."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, count, desc, when

from noticemill.functions.dates import max_dt, min_dt
from noticemill.functions.labels import A_SHARE_NEWS, is_stock_news
from noticemill.functions.text import normalize_company_name, all_non_empty
from noticemill.operators.matching import one_edit_pairs
from noticemill.operators.ranking import number_rows
from noticemill.operators.skew import skew_join, find_hot_keys
from noticemill.plans.listings.lists import (
    MARKET_TABLES,
    market_flags,
    read_latest_listings,
    read_listed,
)
from noticemill.sources.scratch import materialize
from noticemill.sources.tables import read_table


def _aggregate_name_usage(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(
        count("*").alias("row_count"),
        min_dt(col("dt")).alias("first_dt"),
        max_dt(col("dt")).alias("last_dt"),
    )


def _get_unmatched_and_listed_names(
    events: DataFrame, listings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (event_subject, row_count) for subjects with no exact match, and the listed names.

    Both come from one aggregate over all names, which is materialized because matching rereads it.
    """
    subjects = events.select(col("event_subject").alias("company_name"))
    names = materialize(
        subjects.unionByName(listings, allowMissingColumns=True)
        .filter(all_non_empty("company_name"))
        .groupBy("company_name")
        .agg(count("*").alias("row_count"), *market_flags()),
        "names",
    )
    is_listed = col("in_a") | col("in_h")
    unmatched = names.filter(~is_listed).withColumnRenamed(
        "company_name", "event_subject"
    )
    return unmatched.select("event_subject", "row_count"), names.filter(is_listed).drop(
        "row_count"
    )


def find_market_mismatches(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Find subjects that are not listed on the market indicated by their news type."""
    stock_news = events.filter(is_stock_news() & all_non_empty("event_subject"))
    usage = _aggregate_name_usage(stock_news, "event_subject", "news_type")
    market_matches = when(col("news_type") == A_SHARE_NEWS, col("in_a")).otherwise(
        col("in_h")
    )
    return (
        usage.join(companies, col("event_subject") == col("company_name"), "left")
        .fillna(False, ["in_a", "in_h"])
        .filter(~market_matches)
        .select(
            "event_subject",
            "news_type",
            "in_a",
            "in_h",
            "row_count",
            "first_dt",
            "last_dt",
        )
    )


def match_by_normalized_name(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Join unmatched subjects to listed companies on their non-empty normalized names."""
    unmatched, companies = _get_unmatched_and_listed_names(events, listings)
    subjects = unmatched.withColumn(
        "normal_name", normalize_company_name("event_subject")
    )
    markets = concat_ws(
        ",", *(when(col(f"in_{market}"), market) for market in MARKET_TABLES)
    )
    names = companies.select(
        "company_name",
        normalize_company_name("company_name").alias("normal_name"),
        markets.alias("markets"),
    )
    pairs = skew_join(
        subjects, names.filter(all_non_empty("normal_name")), ["normal_name"]
    )
    return pairs.select(
        "event_subject", "company_name", "normal_name", "markets", "row_count"
    )


def match_by_edit_distance(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Pair unmatched subjects with every listed name at an edit distance of one."""
    unmatched, companies = _get_unmatched_and_listed_names(events, listings)
    pairs = one_edit_pairs(unmatched, companies.select("company_name"))
    candidate_count = (
        count("*").over(Window.partitionBy("event_subject")).alias("candidate_count")
    )
    return pairs.select("event_subject", "company_name", candidate_count, "row_count")


def get_company_names(events: DataFrame) -> DataFrame:
    """Return the names used by each subject_id, flagging the most frequent as ``is_main``.

    Ties go to the name that sorts first.
    """
    named_events = events.filter(all_non_empty("subject_id", "event_subject"))
    usage = _aggregate_name_usage(named_events, "subject_id", "event_subject")
    sort_order = [desc("row_count"), "event_subject"]
    hot_keys = find_hot_keys(named_events, ["subject_id"])
    ranked = number_rows(usage, ["subject_id"], sort_order, hot_keys)
    return ranked.select(*usage.columns, (col("position") == 1).alias("is_main"))


def listing_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report companies that are not listed on the market indicated by their announcement type."""
    events = read_table(spark, data_dir, "landed_events")
    return find_market_mismatches(events, read_listed(spark, data_dir))


def listing_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing matches missed only because of whitespace, case or full-width characters."""
    events = read_table(spark, data_dir, "landed_events")
    return match_by_normalized_name(events, read_latest_listings(spark, data_dir))


def listing_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed companies whose name differs from an unmatched subject by one character."""
    events = read_table(spark, data_dir, "landed_events")
    return match_by_edit_distance(events, read_latest_listings(spark, data_dir))


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every name each company ID has appeared under, flagging the primary name."""
    return get_company_names(read_table(spark, data_dir, "landed_events"))
