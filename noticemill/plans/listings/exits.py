"""Analyze which event types precede a company's delisting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from noticemill.functions.dates import dt_to_day_number
from noticemill.functions.text import all_non_empty
from noticemill.operators.skew import lookup_join
from noticemill.plans.listings.history import listing_periods
from noticemill.plans.listings.lists import read_snapshots
from noticemill.plans.vocabulary import filter_by_vocabulary
from noticemill.sources.scratch import materialize
from noticemill.sources.tables import collect_dates, read_table

# Sentinel end date that sorts after every dt.
_STILL_LISTED = "open"


def _market_periods(market: str, listings: DataFrame) -> DataFrame:
    snapshot_dates = collect_dates(listings)
    known_until = lit(max(snapshot_dates, default=None)).cast("string")
    return listing_periods(market, listings, snapshot_dates).withColumn(
        "known_until", known_until
    )


def _with_exit_date(periods: DataFrame, landed_events: DataFrame) -> DataFrame:
    """Add each period's canonical ``company`` name and its ``exit_dt`` from that market.

    Names that share a subject_id belong to one company. Its most recently listed name is canonical
    and determines the delisting date. Earlier end dates are treated as gaps or renames.
    """
    keys = ["market", "company_name"]
    period_end = struct(
        coalesce("valid_to", lit(_STILL_LISTED)).alias("dt"), "company_name"
    )
    name_ends = periods.groupBy(keys).agg(F.max(period_end).alias("end"))
    aliases = (
        landed_events.filter(all_non_empty("subject_id"))
        .select(col("event_subject").alias("company_name"), "subject_id")
        .distinct()
    )
    matched = lookup_join(
        materialize(aliases, "aliases"), name_ends, ["company_name"], "inner"
    )
    matched = materialize(matched, "aliases")
    id_ends = matched.groupBy("market", "subject_id").agg(F.max("end").alias("end"))
    alias_ends = lookup_join(
        matched.drop("end"), id_ends, ["market", "subject_id"]
    ).drop("subject_id")
    latest_end = F.max("end")
    exits = (
        name_ends.unionByName(alias_ends)
        .groupBy(keys)
        .agg(
            latest_end["company_name"].alias("company"),
            nullif(latest_end["dt"], lit(_STILL_LISTED)).alias("exit_dt"),
        )
    )
    return periods.join(exits, keys)


def exit_rates(
    landed_events: DataFrame,
    vocabulary: DataFrame,
    snapshots: Mapping[str, DataFrame],
    days: int = 30,
) -> DataFrame:
    """Compute the delisting rate within ``days`` of an event, per market and known event type.

    An event counts only if the market's snapshots cover its entire follow-up window. ``lift`` is
    the type's exit rate divided by that of the market's companies with any qualifying event.
    """
    a_shares, hong_kong = (_market_periods(*item) for item in snapshots.items())
    periods = _with_exit_date(
        materialize(a_shares.union(hong_kong), "periods"), landed_events
    )
    # Deduplicate to one row per name, date and known type, which limits skew in the join.
    events = (
        filter_by_vocabulary(
            landed_events.filter(all_non_empty("event_subject")), vocabulary
        )
        .select(col("event_subject").alias("company_name"), "event_type", "dt")
        .distinct()
    )
    dt = col("dt")
    is_listed = (col("valid_from") <= dt) & coalesce(dt < col("valid_to"), lit(True))
    delisted_in_window = coalesce(
        dt_to_day_number("exit_dt") <= dt_to_day_number() + days, lit(False)
    )
    # Also count every event under a null type to get the market baseline rate in the same pass.
    rollup_type = explode(array("event_type", lit(None)))
    baseline_rate = when(col("event_type").isNull(), col("exit_rate"))
    market_rate = F.max(baseline_rate).over(Window.partitionBy("market"))
    return (
        events.join(periods, "company_name")
        .filter(
            is_listed & (dt_to_day_number() + days <= dt_to_day_number("known_until"))
        )
        .withColumn("event_type", rollup_type)
        .groupBy("market", "event_type", "company")
        .agg(bool_or(delisted_in_window).alias("left"))
        .groupBy("market", "event_type")
        .agg(count("*").alias("company_count"), count_if("left").alias("exit_count"))
        .withColumn("exit_rate", col("exit_count") / col("company_count"))
        .withColumn("lift", try_divide("exit_rate", market_rate))
        .filter(col("event_type").isNotNull())
    )


def delisting_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often companies are delisted within 30 days of each event type."""
    return exit_rates(
        read_table(spark, data_dir, "landed_events"),
        read_table(spark, data_dir, "event_types"),
        read_snapshots(spark, data_dir),
    )
