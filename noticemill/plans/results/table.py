"""The result table: grouped events whose companies are labelled from the listing tables."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, exists, struct

from noticemill.functions.dates import format_dt
from noticemill.functions.labels import listing_label
from noticemill.operators.skew import HotKeys, find_hot_key_sets, lookup_join
from noticemill.operators.slices import SLICE, plan_date_slices
from noticemill.plans.listings.history import listing_periods
from noticemill.plans.listings.lists import (
    read_listed,
    read_snapshots,
    with_listing_label,
)
from noticemill.plans.results.grouping import (
    COMPANY_FIRST_KEY,
    CORE_COLUMNS,
    group_events,
    group_in_slices,
)
from noticemill.session import run_concurrently
from noticemill.sources.schemas import EVENT_RESULT
from noticemill.sources.tables import collect_dates, read_latest_partition, read_table
from noticemill.sources.warehouse import Warehouse

DEFAULT_RUN_DATE = date(2021, 4, 29)

Events = TypeVar("Events")


def _group_with_hot_keys(
    landed: DataFrame, group_fn: Callable[[DataFrame, HotKeys], Events] = group_events
) -> tuple[Events, HotKeys]:
    """Return the grouped events and the hot keys by company name, using one sample for both."""
    hot_group_keys, hot_names = find_hot_key_sets(
        landed, [COMPANY_FIRST_KEY, ["event_subject"]]
    )
    return group_fn(landed, hot_group_keys), hot_names


def label_subjects(
    events: DataFrame, listed: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Label grouped ``events`` from the listing tables, falling back to the news type label."""
    default_label = col("subject_type")
    return with_listing_label(
        events, listed, "event_subject", "subject_type", default_label, hot_keys
    )


def build_point_in_time_results(
    landed: DataFrame, snapshots: Mapping[str, DataFrame]
) -> DataFrame:
    """Build result rows for all dates, labelled from each market's snapshot as of that date.

    Snapshots are first collapsed into a few listing periods per company, so a single join on name
    covers all dates and both markets. Only names and dates go through that join. The landed rows
    are shuffled once into date-ordered slices, and the join output is repartitioned to match.
    Each output task therefore handles few dates and writes few files.
    """

    def get_listing_periods(market: str) -> DataFrame:
        return listing_periods(
            market, snapshots[market], collect_dates(snapshots[market])
        )

    a_shares, hong_kong = run_concurrently(
        landed.sparkSession, get_listing_periods, snapshots
    )
    periods = (
        a_shares.union(hong_kong)
        .groupBy(col("company_name").alias("event_subject"))
        .agg(collect_list(struct("market", "valid_from", "valid_to")).alias("periods"))
    )

    def is_listed_on(market: str) -> Column:
        return exists(
            "periods",
            lambda period: (period.market == market)
            & (period.valid_from <= col("dt"))
            & (period.valid_to.isNull() | (col("dt") < period.valid_to)),
        )

    slices = plan_date_slices(landed, COMPANY_FIRST_KEY)
    grouped_dfs, hot_names = _group_with_hot_keys(
        landed, partial(group_in_slices, slices)
    )
    # With dt as the leading join key, the output is already in the sort order the writer needs.
    join_keys = ["dt", SLICE, "event_subject"]
    distinct_keys = slices.mark(landed).select(join_keys).distinct()
    listed = slices.deal(
        lookup_join(distinct_keys, periods, ["event_subject"], "inner", hot=hot_names)
        .select(
            *join_keys, is_listed_on("a").alias("in_a"), is_listed_on("h").alias("in_h")
        )
        .filter(col("in_a") | col("in_h"))
    )
    joined = reduce(
        DataFrame.unionByName,
        (df.join(listed, join_keys, "left") for df in grouped_dfs),
    )
    label = listing_label(col("in_a"), col("in_h"), col("subject_type"))
    return joined.withColumn("subject_type", label).select(EVENT_RESULT.names)


def event_result(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the latest landed date's grouped and labelled events to the run date's partition."""
    landed = read_latest_partition(spark, data_dir, "landed_events", required=True)
    listed = read_listed(spark, data_dir, required=True)
    results = Warehouse.under(spark, out_dir).results
    events, hot_names = _group_with_hot_keys(landed)
    results.replace_date(format_dt(run_date), label_subjects(events, listed, hot_names))
    return results.read([format_dt(run_date)])


def event_result_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the result for every landed date, using point-in-time listing labels."""
    landed = read_table(spark, data_dir, "landed_events")
    results = Warehouse.under(spark, out_dir).results
    backfilled = build_point_in_time_results(landed, read_snapshots(spark, data_dir))
    dates = results.replace_dates(backfilled)
    return results.read(dates).select(*CORE_COLUMNS)
