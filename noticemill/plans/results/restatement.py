"""Report how delivered results would change if their run date were pulled again."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct, when, zeroifnull

from noticemill.functions.dates import format_dt
from noticemill.functions.labels import format_event_id, news_type_label
from noticemill.plans.ingest.pull import pull_window
from noticemill.plans.results.grouping import EVENT_GROUPS, EVENT_KEY
from noticemill.plans.results.table import DEFAULT_RUN_DATE
from noticemill.sources.tables import read_table

_SIDES = ("old", "new")
_LIST_CHANGES = ("links_added", "links_removed", "sources_added", "sources_removed")


def find_restated_events(landed: DataFrame, pulled: DataFrame) -> DataFrame:
    """Return the result rows added, dropped or revised when ``pulled`` replaces ``landed``.

    A row is revised if any delivered column changes: its heading (the id, name, short name and
    label of its first landed row), its links or its sources. Links and sources are compared
    individually in an aggregation, so the per-event arrays are never built.
    """
    old, new = (
        df.select(*EVENT_KEY, "url", "unique_id", EVENT_GROUPS.precedence().alias(side))
        for side, df in zip(_SIDES, (landed, pulled))
    )
    first_row_aggs = [F.min(side).alias(side) for side in _SIDES]
    is_link = col("list") == "url"
    row_delta = col("new_rows") - col("old_rows")

    def sum_if(condition: Column, value: Column) -> Column:
        return zeroifnull(F.sum(when(condition, value.cast("bigint"))))

    has_link, has_source = (
        type_filter & col("item").isNotNull() for type_filter in (is_link, ~is_link)
    )
    event_diffs = (
        old.unionByName(new, allowMissingColumns=True)
        .unpivot([*EVENT_KEY, *_SIDES], ["url", "unique_id"], "list", "item")
        .groupBy(*EVENT_KEY, "list", "item")
        .agg(*first_row_aggs, *(count(side).alias(f"{side}_rows") for side in _SIDES))
        .groupBy(*EVENT_KEY)
        .agg(
            *first_row_aggs,
            *(
                sum_if(is_link, col(f"{side}_rows")).alias(f"{side}_rows")
                for side in _SIDES
            ),
            sum_if(has_link, col("old_rows") == 0).alias("links_added"),
            sum_if(has_link, col("new_rows") == 0).alias("links_removed"),
            sum_if(has_source & (row_delta > 0), row_delta).alias("sources_added"),
            sum_if(has_source & (row_delta < 0), -row_delta).alias("sources_removed"),
        )
    )

    def build_heading(side: str) -> Column:
        label = news_type_label(f"{side}.news_type").alias("label")
        return struct(
            f"{side}.id", f"{side}.event_subject", f"{side}.stock_name", label
        )

    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "dropped")
        .when(col("heading_changed") | (greatest(*_LIST_CHANGES) > 0), "revised")
    )
    exists_in_both = least("old_rows", "new_rows") > 0
    compared = event_diffs.withColumn(
        "heading_changed",
        exists_in_both & (build_heading("old") != build_heading("new")),
    )
    return compared.filter(change_type.isNotNull()).select(
        *EVENT_KEY,
        change_type.alias("change"),
        *(format_event_id(f"{side}.id").alias(f"{side}_id") for side in _SIDES),
        "old_rows",
        "new_rows",
        *_LIST_CHANGES,
        "heading_changed",
    )


def result_restatement(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the result rows that reloading a run date would add, drop or revise (read-only)."""
    landed = read_table(spark, data_dir, "landed_events").filter(
        col("dt") == format_dt(run_date)
    )
    events = read_table(spark, data_dir, "announcement_events")
    pulled = pull_window(events, read_table(spark, data_dir, "announcements"), run_date)
    return find_restated_events(landed, pulled)
