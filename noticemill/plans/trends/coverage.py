"""Coverage metrics by event, source site, upstream search and company."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    sequence,
    when,
)

from noticemill.functions.dates import dt_to_day_number
from noticemill.functions.text import ascii_lower, all_non_empty, url_host
from noticemill.operators.projection import with_columns_no_pushdown
from noticemill.operators.ranking import top_per_group
from noticemill.plans.results.grouping import COMPANY_FIRST_KEY, EVENT_KEY
from noticemill.sources.changes import find_changed_dates, compute_date_fingerprints
from noticemill.sources.scratch import stage
from noticemill.sources.tables import read_table
from noticemill.sources.versioned import VersionedTable
from noticemill.sources.warehouse import resolve_output_dir

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def find_most_reported_events(landed_events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` events per date by distinct URL count."""
    url_counts = (
        landed_events.filter(all_non_empty("subject_id", "event_type", "url"))
        .groupBy(*EVENT_KEY)
        .agg(count_distinct("url").alias("url_count"))
    )
    top_events = top_per_group(
        url_counts, ["dt"], [desc("url_count"), "event_type", "subject_id"], top_n
    )
    return top_events.select("dt", "rk", "event_type", "subject_id", "url_count")


def _compute_source_shares(
    df: DataFrame, source_column: str, item_column: str, count_alias: str
) -> DataFrame:
    """Count each source's distinct items, events and exclusive events, and add its event share."""
    event_sources = df.select(*EVENT_KEY, source_column).distinct()
    # Events with multiple sources get a null source, so the counts sum to the total event count.
    sole_source = when(count("*") == 1, F.max(source_column)).alias(source_column)
    metric_dfs = {
        count_alias: df.filter(all_non_empty(item_column))
        .select(source_column, item_column)
        .distinct(),
        "event_count": event_sources,
        "sole_count": event_sources.groupBy(*COMPANY_FIRST_KEY).agg(sole_source),
    }
    items, events, exclusive_events = (
        metric_df.select(source_column, lit(name).alias("counted"))
        for name, metric_df in metric_dfs.items()
    )
    count_exprs = (count_if(col("counted") == name).alias(name) for name in metric_dfs)
    source_counts = (
        items.union(events)
        .union(exclusive_events)
        .groupBy(source_column)
        .agg(*count_exprs)
    )
    staged = stage(source_counts, "suppliers", events=F.sum("sole_count"))
    share = col("event_count") / lit(staged.measured["events"])
    return staged.rows.filter(col(source_column).isNotNull()).withColumn(
        "event_share", share
    )


def compute_site_shares(landed_events: DataFrame) -> DataFrame:
    """Compute each site's URL, event and exclusive event counts, and its share of all events."""
    with_host = with_columns_no_pushdown(landed_events, host=url_host("url")).filter(
        all_non_empty("host")
    )
    with_site = with_host.withColumn("site", ascii_lower(col("host")))
    return _compute_source_shares(with_site, "site", "url", "url_count")


def compute_search_shares(landed_events: DataFrame) -> DataFrame:
    """Compute each search's document, event and exclusive event counts, and its event share."""
    with_search_id = landed_events.filter(all_non_empty("search_id"))
    return _compute_source_shares(
        with_search_id, "search_id", "unique_id", "source_count"
    )


def find_frequent_subjects(
    landed_events: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find the companies with at least ``min_share`` of the rows, without counting every company.

    A fixed-size frequent-items sketch selects candidates, with no false negatives at this threshold.
    A second scan counts only those candidates, so no shuffle grows with the number of companies.
    """
    subjects = landed_events.filter(all_non_empty("subject_id")).select("subject_id")
    candidates = subjects.freqItems(["subject_id"], min_share / 2).first()[0]
    candidate_id = when(col("subject_id").isin(candidates), col("subject_id"))
    candidate_counts = (
        subjects.groupBy(candidate_id).count().toDF("subject_id", "row_estimate")
    )
    staged = stage(candidate_counts, "candidates", rows=F.sum("row_estimate"))
    total_rows = lit(staged.measured["rows"]).cast("bigint")
    is_frequent = col("subject_id").isNotNull() & (
        col("row_estimate") / total_rows >= min_share
    )
    return staged.rows.filter(is_frequent).withColumn("total_rows", total_rows)


class CoverageSketches:
    """Daily HyperLogLog sketches for estimating distinct companies and URLs over any date range.

    Each date takes a few kilobytes to store.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "dt string, row_count bigint, companies binary, urls binary"
        self.table = VersionedTable(spark, path, schema)

    def fingerprints(self) -> dict[str, str | None]:
        """Return the fingerprint recorded for each date when it was summarised."""
        return self.table.version.notes.get("fingerprints", {})

    def summarise(
        self,
        landed_events: DataFrame,
        dates: Collection[str],
        fingerprints: Mapping[str, str] | None = None,
    ) -> None:
        """Compute and store the sketches for ``dates``, replacing those of any reloaded dates."""
        if not dates:
            return
        date_filter = col("dt").isin(sorted(dates))
        sketch_exprs = (
            hll_sketch_agg(nullif(column, lit("")), _SKETCH_BITS).alias(name)
            for name, column in (("companies", "subject_id"), ("urls", "url"))
        )
        updates = (
            landed_events.filter(date_filter)
            .groupBy("dt")
            .agg(count("*").alias("row_count"), *sketch_exprs)
        )
        summaries = self.table.read().filter(~date_filter).unionByName(updates)
        merged_fingerprints = self.fingerprints() | {
            dt: (fingerprints or {}).get(dt) for dt in dates
        }
        self.table.commit(summaries, fingerprints=merged_fingerprints)

    def rolling(self, days: int) -> DataFrame:
        """Return each date's row count and distinct company and URL estimates over the last ``days``."""
        period_end = explode(
            sequence(dt_to_day_number(), dt_to_day_number() + days - 1)
        )
        periods = (
            self.table.read()
            .withColumn("period_end", period_end)
            .groupBy("period_end")
            .agg(
                F.max("dt").alias("dt"),
                F.sum("row_count").alias("row_count"),
                hll_sketch_estimate(hll_union_agg("companies")).alias(
                    "company_estimate"
                ),
                hll_sketch_estimate(hll_union_agg("urls")).alias("url_estimate"),
            )
        )
        return periods.filter(col("period_end") == dt_to_day_number()).drop(
            "period_end"
        )


def hottest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most widely reported events per day, for the top of the digest."""
    return find_most_reported_events(read_table(spark, data_dir, "landed_events"))


def source_site_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source site's URL count and the number of events exclusive to it."""
    return compute_site_shares(read_table(spark, data_dir, "landed_events"))


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upstream search's yield and the number of events exclusive to it."""
    return compute_search_shares(read_table(spark, data_dir, "landed_events"))


def approx_frequent_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent companies in the feed, whose URL lists inflate the result size."""
    return find_frequent_subjects(read_table(spark, data_dir, "landed_events"))


def approx_coverage_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct companies and URLs over a rolling 30-day window ending on each date.

    Sketches are computed only for dates that are new or were reloaded since they were summarised.
    """
    landed_events = read_table(spark, data_dir, "landed_events")
    sketches = CoverageSketches(
        spark, f"{resolve_output_dir(spark, out_dir)}/coverage_summaries"
    )
    fingerprints = compute_date_fingerprints(
        landed_events.select("subject_id", "url", "dt")
    )
    sketches.summarise(
        landed_events,
        find_changed_dates(fingerprints, sketches.fingerprints()),
        fingerprints,
    )
    return sketches.rolling(days=30)
