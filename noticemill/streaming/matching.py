"""Streaming join of announcements to the events extracted from them within one day.

Spark's stream-stream outer join emits an unmatched row only after the watermark has passed, and
drops late data. This module emits an unmatched announcement immediately and updates it whenever
its event arrives: both streams are appended to a log partitioned by calendar day, and each
micro-batch recomputes matches only for its own news_ids in the affected partitions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, hour, lit, sequence, unix_date
from pyspark.sql.streaming import StreamingQuery

from noticemill.functions.dates import date_to_dt, seconds_between, shift_dt
from noticemill.operators.sizes import broadcast_if_small
from noticemill.operators.skew import skew_join, find_hot_keys, lookup_join
from noticemill.plans.ingest.pull import stock_announcements
from noticemill.sources.schemas import BIGINT, TEXT, TIMESTAMP_NTZ, schema_of
from noticemill.sources.scratch import stage
from noticemill.sources.tables import stream_table
from noticemill.sources.versioned import VersionedTable
from noticemill.sources.warehouse import resolve_output_dir
from noticemill.streaming.runner import MicroBatch, for_each_batch, start, table_path

# Rows with a non-null auto_inc are events; the rest are announcements.
_ARRIVALS_SCHEMA = schema_of(news_id=TEXT, at=TIMESTAMP_NTZ, auto_inc=BIGINT, dt=TEXT)
_MATCHES_SCHEMA = schema_of(
    news_id=TEXT, pubdate=TIMESTAMP_NTZ, auto_inc=BIGINT, delay_seconds=BIGINT, dt=TEXT
)


def _matches_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, table_path(folder), _MATCHES_SCHEMA, part_by="dt")


def _is_within_match_window() -> Column:
    return col("at").between(col("pubdate"), col("pubdate") + lit(timedelta(days=1)))


def _epoch_hour(timestamp_col: str) -> Column:
    return 24 * unix_date(col(timestamp_col).cast("date")) + hour(timestamp_col)


def _join_skewed(announcements: DataFrame, events: DataFrame) -> DataFrame:
    """Left join via an inner and an anti join, so no single task gets all events of a news_id."""
    # Add the hour to the join key to avoid generating pairs that are far apart in time.
    hours = explode(sequence(_epoch_hour("pubdate"), _epoch_hour("pubdate") + 24))
    join_inputs = announcements.withColumn("hour", hours), events.withColumn(
        "hour", _epoch_hour("at")
    )
    matched = (
        skew_join(*join_inputs, ["news_id", "hour"])
        .filter(_is_within_match_window())
        .drop("hour")
    )
    join_keys = ["news_id", "pubdate"]
    unmatched = lookup_join(
        announcements, matched.select(join_keys).distinct(), join_keys, "anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _match_days(
    arrivals: VersionedTable, days: list[str], news_ids: DataFrame
) -> DataFrame:
    """Return matches and unmatched announcements for the given news_ids and publication days."""
    is_event = col("auto_inc").isNotNull()
    join_keys = ["news_id"]
    candidates = arrivals.read({*days, *(shift_dt(dt, 1) for dt in days)})
    hot_keys = find_hot_keys(candidates, join_keys)
    affected = lookup_join(candidates, news_ids, join_keys, "semi", hot=hot_keys)
    published = affected.filter(~is_event & col("dt").isin(days))
    announcements = published.select("news_id", col("at").alias("pubdate"), "dt")
    events = affected.filter(is_event).drop("dt")

    non_skewed_events = hot_keys.light(events, join_keys).withColumnRenamed(
        "news_id", "source_id"
    )
    join_condition = (col("news_id") == col("source_id")) & _is_within_match_window()
    joined = (
        hot_keys.light(announcements, join_keys)
        .join(non_skewed_events, join_condition, "left")
        .drop("source_id")
    )
    if hot_keys:
        skew_joined = _join_skewed(
            hot_keys.heavy(announcements, join_keys), hot_keys.heavy(events, join_keys)
        )
        joined = joined.unionByName(skew_joined)
    delay = seconds_between(col("pubdate"), col("at"))
    return joined.withColumn("delay_seconds", delay).drop("at")


def start_matching(
    announcements: DataFrame, events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of matches and unmatched stock announcements from the two streams."""
    spark = events.sparkSession
    arrivals = VersionedTable(
        spark, f"{folder}/arrivals", _ARRIVALS_SCHEMA, part_by="dt"
    )
    matches = _matches_table(spark, folder)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(arrivals):
            batch.commit(arrivals, batch.rows)
        if batch.is_new_to(matches):
            written_days = arrivals.version.written
            days = sorted({*written_days, *(shift_dt(dt, -1) for dt in written_days)})
            staged_ids = stage(
                arrivals.read_added().select("news_id").distinct(), "news_ids"
            )
            news_ids = broadcast_if_small(staged_ids.rows)
            unchanged = lookup_join(matches.read(days), news_ids, ["news_id"], "anti")
            rematched = _match_days(arrivals, days, news_ids).hint("rebalance", "dt")
            matches.commit(unchanged.unionByName(rematched), days, batch=batch.number)
            staged_ids.discard()

    published = stock_announcements(announcements).select(
        "news_id", col("pubdate").alias("at")
    )
    extracted = events.select(
        "news_id", col("created_at").alias("at"), "auto_inc"
    ).dropna()
    combined = published.unionByName(extracted, allowMissingColumns=True)
    return start(
        for_each_batch(combined.withColumn("dt", date_to_dt(col("at"))), process_batch),
        folder,
        every,
    )


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the matches as of the last commit. Unmatched announcements have a null auto_inc."""
    return _matches_table(spark, folder).read().drop("dt")


def stream_announcement_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Measure extraction latency and report announcements with no event within one day."""
    folder = f"{resolve_output_dir(spark, out_dir)}/announcement_matches"
    announcements = stream_table(spark, data_dir, "announcements")
    events = stream_table(spark, data_dir, "announcement_events")
    start_matching(announcements, events, folder, every).awaitTermination()
    return read_matches(spark, folder)
