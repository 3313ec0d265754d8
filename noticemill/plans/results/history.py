"""Incremental event history per company and event type, and detection of new events."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    lit,
    size,
    struct,
    when,
)

from noticemill.functions.dates import dt_to_day_number, max_dt
from noticemill.operators.projection import with_columns_no_pushdown
from noticemill.operators.sizes import shuffle_partitions
from noticemill.sources.changes import find_changed_dates, compute_date_fingerprints
from noticemill.sources.keyed import KeyedTable
from noticemill.sources.tables import get_latest_dt, read_table
from noticemill.sources.warehouse import resolve_output_dir

_KEY = ("event_type", "subject_id")
_HISTORY_SCHEMA = """event_type string, subject_id string,
    days array<struct<dt: string, row_count: bigint, first_id: bigint>>"""


class EventHistory:
    """A table with one row per event type and company, updated by upserting landed dates.

    Each row stores a small summary per date, so that a reloaded date can be replaced.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, _HISTORY_SCHEMA, _KEY, shuffle_partitions(spark)
        )

    def read(self) -> DataFrame:
        """Return each key's date range, active day count, total row count and first id."""
        total_rows = aggregate(
            "days.row_count", lit(0).cast("bigint"), lambda rows, n: rows + n
        )
        return self.table.read().select(
            *_KEY,
            array_min("days.dt").alias("first_dt"),
            array_max("days.dt").alias("last_dt"),
            size("days").cast("bigint").alias("active_days"),
            total_rows.alias("row_count"),
            array_min("days.first_id").alias("first_id"),
        )

    def fingerprints(self) -> dict[str, str | None]:
        """Return a mapping from each merged date to its fingerprint at merge time."""
        return self.table.notes().get("fingerprints", {})

    def merge(
        self,
        landed: DataFrame,
        dates: Iterable[str],
        fingerprints: Mapping[str, str] | None = None,
    ) -> None:
        """Upsert the given dates from ``landed``, in any order, without reading other dates.

        Previously merged dates are replaced, so no date is counted twice.
        """
        if not (dates := sorted(set(dates))):
            return
        day_summary = struct(
            "dt", count("*").alias("row_count"), F.min("id").alias("first_id")
        )
        summaries = (
            landed.filter(col("dt").isin(dates))
            .groupBy(*_KEY, "dt")
            .agg(day_summary.alias("day"))
        )
        if reloaded_dates := [dt for dt in dates if dt in self.fingerprints()]:
            # Retract each stored entry for a reloaded date by emitting it with a negated count.
            stored = self.table.read().select(*_KEY, explode("days").alias("day"))
            negated_day = col("day").withField("row_count", -col("day.row_count"))
            retractions = stored.filter(col("day.dt").isin(reloaded_dates)).withColumn(
                "day", negated_day
            )
            summaries = summaries.drop("dt").unionByName(retractions)
        merged_fingerprints = self.fingerprints() | {
            dt: (fingerprints or {}).get(dt) for dt in dates
        }
        batch = summaries.groupBy(*_KEY).agg(collect_list("day").alias("days"))
        self.table.upsert(batch, _merge_day_summaries, fingerprints=merged_fingerprints)


def _merge_day_summaries(rows: DataFrame) -> DataFrame:
    """Merge each key's day summaries. An entry with a negative count retracts one matching entry."""

    def should_keep(day: Column, index: Column) -> Column:
        has_retraction = array_contains(
            "revoked", day.withField("row_count", -day["row_count"])
        )
        return (day["row_count"] > 0) & ~(
            has_retraction & (array_position("days", day) == index + 1)
        )

    merged = rows.groupBy(*_KEY).agg(flatten(collect_list("days")).alias("days"))
    with_retractions = with_columns_no_pushdown(
        merged, revoked=F.filter("days", lambda day: day["row_count"] < 0)
    )
    return with_retractions.select(
        *_KEY, F.filter("days", should_keep).alias("days")
    ).filter(size("days") > 0)


def find_new_events(
    landed: DataFrame, dt: str | None, lookback_days: int = 7
) -> DataFrame:
    """Return events on ``dt`` that did not occur in the prior ``lookback_days`` calendar days."""
    activity = landed.groupBy(*_KEY).agg(
        count_if(col("dt") == dt).alias("row_count"),
        max_dt(when(col("dt") < dt, col("dt"))).alias("last_seen_dt"),
    )
    is_new = col("last_seen_dt").isNull() | (
        dt_to_day_number() - dt_to_day_number("last_seen_dt") > lookback_days
    )
    with_dt = activity.select(lit(dt).cast("string").alias("dt"), *activity.columns)
    return with_dt.filter((col("row_count") > 0) & is_new)


def event_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the history of each company's event types.

    Any backlog of new or reloaded dates is merged in one batch, then the latest date separately.
    """
    landed = read_table(spark, data_dir, "landed_events")
    history = EventHistory(spark, f"{resolve_output_dir(spark, out_dir)}/event_history")
    fingerprints = compute_date_fingerprints(landed.select(*_KEY, "id", "dt"))
    changed_dates = find_changed_dates(fingerprints, history.fingerprints())
    history.merge(landed, changed_dates[:-1], fingerprints)
    history.merge(landed, changed_dates[-1:], fingerprints)
    return history.read()


def new_events_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date's events that were not already delivered in the preceding week."""
    landed = read_table(spark, data_dir, "landed_events")
    return find_new_events(landed, get_latest_dt(spark, data_dir, "landed_events"))
