"""Streaming aggregates that watch the feeds: announcement volume, and pile-ups of bad news."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    lit,
    size,
    sort_array,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from noticemill.functions.dates import date_to_dt
from noticemill.functions.labels import is_stock_news
from noticemill.functions.text import all_non_empty
from noticemill.plans.vocabulary import negative_types, collect_type_names
from noticemill.sources.schemas import (
    BIGINT,
    INT,
    TEXT,
    TEXT_LIST,
    TIMESTAMP_NTZ,
    schema_of,
)
from noticemill.sources.tables import read_table, stream_table
from noticemill.sources.versioned import VersionedTable
from noticemill.sources.warehouse import resolve_output_dir
from noticemill.streaming.runner import pin_setting, start, table_path, upsert_updates

_VOLUMES_SCHEMA = schema_of(
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    news_type=INT,
    row_count=BIGINT,
    no_url_count=BIGINT,
    dt=TEXT,
)
_ALERTS_SCHEMA = schema_of(
    subject_id=TEXT,
    alert_date=DateType(),
    alert_at=TIMESTAMP_NTZ,
    negative_types=TEXT_LIST,
    dt=TEXT,
)
_MIN_TYPES_PER_ALERT = 3


def _volumes_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, table_path(folder), _VOLUMES_SCHEMA, part_by="dt")


def _alerts_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, table_path(folder), _ALERTS_SCHEMA, part_by="dt")


def aggregate_hourly_volume(announcements: DataFrame) -> DataFrame:
    """Stock announcements per market and hour, for hours that start every twenty minutes."""
    counts = (
        announcements.filter(is_stock_news())
        .groupBy(window("pubdate", "1 hour", "20 minutes"), "news_type")
        .agg(
            count("*").alias("row_count"),
            count_if(~all_non_empty("url")).alias("no_url_count"),
        )
    )
    edges = (col(f"window.{edge}").alias(f"window_{edge}") for edge in ("start", "end"))
    return counts.select(*edges, "news_type", "row_count", "no_url_count")


def detect_negative_alerts(events: DataFrame, types: list[str]) -> DataFrame:
    """Each company and day with three or more of ``types``, and when the third one came.

    The aggregate holds one earliest time per type, so its state has a fixed size and is combined
    before the shuffle however many events a company has.
    """
    sightings = (
        struct(
            F.min(when(col("event_type") == name, col("created_at"))).alias("at"),
            lit(name).alias("event_type"),
        )
        for name in types
    )
    seen = F.filter(array(*sightings), lambda sighting: sighting["at"].isNotNull())
    is_dated = col("created_at").isNotNull()
    watched = all_non_empty("subject_id") & is_dated & col("event_type").isin(types)
    return (
        events.filter(watched)
        .groupBy("subject_id", col("created_at").cast("date").alias("alert_date"))
        .agg(seen.alias("seen"))
        .filter(size("seen") >= _MIN_TYPES_PER_ALERT)
        .select(
            "subject_id",
            "alert_date",
            element_at(sort_array("seen.at"), _MIN_TYPES_PER_ALERT).alias("alert_at"),
            sort_array("seen.event_type").alias("negative_types"),
        )
    )


def start_volumes(
    announcements: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Keep :func:`hourly_volume` of a stream in a stored table."""
    volumes = aggregate_hourly_volume(announcements).withColumn(
        "dt", date_to_dt(col("window_start"))
    )
    table = _volumes_table(announcements.sparkSession, folder)
    return start(
        upsert_updates(volumes, table, ["window_start", "news_type"]), folder, every
    )


def start_alerts(
    events: DataFrame, vocabulary: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Keep :func:`negative_alerts` of a stream in a stored table.

    The state is laid out by the vocabulary's negative types, so a restart with others is refused.
    """
    types = collect_type_names(negative_types(vocabulary))
    if not types:
        raise ValueError("the vocabulary has no negative event types")
    pin_setting(events.sparkSession, folder, "negative_types", types)
    alerts = detect_negative_alerts(events, types).withColumn(
        "dt", date_to_dt(col("alert_date"))
    )
    table = _alerts_table(events.sparkSession, folder)
    return start(
        upsert_updates(alerts, table, ["subject_id", "alert_date"]), folder, every
    )


def read_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """The volumes as of the stream's last commit."""
    return _volumes_table(spark, folder).read().drop("dt")


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts as of the stream's last commit."""
    return _alerts_table(spark, folder).read().drop("dt")


def stream_announcement_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track hourly announcement volume, to spot a stalled or flooding feed before the cut-off."""
    folder = f"{resolve_output_dir(spark, out_dir)}/announcement_volume"
    start_volumes(
        stream_table(spark, data_dir, "announcements"), folder, every
    ).awaitTermination()
    return read_volumes(spark, folder)


def stream_negative_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise one alert when a company collects three kinds of negative event in a day."""
    folder = f"{resolve_output_dir(spark, out_dir)}/negative_alerts"
    events = stream_table(spark, data_dir, "announcement_events")
    vocabulary = read_table(spark, data_dir, "event_types")
    start_alerts(events, vocabulary, folder, every).awaitTermination()
    return read_alerts(spark, folder)
