"""The result's link arrays in long format, one row per link.

A result row holds all its links, so it is subject to Spark's 2 GB row limit, and spreadsheets
truncate the cell much sooner. Long format has no such limit and is never aggregated in one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from noticemill.functions.labels import format_event_id
from noticemill.operators.ranking import number_rows
from noticemill.operators.skew import find_hot_keys
from noticemill.plans.results.grouping import COMPANY_FIRST_KEY, EVENT_KEY
from noticemill.sources.tables import read_table


def rank_event_links(landed: DataFrame) -> DataFrame:
    """Return each event's distinct links with their ``position`` and the total ``link_count``.

    ``row_count`` counts the landed rows for the event and link; ``first_id`` is their smallest id.
    """
    with_url = landed.filter(col("url").isNotNull())
    links = with_url.groupBy(*EVENT_KEY, "url").agg(
        count("*").alias("row_count"), F.min("id").alias("id")
    )
    return number_rows(
        links, COMPANY_FIRST_KEY, ["url"], find_hot_keys(landed, COMPANY_FIRST_KEY)
    ).select(
        *EVENT_KEY,
        "position",
        col("group_size").alias("link_count"),
        "url",
        "row_count",
        format_event_id().alias("first_id"),
    )


def event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event and link, to support link lists too long for one row or cell."""
    return rank_event_links(read_table(spark, data_dir, "landed_events"))
