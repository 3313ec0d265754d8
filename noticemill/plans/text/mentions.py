"""Find mentions of listed companies in announcement text to identify gaps in event extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, explode, lit

from noticemill.functions.text import all_non_empty
from noticemill.operators.matching import find_contained_names
from noticemill.operators.sizes import repartition_if_small
from noticemill.plans.listings.lists import read_listed
from noticemill.sources.tables import read_table


def find_mentions(
    lines: DataFrame, listings: DataFrame, events: DataFrame
) -> DataFrame:
    """Find the listed companies mentioned in each announcement and flag those named in its events."""
    company_names = listings.filter(all_non_empty("company_name")).select(
        "company_name"
    )
    mentions = (
        find_contained_names(
            repartition_if_small(lines),
            ["news_id", "line_no"],
            "line_text",
            company_names,
        )
        .groupBy("news_id", "company_name")
        .agg(
            count_distinct("line_no").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
        )
    )
    event_companies = (
        events.withColumn(
            "company_name", explode(array("event_subject", "event_object"))
        )
        .select("news_id", "company_name")
        .distinct()
        .withColumn("has_event", lit(True))
    )
    return mentions.join(event_companies, ["news_id", "company_name"], "left").fillna(
        {"has_event": False}
    )


def listed_company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed company mentions per announcement and whether each has an extracted event."""
    return find_mentions(
        read_table(spark, data_dir, "announcement_lines"),
        read_listed(spark, data_dir),
        read_table(spark, data_dir, "announcement_events"),
    )
