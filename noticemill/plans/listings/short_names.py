"""Infer each company's own short name.

A landed row contains the short name of the announcement's issuer, which is not necessarily the
event's subject. It never contains a short name for the second company.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from noticemill.functions.text import all_non_empty
from noticemill.sources.tables import read_table


def get_most_common_short_names(events: DataFrame) -> DataFrame:
    """Return the most common issuer short name across each subject_id's source documents.

    Ties go to the name that sorts first. A low ``source_share`` indicates a company that appears
    mostly in other issuers' announcements.
    """
    source_count = col("source_count")
    return (
        events.filter(all_non_empty("subject_id", "stock_name", "unique_id"))
        .groupBy("subject_id", "stock_name")
        .agg(count_distinct("unique_id").alias("source_count"))
        .groupBy("subject_id")
        .agg(
            F.min(struct(-source_count, "stock_name"))["stock_name"].alias(
                "short_name"
            ),
            F.max(source_count).alias("source_count"),
            (F.max(source_count) / F.sum(source_count)).alias("source_share"),
            count("*").alias("issuer_count"),
        )
    )


def company_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's usual short name, as distinct from those of other issuers."""
    return get_most_common_short_names(read_table(spark, data_dir, "landed_events"))
