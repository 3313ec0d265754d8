"""Register date partitions in the catalog and report their row counts and date gaps."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lag, lead, lit, nullif

from noticemill.functions.dates import dt_to_day_number
from noticemill.sources.dated import DatePartitionedTable
from noticemill.sources.landing import LandingTable
from noticemill.sources.tables import NoPartitionError


def catalog_partitions(tables: Mapping[str, DatePartitionedTable]) -> DataFrame:
    """Register all partitions, including externally written ones, and summarize those with rows.

    Rows are counted through the catalog, so the report shows what other catalog users will see.
    """
    count_dfs = []
    for table_name, table in tables.items():
        dates = table.dates()
        if not dates:
            raise NoPartitionError(table.path)
        table.register(dates)
        counts = (
            table.spark.table(table.name)
            .groupBy("dt")
            .agg(count("*").alias("row_count"))
        )
        count_dfs.append(counts.withColumn("table_name", lit(table_name)))

    window = Window.partitionBy("table_name").orderBy("dt")
    return reduce(lambda left, right: left.unionByName(right), count_dfs).select(
        "table_name",
        "dt",
        "row_count",
        (dt_to_day_number() - lag(dt_to_day_number()).over(window)).alias(
            "days_since_previous"
        ),
        lead("dt").over(window).isNull().alias("is_newest"),
    )


def register_landing_table(landing: LandingTable) -> str:
    """Register the complete date partitions and return the name of the typed view.

    Existing partitions stay registered, so this is safe to rerun whenever partitions are added.
    """
    landing.register()
    return f"{landing.name}_typed"


def summarize_landing(spark: SparkSession, table_name: str) -> DataFrame:
    """Return a landing table's ID range and row, company and URL counts per date and news type."""

    def count_distinct_non_empty(column: str) -> Column:
        return count_distinct(nullif(column, lit("")))

    grouped = spark.table(table_name).groupBy("dt", "news_type")
    return grouped.agg(
        count("*").alias("row_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count_distinct_non_empty("subject_id").alias("company_count"),
        count_distinct_non_empty("url").alias("url_count"),
    )
