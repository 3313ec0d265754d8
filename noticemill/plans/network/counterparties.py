"""Counterparty graph metrics: distance to closed companies and PageRank influence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from noticemill.functions.records import is_active
from noticemill.functions.text import all_non_empty
from noticemill.operators.breadth_first import find_nearest_origin
from noticemill.operators.pagerank import pagerank
from noticemill.sources.tables import read_table


def _build_deal_edges(landed: DataFrame) -> DataFrame:
    """Return a subject-to-object (src, dst) edge for each landed row with two different companies."""
    has_counterparty = all_non_empty("subject_id", "object_id") & (
        col("subject_id") != col("object_id")
    )
    return landed.filter(has_counterparty).select(
        col("subject_id").alias("src"), col("object_id").alias("dst")
    )


def compute_hops_to_closed(landed: DataFrame, scores: DataFrame) -> DataFrame:
    """Count hops from each company to the nearest one whose non-null statuses are all inactive."""
    closed_companies = (
        scores.filter(all_non_empty("qiye_id") & col("qiye_status").isNotNull())
        .groupBy(col("qiye_id").alias("node"))
        .agg(bool_or(is_active()).alias("ever_live"))
        .filter(~col("ever_live"))
    )
    return find_nearest_origin(_build_deal_edges(landed), closed_companies).select(
        col("node").alias("company_id"), "hops", col("origin").alias("closed_id")
    )


def compute_pagerank(
    landed: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each company's in-degree, out-degree and PageRank in the counterparty graph."""
    return pagerank(_build_deal_edges(landed), iterations, damping).select(
        col("node").alias("company_id"),
        "in_links",
        "out_links",
        col("rank").alias("influence"),
    )


def counterparty_risk_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hops from each company to the nearest one with no active registration record."""
    landed = read_table(spark, data_dir, "landed_events")
    return compute_hops_to_closed(landed, read_table(spark, data_dir, "company_scores"))


def counterparty_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's centrality in the counterparty graph, for prioritising its news."""
    return compute_pagerank(read_table(spark, data_dir, "landed_events"))
