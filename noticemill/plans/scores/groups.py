"""Status and score metrics per corporate group, based on each member's top-ranked record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from noticemill.functions.records import parse_score
from noticemill.plans.network.ownership import find_corporate_groups
from noticemill.plans.scores.ranking import top_records
from noticemill.sources.tables import read_table


def aggregate_group_scores(records: DataFrame, ownership: DataFrame) -> DataFrame:
    """Compute each group's member counts, mean score and lowest-scoring member.

    The counts cover members that have a record, are active and have a score. A member whose top
    record has no valid score counts as unscored; there is no fallback to an older record.
    """
    member_scores = top_records(records).select(
        "qiye_id", "is_live", parse_score("score").alias("score")
    )
    lowest_scoring = F.min(when(col("score").isNotNull(), struct("score", "qiye_id")))
    return (
        find_corporate_groups(ownership)
        .join(member_scores, "qiye_id", "left")
        .groupBy("group_id", "group_size")
        .agg(
            count("is_live").alias("recorded_count"),
            count_if("is_live").alias("live_count"),
            count("score").alias("scored_count"),
            avg("score").alias("avg_score"),
            lowest_scoring["score"].alias("weakest_score"),
            lowest_scoring["qiye_id"].alias("weakest_id"),
        )
    )


def group_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each corporate group's active member count, mean score and lowest-scoring member."""
    records = read_table(spark, data_dir, "company_scores")
    return aggregate_group_scores(
        records, read_table(spark, data_dir, "company_groups")
    )
