"""Typed views of the company score records, whose raw columns are all strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, size, when

from noticemill.functions.records import (
    parse_date,
    is_active,
    parse_iso_date,
    parse_score,
)
from noticemill.functions.text import true_condition_names, all_non_empty
from noticemill.operators.projection import with_columns_no_pushdown
from noticemill.sources.tables import read_table
from noticemill.sources.warehouse import resolve_output_dir


def get_valid_score_records(scores: DataFrame) -> DataFrame:
    """Return (qiye_id, record_date, is_live, score) for rows with an ID, ISO date and valid score."""
    with_id = scores.filter(all_non_empty("qiye_id"))
    parsed = with_columns_no_pushdown(
        with_id, record_date=parse_iso_date("pub_date"), score=parse_score("score")
    )
    return parsed.select(
        "qiye_id", "record_date", is_active().alias("is_live"), "score"
    ).dropna(subset=["record_date", "score"])


def aggregate_daily_scores(scores: DataFrame) -> DataFrame:
    """Sum and count valid scores per company and date, and flag if any scored record is active."""
    return (
        get_valid_score_records(scores)
        .groupBy("qiye_id", "record_date")
        .agg(
            bool_or("is_live").alias("is_live"),
            F.sum("score").alias("score_sum"),
            count("*").alias("score_count"),
        )
    )


def aggregate_daily_status(scores: DataFrame) -> DataFrame:
    """Flag whether any, and whether all, records with a status are active per company and ISO date."""
    with_status = scores.filter(all_non_empty("qiye_id", "qiye_status"))
    return (
        with_columns_no_pushdown(with_status, record_date=parse_iso_date("pub_date"))
        .dropna(subset="record_date")
        .groupBy("qiye_id", "record_date")
        .agg(
            bool_or(is_active()).alias("is_live"),
            bool_and(is_active()).alias("all_live"),
        )
    )


def validate_records(scores: DataFrame) -> DataFrame:
    """Add parsed columns and a ``problems`` array of failed checks, empty for valid records."""
    parsed = scores.withColumns(
        {
            "is_live": is_active(),
            "record_date": parse_date("pub_date"),
            "score_value": parse_score("score"),
        }
    )
    failed_checks = true_condition_names(
        no_id=~all_non_empty("qiye_id"),
        bad_date=col("record_date").isNull(),
        bad_score=col("score_value").isNull(),
    )
    return parsed.withColumn("problems", failed_checks)


def score_csv_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the score records and flag those with an invalid ID, date or score.

    A single pass writes valid records to the ``verdict=good`` partition and the rest to
    ``verdict=quarantine``.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/checked_scores"
    validated = validate_records(read_table(spark, data_dir, "company_scores"))
    verdict = when(size("problems") == 0, "good").otherwise("quarantine")
    validated.withColumn("verdict", verdict).write.parquet(
        path, "overwrite", partitionBy="verdict"
    )
    return spark.read.schema(validated.schema).parquet(path).select(validated.columns)
