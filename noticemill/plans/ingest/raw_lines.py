"""Parse raw landing files permissively, or validate each line and quarantine the invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, size, when

from noticemill.functions.labels import is_stock_news
from noticemill.operators.projection import with_columns_no_pushdown
from noticemill.session import run_concurrently
from noticemill.sources.dated import DatePartitionedTable, overwrite_date_partitions
from noticemill.sources.landing import (
    FIELDS,
    split_lines,
    typed_field_expr,
    typed_field_exprs,
)
from noticemill.sources.tables import read_table
from noticemill.sources.warehouse import resolve_output_dir


def _cast_fields(split_df: DataFrame) -> DataFrame:
    return split_df.selectExpr("line_id", *typed_field_exprs(), "dt")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed rows. Missing or malformed fields become null; extras are ignored."""
    return _cast_fields(split_lines(lines))


def _rejection_reason() -> Column:
    is_bad_id = col("line_text").startswith("-") | expr(typed_field_expr("id")).isNull()
    return (
        when(size("fields") < len(FIELDS), "too_few_fields")
        .when(size("fields") > len(FIELDS), "too_many_fields")
        .when(is_bad_id, "bad_id")
        .when(is_stock_news(expr(typed_field_expr("news_type"))), None)
        .otherwise("bad_news_type")
    )


def validate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid lines as typed rows, and invalid lines with their first rejection ``reason``."""
    checked_df = with_columns_no_pushdown(
        split_lines(lines), reason=_rejection_reason()
    )
    invalid_df = checked_df.filter(col("reason").isNotNull()).select(
        "line_id", "dt", "reason", size("fields").alias("field_count"), "line_text"
    )
    return _cast_fields(checked_df.filter(col("reason").isNull())), invalid_df


def quarantine_lines(lines: DataFrame, base_dir: str) -> DataFrame:
    """Write the ``accepted``, ``quarantine`` and ``counts`` tables and return the rejected rows."""
    spark = lines.sparkSession
    valid_df, invalid_df = validate_lines(lines)
    accepted = DatePartitionedTable(spark, f"{base_dir}/accepted", valid_df.schema)
    quarantine = DatePartitionedTable(
        spark, f"{base_dir}/quarantine", invalid_df.schema
    )
    outputs = {accepted: valid_df, quarantine: invalid_df}
    results = run_concurrently(
        spark, lambda table: table.replace_dates(outputs[table]), outputs
    )
    written_dates = dict(zip(outputs, results))
    # If all of a date's lines now go to one table, clear the stale partition in the other.
    processed_dates = {*written_dates[accepted], *written_dates[quarantine]}
    for table, dates in written_dates.items():
        for dt in processed_dates.intersection(table.dates()).difference(dates):
            table.clear_date(dt)

    rejected_df = quarantine.read(written_dates[quarantine])
    counts = (
        accepted.read(written_dates[accepted])
        .select("dt", lit(True).alias("accepted"))
        .union(rejected_df.select("dt", lit(False)))
        .groupBy("dt")
        .agg(
            count_if("accepted").alias("accepted_count"),
            count_if(~col("accepted")).alias("rejected_count"),
        )
    )
    DatePartitionedTable(spark, f"{base_dir}/counts", counts.schema).replace_dates(
        counts
    )
    return rejected_df


def landing_text_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all raw landing lines, including malformed ones, to a typed, date-partitioned table."""
    parsed_df = parse_lines(read_table(spark, data_dir, "landing_lines"))
    return overwrite_date_partitions(
        parsed_df, f"{resolve_output_dir(spark, out_dir)}/typed_landing"
    )


def landing_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw landing lines and return the quarantined ones with their rejection reasons."""
    lines = read_table(spark, data_dir, "landing_lines")
    return quarantine_lines(
        lines, f"{resolve_output_dir(spark, out_dir)}/checked_landing"
    )
