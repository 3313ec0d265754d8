"""Extract monetary amounts from announcements, for use in weighting events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
    replace,
    transform,
    translate,
)

from noticemill.sources.tables import read_table

# Power-of-ten exponent for each unit that can precede 元 (yuan).
_UNIT_EXPONENTS = {"万": "E4", "亿": "E8"}

# Consume the whole numeric sequence even without a currency suffix, so no match starts inside it.
_CANDIDATE_PATTERN = "[0-9][0-9,.]*+(?:[万亿]?元)?"
_AMOUNT_PATTERN = r"\A(?:[0-9]++|[0-9]{1,3}(?:,[0-9]{3})++)(?:\.[0-9]++)?[万亿]?元\z"


def _parse_yuan(amount: Column) -> Column:
    """Parse an amount into yuan, rewriting its unit as an exponent so it is rounded only once."""
    number = translate(amount, ",元", "")
    for unit, exponent in _UNIT_EXPONENTS.items():
        number = replace(number, lit(unit), lit(exponent))
    return number.cast("double")


def summarise_amounts(lines: DataFrame, id_column: str) -> DataFrame:
    """Compute the count, sum and maximum of the yuan amounts in each document that has any.

    An amount is a number with optional thousands separators and decimals, followed by 元, 万元 or 亿元.
    Malformed numbers such as 12,50 are skipped entirely, and signs are ignored.
    """
    candidates = regexp_extract_all("line_text", lit(_CANDIDATE_PATTERN), 0)
    amounts = transform(
        F.filter(candidates, lambda x: x.rlike(_AMOUNT_PATTERN)), _parse_yuan
    )
    return (
        lines.filter(col("line_text").contains("元"))
        .select(
            col(id_column).alias("document_id"),
            "line_no",
            explode(amounts).alias("yuan"),
        )
        .groupBy("document_id")
        .agg(
            count("*").alias("amount_count"),
            F.sum("yuan").alias("total_yuan"),
            F.max("yuan").alias("largest_yuan"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def announcement_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the monetary amounts in each current and archived announcement."""

    def summarise_table(origin: str, table_name: str, id_column: str) -> DataFrame:
        summary = summarise_amounts(read_table(spark, data_dir, table_name), id_column)
        return summary.select(lit(origin).alias("origin"), "*")

    current = summarise_table("current", "announcement_lines", "news_id")
    return current.union(summarise_table("archive", "archive_lines", "unique_id"))
