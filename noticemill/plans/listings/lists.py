"""Read the current A-share and Hong Kong listings and look up companies by name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, bool_or, col, concat, count_if, lit

from noticemill.functions.labels import listing_label
from noticemill.operators.skew import HotKeys, lookup_join
from noticemill.session import run_concurrently
from noticemill.sources.tables import read_latest_partition, read_table

# Maps each market code to its snapshot table.
MARKET_TABLES = {"a": "listed_a", "h": "listed_h"}


def read_snapshots(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all listing snapshots, keyed by market code."""
    return {
        market: read_table(spark, data_dir, table)
        for market, table in MARKET_TABLES.items()
    }


def read_latest_listings(
    spark: SparkSession, data_dir: str, required: bool = False
) -> DataFrame:
    """Read (company_name, market) from each market's latest snapshot, keeping duplicates."""

    def read_latest_snapshot(market: str) -> DataFrame:
        snapshot = read_latest_partition(
            spark, data_dir, MARKET_TABLES[market], required
        )
        return snapshot.select("company_name", lit(market).alias("market"))

    a_shares, hong_kong = run_concurrently(spark, read_latest_snapshot, MARKET_TABLES)
    return a_shares.union(hong_kong)


def market_flags() -> list[Column]:
    """Build non-null ``in_a`` and ``in_h`` aggregates, true if any row has that ``market``."""
    market = col("market")
    return [
        bool_or(market.eqNullSafe(code)).alias(f"in_{code}") for code in MARKET_TABLES
    ]


def listed_companies(listings: DataFrame) -> DataFrame:
    """Return one (company_name, in_a, in_h) row per non-null name, to prevent join fan-out."""
    non_null_df = listings.filter(col("company_name").isNotNull())
    return non_null_df.groupBy("company_name").agg(*market_flags())


def read_listed(
    spark: SparkSession, data_dir: str, required: bool = False
) -> DataFrame:
    """Read the latest listings and deduplicate them with :func:`listed_companies`."""
    return listed_companies(read_latest_listings(spark, data_dir, required))


def with_listing_label(
    df: DataFrame,
    companies: DataFrame,
    name_col: str,
    label_col: str,
    unlisted_label: Column,
    hot: HotKeys | None,
) -> DataFrame:
    """Set ``label_col`` according to the markets that list the company in ``name_col``."""
    joined = lookup_join(
        df, companies.withColumnRenamed("company_name", name_col), [name_col], hot=hot
    )
    labelled = joined.withColumn(
        label_col, listing_label(col("in_a"), col("in_h"), unlisted_label)
    )
    return labelled.select(*dict.fromkeys([*df.columns, label_col]))


def collect_market_codes(listings: DataFrame) -> DataFrame:
    """Return each name with a sorted array containing one market code per listing entry.

    The array is built from counts rather than with ``collect_list``.
    """
    code_arrays = (
        array_repeat(lit(market), count_if(col("market") == market).cast("int"))
        for market in MARKET_TABLES
    )
    return listings.groupBy("company_name").agg(concat(*code_arrays).alias("markets"))


def listing_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension table with one row per currently listed company name and its markets."""
    return collect_market_codes(read_latest_listings(spark, data_dir))
