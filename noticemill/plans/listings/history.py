"""Build each company name's listing periods (SCD Type 2) from full listing snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    lit,
    max_by,
    posexplode,
    sort_array,
    try_element_at,
    when,
)

from noticemill.plans.listings.lists import read_snapshots
from noticemill.sources.schemas import INT, TEXT, TEXT_LIST, schema_of
from noticemill.sources.tables import collect_dates
from noticemill.sources.versioned import VersionedTable
from noticemill.sources.warehouse import resolve_output_dir

_PERIODS_SCHEMA = schema_of(
    market=TEXT, company_name=TEXT, valid_from=TEXT, valid_to=TEXT, snapshot_count=INT
)


def listing_periods(
    market: str, listings: DataFrame, snapshot_dates: list[str]
) -> DataFrame:
    """Collapse each name's consecutive snapshots into periods. ``snapshot_dates`` must be sorted.

    ``valid_to`` is the first snapshot without the name, or null if the period is still open.
    """
    date_array = lit(snapshot_dates).cast(TEXT_LIST)
    appearances = (
        listings.filter(
            col("dt").isin(snapshot_dates) & col("company_name").isNotNull()
        )
        .groupBy("company_name")
        .agg(
            collect_set(array_position(date_array, col("dt")).cast("int")).alias(
                "numbers"
            )
        )
        .select(
            "company_name",
            posexplode(sort_array("numbers")).alias("appearance", "number"),
        )
    )
    # Gaps and islands: both indices rise together within a period, so their difference is its key.
    periods = appearances.groupBy(
        "company_name", col("number") - col("appearance")
    ).agg(
        element_at(date_array, F.min("number")).alias("valid_from"),
        try_element_at(date_array, F.max("number") + 1).alias("valid_to"),
        count("*").cast("int").alias("snapshot_count"),
    )
    return periods.withColumn("market", lit(market)).select(_PERIODS_SCHEMA.names)


def _merge_periods(
    existing_df: DataFrame, new_df: DataFrame, first_new_dt: str
) -> DataFrame:
    """Merge new periods into the existing ones.

    An open period is extended if a new one starts on ``first_new_dt``, and otherwise closed on
    that date.
    """
    closed_df = existing_df.withColumns(
        {
            "period": when(col("valid_to").isNull(), first_new_dt).otherwise(
                col("valid_from")
            ),
            "valid_to": coalesce("valid_to", lit(first_new_dt)),
        }
    )
    return (
        closed_df.unionByName(new_df.withColumn("period", col("valid_from")))
        .groupBy("market", "company_name", "period")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("snapshot_count").cast("int").alias("snapshot_count"),
        )
    )


class ListingHistory:
    """Persisted listing periods for all markets, updated incrementally from new snapshots."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _PERIODS_SCHEMA, part_by="market")

    def read(self) -> DataFrame:
        """Read all listing periods."""
        return self.table.read()

    def snapshots(self, market: str) -> list[str]:
        """Return the snapshot dates already applied for ``market``, in ascending order."""
        return self.table.version.notes.get(market, [])

    def apply(self, market: str, listings: DataFrame) -> None:
        """Close, extend and open periods using the new snapshots in ``listings``."""
        applied_dates = self.snapshots(market)
        new_dates = collect_dates(listings, besides=applied_dates)
        if not new_dates:
            return
        periods = listing_periods(market, listings, new_dates)
        if applied_dates:
            if new_dates[0] < applied_dates[-1]:
                raise ValueError(
                    f"snapshot {new_dates[0]} of {market} is older than {applied_dates[-1]}"
                )
            periods = _merge_periods(self.table.read([market]), periods, new_dates[0])
        self.table.commit(periods, [market], **{market: applied_dates + new_dates})


def listing_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return the periods during which each company was listed on each market.

    Only snapshots added since the last run are read, all in a single pass.
    """
    history = ListingHistory(
        spark, f"{resolve_output_dir(spark, out_dir)}/listing_history"
    )
    for market, listings in read_snapshots(spark, data_dir).items():
        history.apply(market, listings)
    return history.read()
