"""Read the input tables with their declared schemas.

``data_dir`` specifies their location:

* ``catalog:<database>``: a catalog database containing each input as a table or view.
* A folder containing each input as ``<name>.parquet`` (a file or folder, optionally partitioned by
  dt) or else as ``<name>.csv`` with a header. If the daily job has written to the same folder, its
  landing table is the fallback for a missing ``landed_events`` or ``landing_lines``.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from noticemill import settings
from noticemill.functions.dates import max_dt
from noticemill.sources import files
from noticemill.sources.csv_files import read_csv
from noticemill.sources.dated import DatePartitionedTable, list_catalog_dates
from noticemill.sources.landing import LandingTable
from noticemill.sources.schemas import INPUT_TABLES
from noticemill.sources.warehouse import LANDING_FOLDER

_CATALOG_PREFIX = "catalog:"
_LANDING_READERS = {
    "landed_events": LandingTable.read,
    "landing_lines": LandingTable.lines,
}


class NoPartitionError(LookupError):
    """Raised when a required table has no non-empty dt partition."""

    def __init__(self, table: str) -> None:
        super().__init__(f"{table} has no dt partition with rows")


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists in the catalog or as Parquet, ignoring fallbacks."""
    if table := _resolve_catalog_table(data_dir, name):
        return spark.catalog.tableExists(table)
    return files.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if table := _resolve_catalog_table(data_dir, name):
        return _conform_to_schema(spark.table(table), name)
    if landing := _get_landing_fallback(spark, data_dir, name):
        return _LANDING_READERS[name](landing)
    if not table_exists(spark, data_dir, name) and files.exists(
        spark, f"{data_dir}/{name}.csv"
    ):
        return _conform_to_schema(read_csv(spark, f"{data_dir}/{name}.csv"), name)
    schema = INPUT_TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(schema.names)
    )


def read_afresh(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, first refreshing the catalog's cached file listing if applicable."""
    if table := _resolve_catalog_table(data_dir, name):
        spark.catalog.refreshTable(table)
    return read_table(spark, data_dir, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.STREAM_BATCH_BYTES.of(spark)
    )
    if table := _resolve_catalog_table(data_dir, name):
        return _conform_to_schema(reader.table(table), name)
    path = table_path(data_dir, name)
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return _conform_to_schema(reader.schema(INPUT_TABLES[name]).parquet(path), name)


def collect_dates(df: DataFrame, besides: Collection[str] = ()) -> list[str]:
    """Collect the sorted distinct dt values. The result is small, at most one value per day.

    Partitions listed in ``besides`` are excluded and not read.
    """
    filtered_df = df.filter(~col("dt").isin(list(besides))) if besides else df
    return sorted(row.dt for row in filtered_df.select("dt").distinct().collect())


def get_latest_dt(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return a table's latest dt, or None if it is empty. Lists partitions to avoid a full scan."""
    return _resolve_latest_partition(spark, data_dir, name)[0]


def read_latest_partition(
    spark: SparkSession, data_dir: str, name: str, required: bool = False
) -> DataFrame:
    """Read a table's latest dt partition. An empty table raises only if ``required`` is set."""
    dt, df = _resolve_latest_partition(spark, data_dir, name)
    if dt is None and required:
        raise NoPartitionError(f"{name} in {data_dir}")
    return df.filter(col("dt") == dt)


def _resolve_latest_partition(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str | None, DataFrame]:
    """Return the latest dt and a DataFrame covering it, without listing older partitions' files."""
    table = _resolve_catalog_table(data_dir, name)
    if not table:
        partitioned_table = DatePartitionedTable(
            spark, table_path(data_dir, name), INPUT_TABLES[name]
        )
        if name == "landed_events":
            partitioned_table = (
                _get_landing_fallback(spark, data_dir, name) or partitioned_table
            )
        for dt in reversed(partitioned_table.dates()):
            if not (df := partitioned_table.read([dt])).isEmpty():
                return dt, df
    df = read_table(spark, data_dir, name)
    if partitions := table and list_catalog_dates(spark, table):
        non_empty_dates = (
            dt
            for dt in reversed(partitions)
            if not df.filter(col("dt") == dt).isEmpty()
        )
        return next(non_empty_dates, None), df
    return df.agg(max_dt(col("dt"))).first()[0], df


def _resolve_catalog_table(data_dir: str, name: str) -> str | None:
    location = str(data_dir)
    return (
        f"{location.removeprefix(_CATALOG_PREFIX)}.{name}"
        if location.startswith(_CATALOG_PREFIX)
        else None
    )


def _get_landing_fallback(
    spark: SparkSession, data_dir: str, name: str
) -> LandingTable | None:
    if name not in _LANDING_READERS or table_exists(spark, data_dir, name):
        return None
    folder = f"{data_dir}/{LANDING_FOLDER}"
    return LandingTable(spark, folder) if files.exists(spark, folder) else None


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns and cast mismatched types. Invalid values become null."""
    schema = INPUT_TABLES[name]
    selected_df = df.select(schema.names)
    casts = {
        expected.name: col(expected.name).try_cast(expected.dataType)
        for expected, actual in zip(schema, selected_df.schema)
        if expected.dataType != actual.dataType
    }
    return selected_df.withColumns(casts) if casts else selected_df
