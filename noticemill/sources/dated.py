"""Tables partitioned into ``dt=yyyyMMdd`` folders and overwritten by partition."""

import hashlib
import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructType

from noticemill import settings
from noticemill.sources import files

_PARTITION_GLOB = "dt=" + "[0-9]" * 8


class TransientCatalogWarning(UserWarning):
    """Tables are being registered in an in-memory catalog that is lost when the process exits."""


def resolve_catalog_name(spark: SparkSession, table: str, path: str) -> str:
    """Qualify the table name with the configured database, or else append a hash of its path."""
    if database := settings.CATALOG_DATABASE.of(spark):
        return f"{database}.{table}"
    return f"{table}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def list_catalog_dates(spark: SparkSession, name: str) -> list[str]:
    """Return the sorted registered dts, or [] if the table is missing or not partitioned by dt."""
    if not spark.catalog.tableExists(name):
        return []
    if [
        column.name for column in spark.catalog.listColumns(name) if column.isPartition
    ] != ["dt"]:
        return []
    partitions_df = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": name})
    return sorted(row.partition.removeprefix("dt=") for row in partitions_df.collect())


class DatePartitionedTable:
    """A Parquet table partitioned by dt, registered in the catalog if ``name`` is given."""

    file_format = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        name: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.name = name

    def dates(self) -> list[str]:
        """Return the sorted dates that have a partition folder."""
        return self._dates_matching(_PARTITION_GLOB)

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the given dates (all by default), listing only their partition folders."""
        return self._decode(self._load(self.dates() if dates is None else dates))

    def replace_date(self, dt: str, df: DataFrame) -> None:
        """Overwrite one date partition with ``df``. An empty DataFrame clears the partition."""
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        # A literal partition value lets the writer skip the sort and stream the rows.
        self._overwrite(observed_df.withColumn("dt", lit(dt)))
        if not observation.get["rows"]:
            self.clear_date(dt)
        self._publish([dt])

    def replace_dates(self, df: DataFrame) -> list[str]:
        """Overwrite every date partition present in ``df`` and return those dates.

        There is no shuffle: each task writes one file per date it holds. If an earlier shuffle has
        spread many dates across the tasks, rebalance by dt first.
        """
        observation = Observation()
        self._overwrite(df.observe(observation, collect_set("dt").alias("dates")))
        dates = sorted(observation.get["dates"])
        self._publish(dates)
        return dates

    def clear_date(self, dt: str) -> None:
        """Remove all rows from a date partition."""
        empty_df = self._encode(
            self.spark.createDataFrame([], self.schema).limit(0)
        ).drop("dt")
        empty_df.write.format(self.file_format).mode("overwrite").save(self._folder(dt))

    def register(self, dates: Iterable[str] | None = None) -> None:
        """Register the table and given partitions (all by default) in the catalog. Idempotent."""
        self._prepare_catalog()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self._stored_schema().toDDL()}) "
            f"USING {self.file_format} PARTITIONED BY (dt) LOCATION :path",
            {"name": self.name, "path": self.path},
        )
        dates = self.dates() if dates is None else dates
        if partitions := [f"PARTITION (dt = '{dt}')" for dt in dates]:
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {' '.join(partitions)}",
                {"name": self.name},
            )

    def registered_dates(self) -> list[str]:
        """Return the sorted dates registered in the catalog."""
        return list_catalog_dates(self.spark, self.name) if self.name else []

    def _prepare_catalog(self) -> None:
        if self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            warnings.warn(
                "tables and partitions are registered only until this process ends; "
                "name a lasting catalog with --catalog or spark.sql.catalogImplementation=hive",
                TransientCatalogWarning,
            )
        if database := self.name.rpartition(".")[0]:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
            )
        if database and self.spark.catalog.tableExists(self.name):
            metadata_df = self.spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name}
            )
            location_row = metadata_df.filter(col("col_name") == "Location").first()
            if not location_row or location_row.data_type != files.qualify_path(
                self.spark, self.path
            ):
                raise FileExistsError(
                    f"{self.name} is registered, but not for {self.path}"
                )

    def _load(self, dates: Iterable[str]) -> DataFrame:
        folders = [self._folder(dt) for dt in dates]
        if not folders:
            return self.spark.createDataFrame([], self._stored_schema()).limit(0)
        reader = self.spark.read.format(self.file_format).schema(self._stored_schema())
        return reader.option("basePath", self.path).load(folders)

    def _overwrite(self, df: DataFrame) -> None:
        """Use dynamic partition overwrite, which stages output so a failed write changes nothing."""
        (
            self._encode(df)
            .write.format(self.file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt")
            .save(self.path)
        )

    def _publish(self, dates: list[str]) -> None:
        if self.name:
            self.register(dates)

    def _dates_matching(self, pattern: str) -> list[str]:
        paths = files.find(self.spark, self.path, pattern)
        return [path.split("/")[0].removeprefix("dt=") for path in paths]

    def _folder(self, dt: str) -> str:
        return f"{self.path}/dt={dt}"

    def _stored_schema(self) -> StructType:
        return self.schema

    def _encode(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names)

    def _decode(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(self.schema.names)


def overwrite_date_partitions(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the dates present in ``df`` in the Parquet table at ``path`` and read them back."""
    table = DatePartitionedTable(df.sparkSession, path, df.schema)
    return table.read(table.replace_dates(df))
