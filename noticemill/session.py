"""Build a SparkSession with the settings the jobs are tuned for, and run steps concurrently."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation enabled, codegen requests class files from the session over the network.
    "spark.sql.artifact.isolation.enabled": "false",
    # Loops and reruns use more generated classes than Spark's default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Applied only to keys that the cluster configuration does not set.
_SQL_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires here, so store it on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def persistent_catalog_settings(metastore: str) -> dict[str, str]:
    """Return the Spark settings for a catalog that persists across processes.

    ``metastore`` is either ``hive`` to use the cluster's configured metastore, or a local directory
    for an embedded Derby metastore, which only one process can use at a time.
    """
    hive_settings = {"spark.sql.catalogImplementation": "hive"}
    if metastore == "hive":
        return hive_settings
    catalog_dir = Path(metastore).resolve()
    return hive_settings | {
        "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:{catalog_dir}/metastore;create=true",
        "spark.sql.warehouse.dir": (catalog_dir / "warehouse").as_uri(),
    }


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources are left to ``spark-submit``."""
    startup_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Outcome], items: Collection[Item]
) -> list[Outcome]:
    """Apply ``func`` to a few items, one thread each, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
