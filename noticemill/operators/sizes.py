"""Size-based heuristics for broadcasting and repartitioning DataFrames."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit, octet_length

from noticemill import settings

# Fixed size of each field in a row, excluding string data.
_FIELD_BYTES = 8
_FILE_SOURCE_NODE = "LogicalRelation"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(df: DataFrame) -> float:
    """Return the input file size from plan statistics, or infinity for any non-file source."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        (
            int(source.stats().sizeInBytes())
            if source.nodeName() == _FILE_SOURCE_NODE
            else math.inf
        )
        for source in sources
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input is too small to justify running a Spark job to profile it."""
    return input_bytes(df) < settings.SMALL_INPUT_BYTES.of(df.sparkSession)


def total_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of a DataFrame with a flat schema.

    Compressed file size is a poor proxy for this.
    """
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    lengths = (coalesce(F.sum(octet_length(name)), lit(0)) for name in string_columns)
    return sum(lengths, count("*") * len(df.columns) * _FIELD_BYTES)


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits the broadcast threshold, computing its size if not provided."""
    size = df.agg(total_bytes(df)).first()[0] if size_bytes is None else size_bytes
    return size <= settings.BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the threshold. ``df`` should be cheap to scan."""
    return broadcast(df) if fits_broadcast(df) else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive processing if the input is too small to use every core.

    Larger inputs are returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    too_few_splits = input_bytes(df) < cores * settings.SMALL_INPUT_BYTES.of(spark)
    return df.repartition(cores) if too_few_splits else df
