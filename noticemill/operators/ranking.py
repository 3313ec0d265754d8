"""Ranks and running totals within groups, without sorting a skewed group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, spark_partition_id

from noticemill.operators.skew import HotKeys, find_hot_keys, null_safe_join
from noticemill.sources.scratch import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"
_OFFSET = "_offset"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``rk``.

    Spark reduces every partition to ``limit`` rows per group before the shuffle, as long as
    ``limit`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rk", rank).filter(col("rk") <= limit)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``position`` (the 1-based row number within the group) and ``group_size``.

    Ties are broken arbitrarily. Unskewed groups use an ordinary window, and skewed groups use
    :func:`sliced_running_total`.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    window = Window.partitionBy(*keys)
    unskewed = hot.light(df, keys).withColumns(
        {
            "position": row_number().over(window.orderBy(*order_by)).cast("bigint"),
            "group_size": count("*").over(window),
        }
    )
    if not hot:
        return unskewed
    return unskewed.unionByName(
        sliced_running_total(hot.heavy(df, keys), keys, order_by, lit(1))
    )


def sliced_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, weight: Column
) -> DataFrame:
    """Add each group's inclusive running weight as ``position`` and its total as ``group_size``.

    Range partitioning splits the groups into ordered, evenly sized slices. Each slice is summed
    independently, then offset by the total weight of the preceding slices. The slices are
    materialized because range partitioning picks new boundaries each time it is planned.
    """
    sliced = materialize(
        df.withColumn(_SLICE, spark_partition_id())
        .repartitionByRange(*keys, *order_by, _SLICE)
        .withColumn(_SLICE, spark_partition_id()),
        "slices",
    )
    window = Window.partitionBy(*keys)
    offsets = (
        sliced.groupBy(*keys, _SLICE)
        .agg(F.sum(weight).alias("weight"))
        .select(
            *keys,
            _SLICE,
            (F.sum("weight").over(window.orderBy(_SLICE)) - col("weight")).alias(
                _OFFSET
            ),
            F.sum("weight").over(window).alias("group_size"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = sliced.withColumn("position", F.sum(weight).over(running_window))
    # The join reuses the window's partitioning, so only the offsets are shuffled.
    joined = null_safe_join(local_totals, offsets, [*keys, _SLICE], "inner")
    return joined.withColumn("position", col("position") + col(_OFFSET)).drop(
        _SLICE, _OFFSET
    )
