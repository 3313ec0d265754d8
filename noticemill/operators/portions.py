"""Aggregate and join with bounded partition sizes by scaling the task count with the row count.

Spark sizes tasks by compressed bytes. That is a poor estimate for rows that are exploded first or
that compress well, and a task has to hold every row that it groups or sorts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from noticemill import settings
from noticemill.operators.sizes import fits_broadcast
from noticemill.operators.skew import HotKeys, lookup_join

Step = Callable[[DataFrame], DataFrame]


def estimate_task_count(spark: SparkSession, row_count: int | None) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core."""
    required_tasks = math.ceil((row_count or 0) / settings.TASK_ROWS.of(spark))
    return max(spark.sparkContext.defaultParallelism, required_tasks)


@dataclass(frozen=True)
class PartitionPlan:
    """A plan to partition rows by ``key`` across ``tasks``. ``hot`` keys do not fit in one task."""

    key: str
    tasks: int
    hot: HotKeys

    def apply(self, df: DataFrame, transform: Step) -> DataFrame:
        """Repartition ``df`` and apply ``transform``, which must process each key independently.

        Rows of an unskewed key are co-located, so grouping them needs no further shuffle. Rows of a
        hot key are distributed across all tasks, and Spark merges the partial results.
        """
        unskewed = transform(
            self.hot.light(df, [self.key]).repartition(self.tasks, self.key)
        )
        if not self.hot:
            return unskewed
        skewed = self.hot.heavy(df, [self.key])
        repartitioned = skewed.repartition(
            self.tasks, *df.columns, spark_partition_id()
        )
        return unskewed.unionByName(transform(repartitioned))

    def join(self, df: DataFrame, lookup: DataFrame, spread_by: str) -> DataFrame:
        """Inner join ``lookup`` using this plan, which also bounds a downstream aggregation."""
        return lookup_join(
            df,
            lookup,
            [self.key],
            "inner",
            hot=self.hot,
            spread_by=spread_by,
            tasks=self.tasks,
        )


def plan_partitions(df: DataFrame, key: str, load: Column) -> PartitionPlan:
    """Build a partition plan for ``df``, which should be cheap to scan.

    ``load`` is an aggregate expression giving the number of rows a task must hold for one key.
    """
    spark = df.sparkSession
    key_loads = df.groupBy(xxhash64(key).alias("hash")).agg(load.alias("load"))
    num_splits = ceil(col("load") / settings.TASK_ROWS.of(spark))
    # Each hot key fills more than one task, so there are fewer hot keys than tasks.
    hot_keys_agg = collect_list(when(num_splits > 1, struct("hash", num_splits)))
    total_load, hot_keys = key_loads.agg(F.sum("load"), hot_keys_agg).first()
    return PartitionPlan(
        key, estimate_task_count(spark, total_load), HotKeys(dict(hot_keys))
    )


def bounded_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to ``lookup``, deriving the task count from its row count."""
    return lookup_join(
        df, lookup, [key], how, tasks=estimate_task_count(df.sparkSession, df.count())
    )


def join_by_size(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast a materialized, flat ``lookup`` if it fits, otherwise use :func:`bounded_join`."""
    if fits_broadcast(lookup):
        return lookup_join(df, broadcast(lookup), [key], how, hot=HotKeys({}))
    return bounded_join(df, lookup, key, how)
