"""Partition rows into balanced, date-ordered slices, each grouped, joined and written by one task.

Range partitioning produces the same layout, but it chooses its own boundaries, so a second table
cannot be co-partitioned with the first.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, pmod, xxhash64

from noticemill import settings
from noticemill.operators.portions import estimate_task_count
from noticemill.operators.sizes import shuffle_partitions
from noticemill.operators.skew import null_safe_join

SLICE = "_slice"


@dataclass(frozen=True)
class DateSlices:
    """A partitioning in which low-volume dates share a slice and high-volume dates span several.

    Rows with the same date and ``keys`` go to the same slice. ``dates`` holds each dt's row count
    (``_rows``) and the cumulative count in date order (``_end``). With one row per date, it stays
    small.
    """

    keys: Sequence[str]
    dates: DataFrame
    tasks: int
    task_rows: int

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column with each row's slice ID."""
        offset = col("_end") - 1 - pmod(xxhash64(*self.keys), col("_rows"))
        joined = null_safe_join(df, broadcast(self.dates), ["dt"], "left")
        return joined.select(
            *df.columns, (offset / self.task_rows).cast("int").alias(SLICE)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by ``SLICE`` so groupings and joins whose keys include it need no shuffle."""
        return df.repartitionById(self.tasks, SLICE)


def plan_date_slices(df: DataFrame, keys: Sequence[str]) -> DateSlices:
    """Compute the date slices for ``df``, which should be cheap to scan.

    A task that both groups and joins holds its rows twice, so there are two slices per shuffle
    partition. There are fewer if they would be tiny, and more if they would be too large.
    """
    spark = df.sparkSession
    dates = df.groupBy("dt").agg(count("*").alias("_rows")).toArrow().sort_by("dt")
    dates = dates.append_column("_end", pc.cumulative_sum(dates["_rows"]))
    num_rows = sum(dates["_rows"].to_pylist())
    max_useful_tasks = math.ceil(num_rows / settings.HOT_KEY_ROWS.of(spark))
    tasks = max(
        min(2 * shuffle_partitions(spark), max_useful_tasks),
        estimate_task_count(spark, num_rows),
    )
    return DateSlices(keys, spark.createDataFrame(dates), tasks, num_rows // tasks + 1)
