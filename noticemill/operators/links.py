"""Partition and cache directed edges for reuse in iterative graph algorithms."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline, struct

from noticemill.operators.sizes import is_small, shuffle_partitions
from noticemill.operators.skew import SALT, find_hot_keys


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return every (src, dst) edge together with its reverse."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return links.select(inline(array(struct("src", "dst"), reversed_edge)))


@contextmanager
def following(links: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that propagates rows along the outgoing (src, dst) edges of their ``node``.

    Unless the edge table is small, it is partitioned and sorted by source and then cached, so each
    call shuffles only the propagated rows. Edges of high-degree nodes are salted across all tasks.
    ``links`` should be materialized, as Spark recomputes lost cache partitions from it.
    """
    hot_keys = find_hot_keys(links, ["src"])
    join_keys = ["src", SALT] if hot_keys else ["src"]
    if hot_keys:
        links = links.withColumn(SALT, hot_keys.scatter(["src"], by="dst"))
    if not is_small(links):
        partitions = shuffle_partitions(links.sparkSession)
        links = (
            links.repartition(partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )

    def propagate(df: DataFrame) -> DataFrame:
        messages = df.withColumnRenamed("node", "src")
        if hot_keys:
            messages = messages.withColumn(SALT, explode(hot_keys.salts(["src"])))
        return (
            links.join(messages, join_keys)
            .drop(*join_keys)
            .withColumnRenamed("dst", "node")
        )

    try:
        yield propagate
    finally:
        links.unpersist()
