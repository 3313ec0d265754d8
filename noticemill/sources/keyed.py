"""Tables with one row per key, where upsert cost is roughly proportional to the batch size."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, pmod

from noticemill.operators.sizes import broadcast_if_small, is_small, shuffle_partitions
from noticemill.operators.skew import null_safe_join
from noticemill.sources.scratch import stage
from noticemill.sources.versioned import VersionedTable

Merge = Callable[[DataFrame], DataFrame]

_BUCKET_COLUMN = "bucket"


def merge_by_key(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], merge: Merge
) -> DataFrame:
    """Merge a batch with the stored rows matching its keys. Unmatched rows pass through."""
    batch_keys = batch_df.select(*keys)
    batch_keys = batch_keys if is_small(batch_keys) else broadcast_if_small(batch_keys)
    matched_df, unmatched_df = (
        null_safe_join(stored_df, batch_keys, keys, how) for how in ("semi", "anti")
    )
    return unmatched_df.unionByName(merge(matched_df.unionByName(batch_df)))


class KeyedTable:
    """A table hash-partitioned by key into buckets. The first commit fixes the bucket count."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int,
    ) -> None:
        self.keys = keys
        self.table = VersionedTable(
            spark, path, f"{schema}, {_BUCKET_COLUMN} int", part_by=_BUCKET_COLUMN
        )
        if self.table.parts() and "buckets" not in self.notes():
            raise ValueError(
                f"{path} holds a table without buckets; rebuild it in a new folder"
            )
        self.buckets = self.notes().get("buckets", buckets)

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the current version."""
        return self.table.version.notes

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.table.read().drop(_BUCKET_COLUMN)

    def upsert(self, batch_df: DataFrame, merge: Merge, **metadata: Any) -> None:
        """Upsert a batch already grouped by key, rewriting only the affected buckets."""

        def assign_buckets(grouped_df: DataFrame) -> DataFrame:
            """Add the bucket column. Spark shuffles by the same hash, so no rebalance is needed
            when the bucket count equals the shuffle partition count."""
            bucketed_df = grouped_df.withColumn(
                _BUCKET_COLUMN, pmod(F.hash(*self.keys), self.buckets)
            )
            is_aligned = self.buckets == shuffle_partitions(bucketed_df.sparkSession)
            return (
                bucketed_df
                if is_aligned
                else bucketed_df.hint("rebalance", _BUCKET_COLUMN)
            )

        def merge_and_rebucket(df: DataFrame) -> DataFrame:
            return assign_buckets(merge(df.drop(_BUCKET_COLUMN)))

        if not self.table.parts():
            self.table.commit(
                assign_buckets(batch_df), buckets=self.buckets, **metadata
            )
            return
        staged_batch = stage(
            assign_buckets(batch_df), "batch", buckets=collect_set(_BUCKET_COLUMN)
        )
        affected_buckets = {str(bucket) for bucket in staged_batch.measured["buckets"]}
        merged_df = merge_by_key(
            self.table.read(affected_buckets),
            staged_batch.rows,
            self.keys,
            merge_and_rebucket,
        )
        self.table.commit(merged_df, affected_buckets, **metadata)
        staged_batch.discard()
