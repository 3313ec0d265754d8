"""Helpers for starting streaming queries and committing their micro-batches exactly once.

A stream's folder contains its ``table`` and its ``checkpoint``, which must stay together.
Restarting with the same folder resumes the query; starting from scratch requires a new folder.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from noticemill.operators.skew import null_safe_join
from noticemill.sources import files
from noticemill.sources.scratch import stage
from noticemill.sources.versioned import VersionedTable


def table_path(folder: str) -> str:
    """Return the path of a stream's output table."""
    return f"{folder}/table"


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"5 minutes"``, or availableNow if None."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def pin_setting(spark: SparkSession, folder: str, name: str, value: list[str]) -> None:
    """Persist a setting that a stream's state depends on, and raise if it differs on restart."""
    path = f"{folder}/{name}.json"
    if not files.exists(spark, path):
        files.write_text_atomically(spark, path, json.dumps(value))
    elif json.loads(files.read_text(spark, path)) != value:
        raise ValueError(
            f"{folder} was started with other {name}; start again in a new folder"
        )


@dataclass(frozen=True)
class MicroBatch:
    """The rows and batch ID of one micro-batch."""

    rows: DataFrame
    number: int

    def is_new_to(self, table: VersionedTable) -> bool:
        """Return False if this batch is already committed to the table (a replay after restart)."""
        return self.number > table.version.notes.get("batch", -1)

    def commit(
        self,
        table: VersionedTable,
        rows: DataFrame,
        overwrite_partitions: Sequence[str] = (),
    ) -> None:
        """Commit rows together with this batch's ID, rebalancing by date to avoid small files."""
        table.commit(
            rows.hint("rebalance", "dt"), overwrite_partitions, batch=self.number
        )


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch."""
    return stream.writeStream.foreachBatch(
        lambda rows, batch_id: process_batch(MicroBatch(rows, batch_id))
    )


@contextmanager
def with_dates(
    spark: SparkSession, rows: DataFrame
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Materialize a batch's rows once and yield them with their distinct dt values.

    The rows are read back through ``spark`` because adaptive query execution is disabled in a
    stateful stream's own session.
    """
    staged = stage(rows, "batch", dates=collect_set("dt"))
    try:
        yield spark.read.schema(rows.schema).parquet(staged.path), sorted(
            staged.measured["dates"]
        )
    finally:
        staged.discard()


def upsert_updates(
    aggregated: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Return a writer that upserts an aggregation's changed rows, rewriting only their partitions."""

    def process_batch(batch: MicroBatch) -> None:
        # Replayed batches must still be evaluated, because that is what updates the state store.
        with with_dates(table.spark, batch.rows) as (updates, dates):
            if dates and batch.is_new_to(table):
                unchanged = null_safe_join(table.read(dates), updates, keys, "anti")
                batch.commit(table, unchanged.unionByName(updates), dates)

    return for_each_batch(aggregated, process_batch).outputMode("update")
