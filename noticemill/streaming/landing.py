"""Append-only streams of source events: landing-table ingestion and deduplication."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from noticemill.operators.skew import skew_join, lookup_join, apply_bloom_filter
from noticemill.plans.ingest.pull import landed_form, stock_announcements
from noticemill.sources.schemas import LANDED_EVENTS
from noticemill.sources.scratch import stage
from noticemill.sources.tables import read_afresh, stream_table
from noticemill.sources.versioned import VersionedTable
from noticemill.sources.warehouse import resolve_output_dir
from noticemill.streaming.runner import MicroBatch, for_each_batch, start, table_path

_DEDUP_KEY = ["news_id", "event_type", "subject_id", "object_id"]
_DEDUP_OUTPUT_COLUMNS = [*_DEDUP_KEY, "auto_inc", "created_at"]

# Special dt partition of the landing table for events whose announcement has not arrived yet.
_PENDING = "waiting"


def _landing_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = f"{LANDED_EVENTS.toDDL()}, news_id string"
    return VersionedTable(spark, table_path(folder), schema, part_by="dt")


def _land_batch(
    table: VersionedTable, events: DataFrame, announcements: DataFrame, **metadata: int
) -> None:
    """Append events that have an announcement and store the rest as pending, in a single commit."""
    staged_events = stage(events.filter(col("news_id").isNotNull()), "events")
    staged_announcements = stage(
        apply_bloom_filter(announcements, staged_events.rows, "news_id"),
        "announcements",
    )
    landed = landed_form(
        skew_join(
            staged_events.rows,
            stock_announcements(staged_announcements.rows),
            ["news_id"],
        )
    )
    known_ids = staged_announcements.rows.select("news_id").distinct()
    unmatched = lookup_join(staged_events.rows, known_ids, ["news_id"], "anti")
    rows = landed.unionByName(
        unmatched.withColumn("dt", lit(_PENDING)), allowMissingColumns=True
    )
    table.commit(rows.hint("rebalance", "dt"), [_PENDING], **metadata)
    staged_events.discard()
    staged_announcements.discard()


def start_landing(
    events: DataFrame,
    load_announcements: Callable[[], DataFrame],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each streamed event to the partition of its announcement's run date.

    ``load_announcements`` is called for every micro-batch to pick up new announcements. Events
    with no announcement stay pending and are retried on every batch and at startup.
    """
    table = _landing_table(events.sparkSession, folder)
    incoming = events.drop("created_at").withColumnRenamed("auto_inc", "id")

    def read_pending() -> DataFrame:
        return table.read([_PENDING]).select(incoming.columns)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            _land_batch(
                table,
                batch.rows.unionByName(read_pending()),
                load_announcements(),
                batch=batch.number,
            )

    if _PENDING in table.parts():
        _land_batch(table, read_pending(), load_announcements())
    return start(for_each_batch(incoming, process_batch), folder, every)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed rows as of the stream's last commit, excluding pending events."""
    table = _landing_table(spark, folder)
    return table.read(set(table.parts()) - {_PENDING}).drop("news_id")


def start_dedup(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each streamed event. Deduplication state never expires."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("row", [np.arange(batch.num_rows)])
            first_rows = indexed.group_by(_DEDUP_KEY, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    valid_events = events.filter(col("news_id").isNotNull()).select(
        _DEDUP_OUTPUT_COLUMNS
    )
    # Streaming deduplication has no map-side step, so deduplicate each Arrow batch before the shuffle.
    deduplicated = valid_events.mapInArrow(
        deduplicate_batches, valid_events.schema
    ).dropDuplicates(_DEDUP_KEY)
    writer = deduplicated.writeStream.format("parquet").option(
        "path", table_path(folder)
    )
    return start(writer, folder, every)


def stream_ingest_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest events as they arrive, so late events still reach the correct date partition."""
    folder = f"{resolve_output_dir(spark, out_dir)}/streamed_landing"
    events = stream_table(spark, data_dir, "announcement_events")
    load_announcements = partial(read_afresh, spark, data_dir, "announcements")
    start_landing(events, load_announcements, folder, every).awaitTermination()
    return read_landed(spark, folder)


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate extracted events, regardless of how far apart the duplicates arrive."""
    folder = f"{resolve_output_dir(spark, out_dir)}/distinct_events"
    events = stream_table(spark, data_dir, "announcement_events")
    start_dedup(events, folder, every).awaitTermination()
    return spark.read.schema(events.select(_DEDUP_OUTPUT_COLUMNS).schema).parquet(
        table_path(folder)
    )
