"""Daily event groups, updated incrementally as landed rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from noticemill.plans.results.grouping import (
    CORE_COLUMNS,
    EVENT_GROUPS,
    build_result_rows,
)
from noticemill.sources.keyed import merge_by_key
from noticemill.sources.schemas import BIGINT, INT, TEXT, TEXT_LIST, schema_of
from noticemill.sources.tables import stream_table
from noticemill.sources.versioned import VersionedTable
from noticemill.sources.warehouse import resolve_output_dir
from noticemill.streaming.runner import (
    MicroBatch,
    for_each_batch,
    start,
    table_path,
    with_dates,
)

_GROUPS_SCHEMA = schema_of(
    dt=TEXT,
    event_type=TEXT,
    subject_id=TEXT,
    id=BIGINT,
    event_subject=TEXT,
    stock_name=TEXT,
    news_type=INT,
    url=TEXT_LIST,
    unique_id=TEXT_LIST,
)


def _groups_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, table_path(folder), _GROUPS_SCHEMA, part_by="dt")


def start_results(
    landed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate each micro-batch and merge it into only the affected stored groups.

    The output table serves as the state. Any date can still receive late rows, so Spark's state
    store would have to keep a second copy of every list for every date indefinitely.
    """
    table = _groups_table(landed.sparkSession, folder)

    def merge_groups(changed: DataFrame) -> DataFrame:
        return EVENT_GROUPS.merge(changed).hint("rebalance", "dt")

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            return
        groups = EVENT_GROUPS.of_rows(batch.rows)
        if not table.parts():
            # The first batch contains the whole backlog and the table is empty, so skip the merge.
            batch.commit(table, groups)
            return
        with with_dates(table.spark, groups) as (groups, dates):
            merged = merge_by_key(
                table.read(dates), groups, EVENT_GROUPS.keys, merge_groups
            )
            table.commit(merged, dates, batch=batch.number)

    return start(
        for_each_batch(landed.select(_GROUPS_SCHEMA.names), process_batch),
        folder,
        every,
    )


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the grouped events as of the stream's last commit."""
    return build_result_rows(_groups_table(spark, folder).read()).select(*CORE_COLUMNS)


def stream_event_result(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update daily event groups, with their URLs and sources, from landed rows."""
    folder = f"{resolve_output_dir(spark, out_dir)}/streamed_result"
    start_results(
        stream_table(spark, data_dir, "landed_events"), folder, every
    ).awaitTermination()
    return read_results(spark, folder)
