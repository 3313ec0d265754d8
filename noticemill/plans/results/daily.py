"""The end-to-end daily job, from the source tables to the export manifest."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from noticemill.functions.dates import format_dt
from noticemill.plans.ingest.pull import DEFAULT_RUN_DATE, land_run_date
from noticemill.plans.listings.lists import read_listed
from noticemill.plans.results.export import build_manifest, write_export
from noticemill.plans.results.grouping import CORE_COLUMNS, group_events
from noticemill.plans.results.table import label_subjects
from noticemill.sources.scratch import stage
from noticemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def deliver_day(
    run_date: date,
    listed: DataFrame,
    warehouse: Warehouse,
    *,
    single_file: bool = True,
    export_listing_labels: bool = False,
) -> int:
    """Group, label, store and export one landed run date; return the number of exported events.

    Every stage overwrites its own output for the date, so the job is safe to rerun after a failure.
    The manifest is deleted before the export is modified and written once the export is complete,
    so downstream delivery can use it as the completion marker.

    The result table labels companies from the listing tables. The export labels them by their
    announcement's news type, unless ``export_listing_labels`` is set to use the table's labels.
    """
    dt = format_dt(run_date)
    grouped = stage(
        group_events(warehouse.landing.read([dt])), "events", row_count=count("*")
    )
    warehouse.results.replace_date(dt, label_subjects(grouped.rows, listed))

    if dt in warehouse.manifests.dates():
        warehouse.manifests.clear_date(dt)
    export_rows = (
        warehouse.results.read([dt]) if export_listing_labels else grouped.rows
    )
    write_export(export_rows, warehouse.export_folder(dt), single_file)
    grouped.discard()

    row_count = grouped.measured["row_count"]
    counts = listed.sparkSession.range(1, numPartitions=1).select(
        lit(dt).alias("dt"),
        lit(len(warehouse.export_files(dt))).alias("file_count"),
        lit(row_count).alias("row_count"),
        lit(0).alias("skipped_count"),
    )
    warehouse.manifests.replace_date(dt, build_manifest(counts))
    log.info("exported %d events for %s", row_count, dt)
    return row_count


def daily_announcement_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run the daily job for one date and return the result partition it wrote."""
    warehouse = Warehouse.under(spark, out_dir)
    listed = read_listed(spark, data_dir, required=True)
    land_run_date(warehouse.landing, data_dir, run_date)
    deliver_day(run_date, listed, warehouse)
    return warehouse.results.read([format_dt(run_date)]).select(*CORE_COLUMNS)
