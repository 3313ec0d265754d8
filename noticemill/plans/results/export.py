"""The daily CSV export for business users and its delivery notification."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from noticemill.functions.dates import format_dt
from noticemill.functions.text import format_list
from noticemill.plans.results.grouping import group_events
from noticemill.plans.results.table import DEFAULT_RUN_DATE
from noticemill.sources.csv_files import read_csv, write_csv
from noticemill.sources.schemas import (
    EXPORT_HEADERS,
    EXPORT_MANIFEST,
    RESULT_ARRAY_COLUMNS,
)
from noticemill.sources.tables import read_latest_partition
from noticemill.sources.warehouse import Warehouse

# Delivery notification templates: the subject takes the date, the message the record count.
NOTICE_SUBJECT = "%s-公告数据导出"
NOTICE_MESSAGE = "今天的公告数据已导出，共%d条，详情见附件，请查收，谢谢"


def write_export(events: DataFrame, export_dir: str, single_file: bool = True) -> bool:
    """Overwrite a date's export with result rows, and return whether they contain line breaks."""
    columns = [
        (format_list(name) if name in RESULT_ARRAY_COLUMNS else col(name)).alias(header)
        for name, header in EXPORT_HEADERS.items()
    ]
    return write_csv(events.select(columns), export_dir, single_file, mode="overwrite")


def read_export(
    spark: SparkSession, export_dir: str, line_breaks: bool | None = None
) -> DataFrame:
    """Read an export as string columns, renamed to match the result table."""
    return read_csv(spark, export_dir, list(EXPORT_HEADERS.values()), line_breaks).toDF(
        *EXPORT_HEADERS
    )


def build_manifest(counts: DataFrame) -> DataFrame:
    """Build each date's manifest row from its file, row and skipped counts."""
    notice_columns = {
        "subject": format_string(NOTICE_SUBJECT, "dt"),
        "message": format_string(NOTICE_MESSAGE, "row_count"),
    }
    return counts.withColumns(notice_columns).to(EXPORT_MANIFEST)


def event_export_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export the latest landed date's grouped events as one CSV file and read it back."""
    export_dir = Warehouse.under(spark, out_dir).export_folder(format_dt(run_date))
    events = group_events(
        read_latest_partition(spark, data_dir, "landed_events", required=True)
    )
    return read_export(spark, export_dir, line_breaks=write_export(events, export_dir))
