"""Count or re-import the records of previously delivered exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, get, size, when

from noticemill.functions.csv_text import split_csv_fields, unquote_csv_field
from noticemill.functions.text import parse_list
from noticemill.operators.projection import with_columns_no_pushdown
from noticemill.plans.results.export import build_manifest
from noticemill.plans.results.grouping import CORE_COLUMNS
from noticemill.sources.dated import overwrite_date_partitions
from noticemill.sources.exports import read_export_records
from noticemill.sources.schemas import EXPORT_HEADERS, RESULT_ARRAY_COLUMNS
from noticemill.sources.warehouse import Warehouse, resolve_output_dir


def _split_fields(records: DataFrame) -> DataFrame:
    """Add a ``fields`` array and a ``skipped`` flag to each record; null for file marker rows."""
    has_extra_fields = when(
        col("record").isNotNull(), size("fields") > len(EXPORT_HEADERS)
    )
    return with_columns_no_pushdown(
        records, fields=split_csv_fields("record")
    ).withColumn("skipped", has_extra_fields)


def count_records(records: DataFrame) -> DataFrame:
    """Build each date's manifest, skipping records with too many fields but not too few."""
    is_skipped = col("skipped")
    counts = (
        _split_fields(records)
        .groupBy("dt")
        .agg(
            count_if(is_skipped.isNull()).alias("file_count"),
            count_if(~is_skipped).alias("row_count"),
            count_if(is_skipped).alias("skipped_count"),
        )
    )
    return build_manifest(counts)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse non-skipped records into event rows, with arrays restored and empty fields as null."""

    def extract_field(name: str) -> Column:
        return unquote_csv_field(get("fields", list(EXPORT_HEADERS).index(name))).alias(
            name
        )

    export_columns = (extract_field(name) for name in CORE_COLUMNS if name != "dt")
    parsed = (
        _split_fields(records)
        .filter(~col("skipped"))
        .select("file_id", "dt", *export_columns)
    )
    return parsed.withColumns(
        {name: parse_list(col(name)) for name in RESULT_ARRAY_COLUMNS}
    )


def export_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the records in the delivered exports and write each date's manifest."""
    manifests = Warehouse.under(spark, out_dir).manifests
    manifest_rows = count_records(read_export_records(spark, data_dir))
    return manifests.read(manifests.replace_dates(manifest_rows))


def export_reimport(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered exports back into a typed table partitioned by date."""
    events = parse_records(read_export_records(spark, data_dir))
    return overwrite_date_partitions(
        events, f"{resolve_output_dir(spark, out_dir)}/reimported_events"
    )
