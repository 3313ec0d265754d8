"""Rank each company's records: active records first, then by most recent publication date.

Publication dates are compared as raw strings, which sorts ISO dates correctly. The ranking can
optionally parse them instead, for inputs with mixed date formats.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, nullif, struct

from noticemill.functions.records import parse_date, is_active
from noticemill.functions.text import all_non_empty
from noticemill.operators.ranking import number_rows
from noticemill.operators.sizes import shuffle_partitions
from noticemill.sources.csv_files import read_csv, write_csv
from noticemill.sources.keyed import KeyedTable
from noticemill.sources.scratch import stage
from noticemill.sources.tables import read_table
from noticemill.sources.warehouse import resolve_output_dir

RECORD_COLUMNS = ["qiye_id", "qiye_status", "pub_date", "score"]


def rank_records(records: DataFrame, parse_dates: bool = False) -> DataFrame:
    """Add ``rk``, each record's row number within its company. Empty strings become null."""
    cleaned = records.select(
        [nullif(name, lit("")).alias(name) for name in RECORD_COLUMNS]
    )
    pub_date = parse_date("pub_date") if parse_dates else col("pub_date")
    # Precompute the sort keys; sorting on expressions would re-evaluate them for every comparison.
    with_sort_keys = cleaned.withColumns(
        {"is_live": is_active(), "published": pub_date}
    )
    ranked = number_rows(
        with_sort_keys, ["qiye_id"], [desc("is_live"), desc_nulls_last("published")]
    )
    return ranked.select(*RECORD_COLUMNS, col("position").alias("rk"))


def rank_csv(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    single_file: bool = True,
    parse_dates: bool = False,
) -> DataFrame:
    """Rank records from CSV files with headers, write to a new ``target`` directory and read back."""
    # Stage the input to parse the CSV once; the ranking samples and scans a splittable, prunable copy.
    staged = stage(read_csv(spark, source).select(RECORD_COLUMNS), "records")
    line_breaks = write_csv(rank_records(staged.rows, parse_dates), target, single_file)
    staged.discard()
    output = read_csv(spark, target, [*RECORD_COLUMNS, "rk"], line_breaks)
    return output.withColumn("rk", col("rk").cast("int"))


def top_records(records: DataFrame) -> DataFrame:
    """Return each company's top-ranked record with ``is_live``, breaking ties by status and score."""
    top_record = F.max(
        struct(is_active().alias("is_live"), "pub_date", "qiye_status", "score")
    )
    by_company = records.filter(all_non_empty("qiye_id")).groupBy("qiye_id")
    return by_company.agg(top_record.alias("best")).select("qiye_id", "best.*")


class TopRecordsTable:
    """A persisted table of each company's top-ranked record, updated incrementally."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = ", ".join(f"{name} string" for name in RECORD_COLUMNS)
        schema = f"{columns}, is_live boolean"
        self.table = KeyedTable(
            spark, path, schema, ["qiye_id"], shuffle_partitions(spark)
        )

    def read(self) -> DataFrame:
        """Read the current top-ranked record for each company."""
        return self.table.read()

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, inserting new companies and replacing lower-ranked records.

        Status and score break ties, so the top record is a plain maximum. This makes the merge
        idempotent and independent of batch order.
        """
        self.table.upsert(top_records(batch), top_records)


def company_best_record_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of score records into the table of each company's top-ranked record."""
    table = TopRecordsTable(spark, f"{resolve_output_dir(spark, out_dir)}/best_records")
    table.merge(read_table(spark, data_dir, "company_scores"))
    return table.read()
