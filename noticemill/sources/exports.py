"""Read the records of delivered exports from a table of file contents or from the CSV files.

Both sources yield (file_id, dt, record) with one row per record after the header, plus one
placeholder row per file with a null record, so that files without records are still represented.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    posexplode_outer,
    split,
    when,
    xxhash64,
)

from noticemill.functions.csv_text import split_csv_records
from noticemill.operators.sizes import repartition_if_small
from noticemill.sources.csv_records import read_records
from noticemill.sources.tables import table_exists, read_table
from noticemill.sources.warehouse import EXPORTS_FOLDER


def read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the ``export_files`` table, falling back to the daily job's exports."""
    if table_exists(spark, data_dir, "export_files"):
        return split_export_texts(
            repartition_if_small(read_table(spark, data_dir, "export_files"))
        )
    return read_export_files(spark, f"{data_dir}/{EXPORTS_FOLDER}")


def split_export_texts(export_files: DataFrame) -> DataFrame:
    """Explode (file_id, dt, csv_text) rows, each containing a whole file, into records."""
    numbered_records = posexplode_outer(split_csv_records("csv_text")).alias(
        "number", "record"
    )
    data_record = when(col("number") > 0, col("record")).alias("record")
    return export_files.select("file_id", "dt", numbered_records).select(
        "file_id", "dt", data_record
    )


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the CSV files in each date subfolder, splitting each file across tasks."""
    pattern, file = f"{folder}/*/*.csv", col("file")
    files_df = spark.read.format("binaryFile").load(pattern)
    records = read_records(spark, pattern).filter(col("number") > 0)
    placeholders = files_df.select(col("_metadata.file_path").alias("file"))
    return records.unionByName(placeholders, allowMissingColumns=True).select(
        xxhash64(file).alias("file_id"),
        element_at(split(file, "/"), -2).alias("dt"),
        "record",
    )
