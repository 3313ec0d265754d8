"""Read and write spreadsheet-compatible UTF-8 CSV with a header. Round trips are lossless."""

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, get, lit, when

from noticemill.functions.csv_text import (
    split_csv_fields,
    unquote_csv_field,
    has_unclosed_quote,
)
from noticemill.operators.projection import with_columns_no_pushdown
from noticemill.sources import files
from noticemill.sources.csv_records import read_records
from noticemill.sources.schemas import TEXT, schema_of

# Quotes are doubled rather than escaped with a backslash, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader converts any value equal to nullValue to null. Setting it to two Unicode noncharacters
# distinguishes a quoted empty string from an unquoted empty field, which is still null.
_NULL_SENTINEL = "﷐﷯"


def read_csv(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read all columns as strings, named positionally by ``columns`` or else by the header.

    Large files are read in parallel, which requires a shuffle if values contain line breaks.
    Pass ``multiline`` to avoid the extra scan that detects them.
    """
    if multiline is None:
        multiline = (
            not spark.read.text(path).filter(has_unclosed_quote(col("value"))).isEmpty()
        )
    reader = spark.read.options(
        **_DIALECT, multiLine=multiline, nullValue=_NULL_SENTINEL
    )
    if columns is not None:
        reader = reader.schema(schema_of(**dict.fromkeys(columns, TEXT)))
    df = reader.csv(path)
    if not multiline:
        return df

    # Spark reads a multiline file in a single task, so use its reader only for the column names.
    records = read_records(spark, path).filter(col("number") > 0)
    fields = (get("fields", index) for index in range(len(df.columns)))
    values = [
        when(field == '""', "").otherwise(unquote_csv_field(field)) for field in fields
    ]
    return (
        with_columns_no_pushdown(records, fields=split_csv_fields("record"))
        .select(values)
        .toDF(*df.columns)
    )


def write_csv(
    df: DataFrame, folder: str, single_file: bool = True, mode: str = "errorifexists"
) -> bool:
    """Write ``df`` to a folder and return whether any value contains a line break.

    Output is staged and then moved into place, so a failed run leaves an earlier export intact.
    Even a single file is written in parallel, as part files that the file system concatenates.
    Where that is unsupported, as on an object store, the write falls back to a single task.
    """
    spark = df.sparkSession
    observation = Observation()
    text = concat_ws(
        "", *(f"`{name}`" for name, dtype in df.dtypes if dtype == "string")
    )
    multiline_count = count_if(text.contains("\n") | text.contains("\r")).alias(
        "broken"
    )
    if mode != "overwrite" and files.exists(spark, folder):
        _apply_save_mode(spark, folder, mode)

    temp_folders = files.TempFolderManager()
    staging_dir = temp_folders.new(
        files.qualify_path(spark, folder).rpartition("/")[0], "_draft"
    )
    try:
        staged_files = _write_to_staging(
            df.observe(observation, multiline_count),
            df.limit(0),
            staging_dir,
            single_file,
        )
        if files.exists(spark, folder):
            _apply_save_mode(spark, folder, mode)
        files.make_folder(spark, folder)
        for name, path in staged_files.items():
            files.move(spark, path, f"{folder}/{name}")
        files.write_text(spark, f"{folder}/_SUCCESS")
    finally:
        temp_folders.remove(spark, {staging_dir})
    return bool(observation.get["broken"])


def _build_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**_DIALECT, lineSep="\n")


def _write_to_staging(
    df: DataFrame, header_df: DataFrame, staging_dir: str, single_file: bool
) -> dict[str, str]:
    """Write files under ``staging_dir`` and return a mapping of final name to staged path."""
    spark = df.sparkSession
    parts_dir = f"{staging_dir}/parts"
    if not (single_file and files.can_concatenate(spark, staging_dir)):
        _build_writer(df.repartition(1) if single_file else df).csv(parts_dir)
        return {
            name: f"{parts_dir}/{name}"
            for name in files.find(spark, parts_dir, "*.csv")
        }

    _build_writer(df).option("header", False).csv(parts_dir)
    _build_writer(header_df).csv(f"{staging_dir}/header")
    (name,) = files.find(spark, f"{staging_dir}/header", "*.csv")
    files.move(spark, f"{staging_dir}/header/{name}", f"{parts_dir}/header")
    return {
        name: files.concatenate(
            spark, parts_dir, ["header", *files.find(spark, parts_dir, "part-*")]
        )
    }


def _apply_save_mode(spark: SparkSession, folder: str, mode: str) -> None:
    """Apply Spark's save mode to a folder with an empty partitioned write, which adds no CSV file."""
    empty_writer = (
        spark.range(0).withColumn("value", lit("")).limit(0).write.partitionBy("id")
    )
    empty_writer.option("partitionOverwriteMode", "static").mode(mode).csv(folder)
