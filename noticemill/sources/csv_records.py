"""Split CSV files into records in parallel, even when quoted values contain line breaks.

Each task can read the lines of its input split, but whether a line starts inside quotes depends on
all preceding text. Each line is therefore modeled as a transition that *forces* a quote state,
*flips* it or leaves it unchanged. Transitions are composed within each split, and then across the
few splits of a file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from noticemill.functions.csv_text import has_unclosed_quote
from noticemill.operators.sizes import shuffle_partitions
from noticemill.sources.scratch import materialize

_SPLIT_KEY = ["file", "split"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return (file, number, record) for each non-empty record, numbered from 0 within each file."""
    lines = materialize(_read_annotated_lines(spark, path), "lines")
    numbered_lines = lines.join(_compute_split_start_states(lines), _SPLIT_KEY).select(
        "file",
        struct("split", "order", "value").alias("line"),
        (col("records_before") + _select_by_entry_state("begun") - 1).alias("number"),
        _select_by_entry_state("continues").alias("continues"),
        "opens",
    )
    record_lines = numbered_lines.filter(
        col("continues") | ~_is_empty(col("line.value"))
    )
    is_multiline = col("continues") | col("opens")
    sorted_lines = sort_array(collect_list("line"))["value"]
    multiline_records = (
        record_lines.filter(is_multiline)
        .groupBy("file", "number")
        .agg(concat_ws("\n", sorted_lines))
    )
    records = (
        record_lines.filter(~is_multiline)
        .select("file", "number", "line.value")
        .union(multiline_records)
    )
    return records.select(
        "file", "number", regexp_replace("value", r"\r\z", "").alias("record")
    )


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _select_by_entry_state(prefix: str) -> Column:
    """Select the column variant matching the split's initial quote state (``entered``)."""
    return when(col("entered"), col(f"{prefix}_True")).otherwise(col(f"{prefix}_False"))


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``forces`` and ``flips`` with the cumulative transition through the current row."""
    parity_df = df.withColumn(
        "flips", count(when(col("flips"), 1)).over(window) % 2 == 1
    )
    last_forced = last(col("forces") != col("flips"), ignorenulls=True).over(window)
    return parity_df.withColumn("forces", last_forced != col("flips"))


def _in_quotes_before(starts_in_quotes: bool, window: WindowSpec) -> Column:
    return lag(
        coalesce("forces", col("flips") != starts_in_quotes), 1, starts_in_quotes
    ).over(window)


def _read_annotated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and add, for both possible initial quote states of their split, a record
    continuation flag (``continues``) and a running count of records in the split (``begun``).
    """
    line = col("value")
    opens = col("opens")
    stays_open = col("stays_open")
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("order"),
        line,
        has_unclosed_quote(line).alias("opens"),
        has_unclosed_quote(concat(lit('"'), line)).alias("stays_open"),
    )
    transitions = {
        "forces": when(opens == stays_open, opens),
        "flips": opens & ~stays_open,
    }
    window = Window.partitionBy("task", *_SPLIT_KEY).orderBy("order")
    lines = lines.repartitionById(shuffle_partitions(spark), "task")
    lines = _accumulate_quote_state(lines.withColumns(transitions), window)
    for starts_in_quotes in (False, True):
        lines = lines.withColumn(
            f"continues_{starts_in_quotes}", _in_quotes_before(starts_in_quotes, window)
        )
        is_record_start = ~col(f"continues_{starts_in_quotes}") & ~_is_empty(line)
        lines = lines.withColumn(
            f"begun_{starts_in_quotes}", count(when(is_record_start, 1)).over(window)
        )
    return lines.drop("task", "stays_open")


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's initial quote state (``entered``) and offset (``records_before``)."""
    state_columns = ("forces", "flips", "begun_False", "begun_True")
    splits = lines.groupBy(_SPLIT_KEY).agg(
        *(max_by(name, "order").alias(name) for name in state_columns)
    )
    window = Window.partitionBy("file").orderBy("split")
    start_states = _accumulate_quote_state(splits, window).withColumn(
        "entered", _in_quotes_before(False, window)
    )
    record_offset = F.sum(_select_by_entry_state("begun")).over(
        window
    ) - _select_by_entry_state("begun")
    return start_states.select(
        *_SPLIT_KEY, "entered", record_offset.alias("records_before")
    )
