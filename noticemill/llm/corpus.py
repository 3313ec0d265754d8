"""Document table readers, and the text, word and document key definitions shared by operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    xxhash64,
)

from noticemill.operators.sizes import fits_broadcast
from noticemill.sources.scratch import stage
from noticemill.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which has quality and toxicity labels for some documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    Each batch has several copies off-heap, where executor memory is most limited.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, as Parquet does not validate it."""
    return make_valid_utf8(text_or_empty()).alias("text")


def extract_matches(pattern: str, text: Column, group: int = 0) -> Column:
    """Extract all leftmost non-overlapping regex matches, or one capture group of each."""
    return regexp_extract_all(text, lit(pattern), group)


def document_key(*extra_cols: str) -> Column:
    """Build a key of id and text hash that identifies documents even with null or duplicate ids.

    The key is never null and sorts by id, nulls last. ``extra_cols`` are included in the hash.
    """
    return struct(
        col("doc_id").isNull().alias("unnumbered"),
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty(), *extra_cols).alias("content_hash"),
    )


def temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    prefix = "_"
    while any(prefix + name in existing for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join documents to a narrow decisions table with at most one row per ``document``.

    The decisions are staged and, if small enough, broadcast to avoid shuffling the texts.
    """
    (key_col,) = temp_column_names(docs, "decided")
    staged = stage(
        decisions, "decisions", size=F.sum(octet_length(to_json(struct("*"))))
    )
    lookup = staged.rows.withColumnRenamed("document", key_col)
    if fits_broadcast(lookup, staged.measured["size"] or 0):
        lookup = broadcast(lookup)
    return docs.join(lookup, key == col(key_col), how).drop(key_col)


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row per key. Duplicates are also dropped map-side, before the shuffle."""
    (key_col,) = temp_column_names(docs, "key")
    return docs.withColumn(key_col, key).dropDuplicates([key_col]).drop(key_col)
