"""Sort-based exact deduplication on the full text.

Normalised texts are range-partitioned by sampled splitters. Spark's external sort makes equal texts
adjacent within each partition, and each row's full text is compared with the previous row's. Hashes
only select a partition, so a collision cannot merge two different texts.

A duplicate group too large for one partition is split by id. Each split is reduced to its first
row, and those rows are sorted and compared in a second pass.
"""

import math
from bisect import bisect_right
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    lag,
    lit,
    lower,
    rand,
    regexp_replace,
    rpad,
    struct,
    substring,
    trim,
    when,
)

from noticemill.llm.corpus import temp_column_names, text_or_empty
from noticemill.llm.expressions import hex_hash, let
from noticemill.llm.splitters import (
    SAMPLES_PER_RANGE,
    sample_keys,
    quantile_splitters,
    range_index,
)
from noticemill.operators.sizes import fits_broadcast, shuffle_partitions
from noticemill.sources.scratch import materialize

# A splitter holds this many leading bytes of a text, followed by a hash of the full text.
_PREFIX_BYTES = 8
_ID_ORDERS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def folded(text: Column) -> Column:
    """Normalise text by lowercasing it and collapsing and trimming whitespace."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = unchanged,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Exactly one row is kept per normalised text: the one with the smallest or largest id. This also
    applies to fully duplicated rows, which all count towards ``group_size``. A row with a null id
    is kept only if its group has no non-null id. Null and empty texts form one group.
    """
    range_col, run_col, content_col = temp_column_names(docs, "range", "run", "content")
    normalised = normalise(text_or_empty())
    id_order = _ID_ORDERS[keep]("doc_id")
    splitters, split_ranges = _choose_splitters(docs, _sort_key(normalised))
    range_id = range_index(concat(_sort_key(normalised), hex_hash("doc_id")), splitters)
    partitioned = docs.withColumn(range_col, range_id).repartitionById(
        len(splitters) + 1, range_col
    )

    def mark_runs(
        df: DataFrame, partition_col: str, group_col: str, weight: Column
    ) -> DataFrame:
        sort_window = Window.partitionBy(partition_col).orderBy(content_col, id_order)
        running_window = sort_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        group_window = Window.partitionBy(partition_col, group_col)
        return (
            df.withColumn(
                "kept", ~lag(content_col).over(sort_window).eqNullSafe(col(content_col))
            )
            .withColumn(group_col, F.count(when(col("kept"), 1)).over(running_window))
            .withColumn(
                "keep_id", F.max(when(col("kept"), col("doc_id"))).over(group_window)
            )
            .withColumn("group_size", F.sum(weight).over(group_window))
        )

    marked = mark_runs(
        partitioned.withColumn(content_col, normalised), range_col, run_col, lit(1)
    )
    if split_ranges:
        # The filter is pushed down to the scan, so this pass sorts only the split groups.
        partial_results = marked.filter(
            col(range_col).isin(split_ranges) & col("kept")
        ).select(
            range_col,
            run_col,
            content_col,
            "doc_id",
            "group_size",
            _sort_key(col(content_col)).alias("key"),
        )
        group_results = mark_runs(partial_results, "key", "group", col("group_size"))
        marked = _apply_group_results(marked, group_results, [range_col, run_col])
    return marked.drop(range_col, run_col, content_col)


def _sort_key(content: Column) -> Column:
    def build_key(text: Column) -> Column:
        prefix = F.hex(substring(text.cast("binary"), 1, _PREFIX_BYTES))
        return concat(rpad(prefix, 2 * _PREFIX_BYTES, "0"), hex_hash(text))

    return let(content, build_key)


def _choose_splitters(docs: DataFrame, key: Column) -> tuple[list[str], list[int]]:
    """Return the splitters and the indices of the ranges that hold part of a split group."""
    target_rows = max(
        docs.count() / shuffle_partitions(docs.sparkSession), SAMPLES_PER_RANGE
    )
    sample = sample_keys(docs, key, lit(1), rand(0), target_rows)
    hot_key_splits = {
        key: math.ceil(count / target_rows)
        for key, count in sample
        if count > target_rows
    }
    # The id hash is appended to the key, so evenly spaced hash bounds give evenly sized splits.
    bounds = [
        f"{key}{2**64 * i // n:016X}"
        for key, n in hot_key_splits.items()
        for i in range(n)
    ]
    splitters = sorted(
        {*quantile_splitters(sample, target_rows), *bounds} - hot_key_splits.keys()
    )
    return splitters, [bisect_right(splitters, bound) for bound in bounds]


def _apply_group_results(
    marked: DataFrame, group_results: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Update the rows of each split with the results for their whole duplicate group."""
    (result_col,) = temp_column_names(marked, "whole")
    lookup = materialize(
        group_results.select(*join_keys, struct(*_RESULT_COLUMNS).alias(result_col)),
        "pieces",
    )
    if fits_broadcast(lookup):
        lookup = broadcast(lookup)
    merged = {name: coalesce(col(result_col)[name], name) for name in _RESULT_COLUMNS}
    merged["kept"] &= col("kept")
    return marked.join(lookup, join_keys, "left").withColumns(merged).drop(result_col)
