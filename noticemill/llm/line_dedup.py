"""Deduplicate runs of lines across a corpus, keeping the first occurrence.

Each document is encoded as a sequence of line ids, and a suffix array is built over all sequences.
Suffixes in the same longest-common-prefix (LCP) interval start with the same run of lines. The run
is kept in the earliest suffix and removed from the others.

A unique line cannot be part of a repeat, so such lines only split a sequence into segments and are
excluded from the suffix array. Texts are read twice, and only ids are sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from noticemill.llm.corpus import (
    WORD_PATTERN,
    document_key,
    join_decisions,
    temp_column_names,
    text_or_empty,
)
from noticemill.llm.expressions import let
from noticemill.llm.suffix_array import (
    with_sort_index,
    lcp_intervals,
    build_suffix_array,
)
from noticemill.operators.skew import lookup_join
from noticemill.sources.scratch import stage

# Lines are compared by their SHA-256 digest, truncated to this many bytes.
_DIGEST_BYTES = 16


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 2,
    min_words: int = 50,
    runs_column: str = "removed",
) -> DataFrame:
    """Return every row with deduplicated ``text`` and the removed runs as (first_line, last_line).

    A run is removed if it has at least ``min_lines`` lines and also starts earlier, in the same
    document or one with a smaller id. The same applies to a single line of at least ``min_words``
    words. The first occurrence of a line is always kept. Adjacent runs are merged, and reported
    with zero-based line numbers from the original text.

    Lines are split on LF. Blank lines neither count towards a run nor break it, and are removed only
    from inside one. A text with nothing to remove, including null, is returned unchanged, and a fully
    removed text becomes empty. Rows with the same id and text are treated as one document and get
    the same result. Different texts with the same id are ordered by their hash.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run has at least one line and one word")
    lines = stage(_line_digests(docs, min_words), "lines")
    suffixes = build_suffix_array(_find_repeated_segments(lines.rows, min_lines))
    lines.discard()

    depths = when(col("long"), lit(sorted({1, min_lines}))).otherwise(lit([min_lines]))
    suffixes_by_depth = suffixes.rows.withColumn("depth", explode(depths))
    intervals = stage(lcp_intervals(suffixes_by_depth), "intervals")
    suffixes.discard()

    (temp_runs_col,) = temp_column_names(docs, "runs")
    runs_to_remove = _merge_runs(_find_duplicate_runs(intervals.rows, min_lines)).toDF(
        "document", temp_runs_col
    )
    joined = join_decisions(docs, document_key(), runs_to_remove, "left")
    intervals.discard()

    is_unchanged = col(temp_runs_col).isNull()
    removed_ranges = when(is_unchanged, array()).otherwise(
        _to_line_numbers(col(temp_runs_col))
    )
    cleaned_text = when(is_unchanged, col("text")).otherwise(
        _remove_line_ranges(col(runs_column))
    )
    return (
        joined.withColumn(runs_column, removed_ranges)
        .withColumn("text", cleaned_text)
        .drop(temp_runs_col)
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _line_digests(docs: DataFrame, min_words: int) -> DataFrame:
    """Return (document, position, digest, long) for each non-blank line, numbered from 0."""

    def to_line_struct(line: Column) -> Column:
        digest = unhex(substring(sha2(line, 256), 1, 2 * _DIGEST_BYTES))
        is_long = line.rlike(rf"\A(?:\s*+\S++){{{min_words}}}+")
        return struct(digest.alias("digest"), is_long.alias("long"))

    lines = transform(
        F.filter(_split_lines(), lambda line: line.rlike(WORD_PATTERN)), to_line_struct
    )
    sequences = docs.select(
        document_key().alias("document"), lines.alias("lines")
    ).distinct()
    exploded = sequences.select(
        "document", posexplode("lines").alias("position", "line")
    )
    return exploded.select("document", "position", "line.*")


def _find_repeated_segments(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return the contiguous segments of non-unique lines that could contain a removable run."""
    repeated_digests = (
        lines.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    line_ids = with_sort_index(repeated_digests, ["digest"], "symbol")
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("position"))
    segment_window = Window.partitionBy("document", "stretch")
    return (
        lookup_join(lines, line_ids, ["digest"], "inner")
        .withColumn("stretch", col("position") - row_number)
        .withColumns(
            {
                "span": count("*").over(segment_window),
                "remaining": F.max("position").over(segment_window)
                - col("position")
                + 1,
                "any_long": F.max("long").over(segment_window),
            }
        )
        .filter((col("span") >= min_lines) | col("any_long"))
        .select("document", "position", "symbol", "span", "remaining", "long")
    )


def _find_duplicate_runs(intervals: DataFrame, min_lines: int) -> DataFrame:
    """Return (document, first, last) for each LCP interval's common run, except its first occurrence."""
    keys = ["depth", "interval"]
    location = struct("document", "position")
    min_lcp = F.min(when(col("index") > col("interval"), col("lcp")))
    repeats = intervals.groupBy(*keys).agg(
        min_lcp.alias("shared"), F.min(location).alias("earliest")
    )
    repeats = stage(repeats.filter(col("shared").isNotNull()), "repeats").rows
    run_length = when(col("shared") >= min_lines, col("shared")).otherwise(1)
    return (
        lookup_join(intervals, repeats, keys, "inner")
        .filter(location != col("earliest"))
        .select("document", "position", col("position") + run_length - 1)
        .toDF("document", "first", "last")
    )


def _merge_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent runs, returning one sorted array per document."""
    doc_window = Window.partitionBy("document").orderBy("first", "last")
    previous_max_end = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(col("first") <= previous_max_end + 1, None).otherwise(col("first"))
    return (
        duplicate_runs.withColumn("run", run_start)
        .withColumn("run", F.max("run").over(doc_window))
        .groupBy("document", col("run").alias("first"))
        .agg(F.max("last").alias("last"))
        .groupBy("document")
        .agg(sort_array(collect_list(struct("first", "last"))))
    )


def _to_line_numbers(runs: Column) -> Column:
    """Convert positions among non-blank lines to line numbers in the original text."""

    def renumber_runs(line_numbers: Column) -> Column:
        def to_line_range(run: Column) -> Column:
            return struct(
                *(
                    line_numbers[run[bound]].alias(f"{bound}_line")
                    for bound in ("first", "last")
                )
            )

        return transform(runs, to_line_range)

    non_blank_indices = transform(
        _split_lines(), lambda line, i: when(line.rlike(WORD_PATTERN), i)
    )
    return let(array_compact(non_blank_indices), renumber_runs)


def _remove_line_ranges(line_ranges: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        removed_indices = transform(
            line_ranges, lambda run: sequence(run["first_line"], run["last_line"])
        )
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), flatten(removed_indices)
        )
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    return let(_split_lines(), join_remaining_lines)
