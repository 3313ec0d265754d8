"""Exact string-matching joins, implemented as equi-joins so that neither side has to be small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from noticemill.operators.sizes import fits_broadcast, total_bytes
from noticemill.operators.skew import lookup_join, apply_bloom_filter
from noticemill.sources.scratch import stage

# Prefix lengths used as lookup keys. Each name uses the longest one that fits.
_ANCHOR_WIDTHS = (1, 2, 4, 8)
# Indexing into a string requires a scan from its start, so texts are split into blocks.
_BLOCK_SIZE = 128


def one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join rows whose names differ by exactly one inserted, deleted or substituted code point.

    Each side must have distinct, non-empty names in its first column, and is scanned more than
    once. Matching names share the prefix and suffix around the edit, so each name gets a join key
    for every possible edit position. Only true matches share a key, no matter how similar the names
    are, and keys are hashed so that their shuffled size is independent of name length.
    """
    left_col = left.columns[0]
    right_col = right.columns[0]
    pairs = (
        _edit_keys(left, _candidate_lengths(right), "left")
        .join(_edit_keys(right, _candidate_lengths(left), "right"), "edit_key")
        .select("left_hash", "right_hash")
        .distinct()
    )
    return (
        pairs.join(left, col("left_hash") == xxhash64(left_col))
        .join(right, col("right_hash") == xxhash64(right_col))
        .filter(levenshtein(left_col, right_col, threshold=1) == 1)
        .select(*left.columns, *right.columns)
    )


def _candidate_lengths(names: DataFrame) -> DataFrame:
    length = F.length(names.columns[0])
    return names.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    ).distinct()


def _edit_keys(names: DataFrame, lengths: DataFrame, side: str) -> DataFrame:
    """Generate a join key for each single-character deletion and insertion point in a name."""
    name = col(names.columns[0])
    length = F.length(name)
    positions = names.join(lengths, length == col("length"), "semi").select(
        name, explode(sequence(lit(0), 2 * length)).alias("slot")
    )
    prefix = substring(name, lit(1), shiftright("slot", 1))
    suffix = substring(name, shiftright(col("slot") + 1, 1) + 1, length)
    keys = positions.select(
        xxhash64(prefix, F.length(prefix), suffix).alias("edit_key"),
        xxhash64(name).alias(f"{side}_hash"),
    )
    # Force a sort-merge join: Spark estimates one key per name and would broadcast far too many.
    return keys.hint("merge")


def explode_text_windows(
    rows: DataFrame, text_col: str, widths: Sequence[int]
) -> DataFrame:
    """Explode a text into one row per sliding ``window`` of each width, with a 1-based ``start``.

    Windows that extend past the end of the text are truncated.
    """
    blocks = (
        rows.filter(col(text_col) != "")
        .withColumn(
            "_from", explode(sequence(lit(1), F.length(text_col), lit(_BLOCK_SIZE)))
        )
        .withColumn(
            "_block",
            substring(text_col, col("_from"), lit(_BLOCK_SIZE + max(widths) - 1)),
        )
    )
    last_start = greatest(
        lit(1), least(F.length("_block") - min(widths) + 1, lit(_BLOCK_SIZE))
    )
    windows = [substring("_block", col("_at"), lit(width)) for width in widths]
    return (
        blocks.withColumn("_at", explode(sequence(lit(1), last_start)))
        .withColumn("window", explode(array(*windows)))
        .select(*rows.columns, (col("_from") + col("_at") - 1).alias("start"), "window")
    )


def find_contained_names(
    texts: DataFrame, keys: Sequence[str], text_col: str, names: DataFrame
) -> DataFrame:
    """Return each text's ``keys`` with every name it contains, at least once per occurrence.

    ``keys`` uniquely identify a text, and ``names`` has one column of distinct, non-empty names.
    Every text position is matched against an index of short name prefixes. The index stores only
    the name lengths for each prefix, so any number of names can share a prefix. Substrings of those
    lengths are then extracted from the text and joined against the full names.
    """
    (name_col,) = names.columns
    prefixed = names.withColumn(
        "window", F.left(name_col, _anchor_width(F.length(name_col)))
    )
    widths = collect_set(F.length("window"))
    staged = stage(prefixed, "names", widths=widths, size=total_bytes(prefixed))
    prefixes = staged.rows.groupBy("window").agg(
        collect_set(F.length(name_col)).alias("lengths")
    )
    name_lookup = staged.rows.select(name_col)
    windows = explode_text_windows(
        texts.select(*keys, text_col), text_col, staged.measured["widths"] or [1]
    )

    def extract_substrings(hits: DataFrame) -> DataFrame:
        exploded = hits.withColumn("length", explode("lengths"))
        return exploded.select(
            *keys, substring(text_col, col("start"), col("length")).alias(name_col)
        )

    if fits_broadcast(staged.rows, staged.measured["size"]):
        hits = windows.join(broadcast(prefixes), "window")
        return (
            extract_substrings(hits)
            .join(broadcast(name_lookup), name_col, "semi")
            .select(*keys, name_col)
        )
    # Shuffle only positions that pass the Bloom filter, and join the text back to the hits later.
    positions = stage(
        apply_bloom_filter(windows.drop(text_col), staged.rows, "window"), "positions"
    ).rows
    hits = lookup_join(positions, prefixes, ["window"], "inner")
    candidates = stage(extract_substrings(hits.join(texts, list(keys))), "cuts").rows
    return lookup_join(candidates, name_lookup, [name_col], "semi").select(
        *keys, name_col
    )


def _anchor_width(length: Column) -> Column:
    return greatest(*(when(length >= width, width) for width in _ANCHOR_WIDTHS))
