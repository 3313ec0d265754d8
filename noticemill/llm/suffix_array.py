"""Generalized suffix array with longest common prefix (LCP) lengths and LCP intervals.

The input has one row per symbol: ``document``, ``position``, ``symbol``, ``span`` (the length of
its segment of consecutive positions) and ``remaining`` (the symbols left in the segment, including
this one). A suffix ends at the end of its segment. Other columns are passed through.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from noticemill.llm.expressions import constant_array
from noticemill.operators.skew import lookup_join
from noticemill.sources.scratch import StagedTable, read_staged, stage

# Sorts before every rank.
_END_SENTINEL = -1


def with_sort_index(df: DataFrame, keys: Sequence[str], index_col: str) -> DataFrame:
    """Add an index that increases in key order but may have gaps. Keys must be distinct."""
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return sorted_df.withColumn(index_col, monotonically_increasing_id())


def build_suffix_array(symbols: DataFrame) -> StagedTable:
    """Add each suffix's ``index`` in sorted order and its ``lcp`` with the preceding suffix.

    ``block`` identifies the partition in which each range of indexes was sorted.
    """
    levels = _rank_by_prefix_doubling(symbols)
    fully_ranked = read_staged(levels).filter(col("span") <= col("width"))
    ordered = with_sort_index(fully_ranked, ["ranks", "document", "position"], "index")
    ordered = stage(
        ordered.select(
            *symbols.columns, "ranks", "index", spark_partition_id().alias("block")
        ),
        "suffixes",
    )
    for level in levels:
        level.discard()
    adjacent_pairs = stage(
        _with_lcp_bounds(_compact_indexes(ordered.rows)), "neighbours"
    )
    ordered.discard()
    lcp_df = _with_lcp(adjacent_pairs.rows).select(
        *symbols.columns, "index", "block", "lcp"
    )
    suffixes = stage(lcp_df, "suffix-array")
    adjacent_pairs.discard()
    return suffixes


def lcp_intervals(suffixes: DataFrame) -> DataFrame:
    """Add ``interval``: the lowest index among suffixes sharing the row's first ``depth`` symbols.

    Interval starts are forward-filled within each block. Rows before a block's first boundary
    inherit the last interval from the preceding blocks.
    """
    marked = suffixes.withColumn(
        "interval", when(col("lcp") < col("depth"), col("index"))
    )
    block_window = Window.partitionBy("depth").orderBy("block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    # Small enough to broadcast: one row per depth and shuffle partition.
    open_intervals = (
        marked.groupBy("depth", "block")
        .agg(F.max("interval").alias("last"))
        .select(
            "depth", "block", F.max("last").over(preceding_blocks).alias("left_open")
        )
    )
    last_start = F.max("interval").over(
        Window.partitionBy("depth", "block").orderBy("index")
    )
    return (
        marked.join(broadcast(open_intervals), ["depth", "block"])
        .withColumn("interval", coalesce(last_start, "left_open"))
        .drop("left_open")
    )


def _rank_by_prefix_doubling(symbols: DataFrame) -> list[StagedTable]:
    """Rank the prefixes of width 1, 2, 4, ... (Manber and Myers, 1993), one table per width.

    A prefix is ranked by the pair of ranks of its two halves. Only distinct pairs are sorted, so
    frequent pairs do not cause skew. A segment is excluded from later rounds once the width covers
    it, and ``ranks`` holds its ranks up to that point. These arrays sort in suffix order.
    """
    doc_window = Window.partitionBy("document").orderBy("position")
    ranked = symbols.withColumns({"rank": col("symbol"), "ranks": array("symbol")})
    levels = []
    for width in (2**power for power in itertools.count()):
        next_rank = when(col("remaining") > width, lead("rank", width).over(doc_window))
        rank_pairs = ranked.select(
            *symbols.columns,
            "ranks",
            lit(width).alias("width"),
            col("rank").alias("front"),
            next_rank.otherwise(_END_SENTINEL).alias("back"),
        )
        levels.append(stage(rank_pairs, "prefixes", longest=F.max("span")))
        if (levels[-1].measured["longest"] or 0) <= width:
            return levels
        pending = levels[-1].rows.filter(col("span") > width)
        pair_cols = ["front", "back"]
        ranks = with_sort_index(
            pending.select(*pair_cols).distinct(), pair_cols, "rank"
        )
        ranked = lookup_join(pending, ranks, pair_cols, "inner")
        ranked = ranked.withColumn("ranks", array_append("ranks", col("rank")))


def _compact_indexes(suffixes: DataFrame) -> DataFrame:
    """Remove the gaps between blocks so that indexes are globally consecutive."""
    block_stats = sorted(
        suffixes.groupBy("block").agg(F.min("index"), count("*")).collect()
    )
    gaps, row_offset = {}, 0
    for block, min_index, row_count in block_stats:
        gaps[block] = min_index - row_offset
        row_offset += row_count
    gap_by_block = (gaps.get(block, 0) for block in range(max(gaps, default=0) + 1))
    gap = constant_array(gap_by_block, "bigint")[col("block")]
    return suffixes.withColumn("index", col("index") - gap)


def _with_lcp_bounds(suffixes: DataFrame) -> DataFrame:
    """Join each suffix to its predecessor and bound their LCP using the number of equal ranks.

    If the pair at the previous position is the same two suffixes, each one symbol longer, this
    pair's LCP is one less. ``head`` is the position at which such a chain of pairs starts.
    """
    predecessors = suffixes.select(
        (col("index") + 1).alias("index"),
        struct("document", "position", "remaining", "ranks").alias("other"),
    )
    rank_matches = zip_with("ranks", "other.ranks", lambda left, right: left == right)
    num_equal_ranks = when(
        col("other").isNotNull(), size(F.filter(rank_matches, lambda x: x))
    )
    mismatch_width = F.pow(2, num_equal_ranks.otherwise(0)).cast("bigint")
    min_remaining = least("remaining", "other.remaining")
    bounded = suffixes.join(predecessors, "index", "left").withColumns(
        {
            "at_least": least(shiftright(mismatch_width, 1), min_remaining),
            "at_most": least(mismatch_width - 1, min_remaining),
            "other": struct("other.document", "other.position"),
        }
    )
    doc_window = Window.partitionBy("document").orderBy("position")
    continues_chain = (
        (lag("at_least").over(doc_window) > 1)
        & (lag("other.document").over(doc_window) == col("other.document"))
        & (lag("other.position").over(doc_window) + 1 == col("other.position"))
    )
    marked = bounded.withColumn(
        "head", when(continues_chain, None).otherwise(col("position"))
    )
    return marked.withColumn("head", F.max("head").over(doc_window)).drop("ranks")


def _with_lcp(pairs: DataFrame) -> DataFrame:
    """Compute exact LCPs by comparing the symbols between the bounds, for chain heads only.

    This takes at most n log n comparisons (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    symbols = pairs.select(struct("document", "position").alias("place"), "symbol")
    heads = pairs.filter((col("head") == col("position")) & (col("at_least") > 1))
    offset = explode(sequence(col("at_least") - 1, col("at_most") - 1))
    location = struct("document", "position").alias("own")
    probes = heads.select(
        "document", "head", "at_most", location, "other", offset.alias("offset")
    )
    for side in ("own", "other"):
        probe_position = (col(side)["position"] + col("offset")).cast("int")
        probes = probes.withColumn(
            "place", col(side).withField("position", probe_position)
        )
        probes = probes.drop(side).join(symbols.toDF("place", side), "place")
    mismatch = when(col("own") != col("other"), col("offset")).otherwise(col("at_most"))
    head_lcps = probes.groupBy("document", "head").agg(F.min(mismatch).alias("at_head"))
    lcp = coalesce(col("at_head") - col("position") + col("head"), "at_least")
    return pairs.join(head_lcps, ["document", "head"], "left").withColumn(
        "lcp", lcp.cast("int")
    )
