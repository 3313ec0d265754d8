"""Exact similarity join of documents, and the connected components of the matches.

Sets that share a signature are candidate pairs, and every match is verified on the sets themselves.
For components, a pair matters only until its sets are connected. Each signature's sets are
therefore first compared with one pivot, which connects a large group of near duplicates in linear
time. All remaining cross-component candidates are compared at the end, so no match is missed.

The overlaps of two sets with a third also bound their overlap with each other. This avoids
comparing a set that is just below the threshold for a large group with all of its members.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from noticemill.llm.corpus import document_key, join_decisions, deduplicate_by_key
from noticemill.llm.jaccard.index import SignatureIndex
from noticemill.operators.components import connected_components
from noticemill.operators.skew import skew_join, lookup_join
from noticemill.sources.scratch import StagedTable, materialize, stage

# Pivot rounds continue only while each leaves at most this fraction of the group pairs.
_PROGRESS_RATIO = 0.75

# A signature's entries have the same candidates if they agree on these columns.
_PROFILE_COLUMNS = ("size", "group", "in_main", "reach", "common", "rest")


def near_duplicate_components(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and component_size for each input row.

    A document's set is its distinct ``width``-word shingles, with A-Z lowercased; a shorter text is
    one shingle. Documents match if their Jaccard similarity is at least ``percent``, and a
    component is identified by its smallest id. A text without words matches nothing.

    Duplicate rows count as ordinary copies, and different texts with the same id are different
    documents. A component's id is null only if it has no non-null id.
    """
    return _assign_components(docs, width, percent).select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the first document of each component, deduplicating it if its row is repeated."""
    documents = (
        _assign_components(docs, width, percent).groupBy("document", "first").count()
    )
    is_first = col("document") == col("first")
    documents = stage(
        documents, "fates", repeated=count_if(is_first & (col("count") > 1))
    )
    duplicates = documents.rows.filter(~is_first).select("document")
    retained = join_decisions(docs, document_key(), duplicates, "anti")
    documents.discard()
    return (
        deduplicate_by_key(retained, document_key())
        if documents.measured["repeated"]
        else retained
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the set membership of each row.

    Pairs are (doc_id, other_id, similarity), using the smallest id of each set, and membership is
    (doc_id, class_id). A large group of near duplicates has quadratically many pairs, so prefer
    :func:`near_duplicate_components` when only the components are needed.
    """
    index = SignatureIndex.build(docs, width, percent)
    profile_defaults = {"in_main": lit(False), "common": lit(0), "rest": col("size")}
    singleton_entries = _with_group(index.entries(), None).withColumns(profile_defaults)
    edges = index.compare(
        _cross_group_candidates(index, singleton_entries)
    ).rows.filter("is_link")
    index.sets.discard()
    node_documents = index.classes.rows.select("node", "document")
    for side in ("node", "other"):
        edges = lookup_join(
            edges, node_documents.toDF(side, f"{side}_document"), [side], "inner"
        )
    doc_cols = ("node_document", "other_document")
    pairs = edges.select(
        least(*doc_cols)["doc_id"], greatest(*doc_cols)["doc_id"], "similarity"
    )
    representatives = index.classes.rows.select(
        "fingerprint", col("document").alias("first")
    )
    membership = lookup_join(
        index.members.rows, representatives, ["fingerprint"]
    ).select(
        "document.doc_id", coalesce("first", "document")["doc_id"].alias("class_id")
    )
    return pairs.toDF("doc_id", "other_id", "similarity"), membership


def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's document and set size, with its component's ``first`` document and size."""
    index = SignatureIndex.build(docs, width, percent)
    classes = materialize(
        _with_group(index.classes.rows, _find_components(index)), "grouped"
    )
    index.sets.discard()
    index.classes.discard()
    components = classes.groupBy("group").agg(
        F.min("document").alias("first"), F.sum("copies").alias("component_size")
    )
    components = materialize(components.filter(col("component_size") > 1), "components")
    joined = lookup_join(
        classes.select("fingerprint", "group"), components, ["group"], "inner"
    )
    return lookup_join(index.members.rows, joined, ["fingerprint"]).select(
        "document",
        "size",
        coalesce("first", "document").alias("first"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def _find_components(index: SignatureIndex) -> StagedTable | None:
    """Return (node, group) for the nodes that have a match, or None if there are none."""
    # The set with the most frequent shingles is likely the original that the others derive from.
    entries, _ = _cross_group_entries(index.entries(), None, col("commonness"))
    if entries is None:
        return None
    initial_comparisons = index.compare(entries.withColumn("other", col("pivot.node")))
    entries = entries.withColumn("original", col("pivot.node"))
    groups = _merge_groups(None, initial_comparisons)
    prev_pair_count = math.inf

    for attempt in itertools.count(1):
        # Every group is equally likely to supply the pivot, and each round draws twice as many.
        pivot_score = xxhash64(
            "group", lit(attempt), pmod("signature", 2 ** min(attempt, 32))
        )
        entries, pair_count = _cross_group_entries(
            entries.drop("group", "in_main", "pivot"), groups, pivot_score
        )
        if entries is None:
            return groups
        if (
            not index.sets.measured["entries"]
            < pair_count
            <= _PROGRESS_RATIO * prev_pair_count
        ):
            break
        candidates = entries.filter(
            ~col("in_main") & _is_candidate_pair(index, struct("*"), col("pivot"))
        )
        comparisons = index.compare(candidates.withColumn("other", col("pivot.node")))
        groups = _merge_groups(groups, comparisons)
        prev_pair_count = pair_count

    overlaps = initial_comparisons.rows.select(
        "node", col("other").alias("original"), "common", "rest"
    )
    profiled = entries.join(overlaps, ["node", "original"]).select(
        "signature", "node", *_PROFILE_COLUMNS
    )
    return _merge_groups(
        groups,
        index.compare(_cross_group_candidates(index, materialize(profiled, "entries"))),
    )


def _with_group(
    df: DataFrame, groups: StagedTable | None, node_col: str = "node"
) -> DataFrame:
    """Add the ``group`` of each node in ``node_col``. An unmatched node is its own group."""
    if groups is None:
        return df.withColumn("group", col(node_col))
    joined = lookup_join(df, groups.rows.toDF(node_col, "group"), [node_col])
    return joined.withColumn("group", coalesce("group", node_col))


def _cross_group_entries(
    entries: DataFrame, groups: StagedTable | None, pivot_score: Column
) -> tuple[DataFrame | None, float]:
    """Return the entries of signatures that span several groups, and their total group pair count.

    Each entry gets its ``group``, its signature's ``pivot``, and an ``in_main`` flag for whether it
    is in that signature's largest group.
    """
    grouped = _with_group(entries, groups)
    pivot_candidate = struct(
        pivot_score.alias("merit"), "node", "group", "size", "reach"
    )
    group_stats = grouped.withColumns({"members": lit(1), "pivot": pivot_candidate})
    best_pivot = F.max("pivot").alias("pivot")
    group_count = count("*").cast("double")
    if groups is not None:
        group_stats = group_stats.groupBy("signature", "group").agg(
            count("*").alias("members"), best_pivot
        )
    buckets = group_stats.groupBy("signature").agg(
        F.max(struct("members", "group"))["group"].alias("main"),
        best_pivot,
        (group_count * (group_count - 1) / 2).alias("pairs"),
    )
    buckets = stage(buckets.filter(col("pairs") > 0), "buckets", pairs=F.sum("pairs"))
    if not buckets.measured["pairs"]:
        return None, 0
    enriched = lookup_join(grouped, buckets.rows.drop("pairs"), ["signature"], "inner")
    in_main = col("group") == col("main")
    enriched = materialize(
        enriched.withColumn("in_main", in_main).drop("main"), "entries"
    )
    buckets.discard()
    return enriched, buckets.measured["pairs"]


def _is_candidate_pair(index: SignatureIndex, left: Column, right: Column) -> Column:
    """Check that two entries of a signature are in different groups and can meet the threshold."""
    max_overlap = least(left["reach"], right["reach"])
    return (left["group"] != right["group"]) & index.suffices(
        max_overlap, left["size"], right["size"]
    )


def _cross_group_candidates(index: SignatureIndex, entries: DataFrame) -> DataFrame:
    """Return all (node, other) candidate pairs whose nodes are in different groups.

    Profiles are paired first, since a large group has few. Pairs within the main group are skipped.
    """
    small, large = col("small"), col("large")
    profiled = entries.select(
        "signature", struct(*_PROFILE_COLUMNS).alias("profile"), "node"
    )
    profiles = materialize(profiled.drop("node").distinct(), "profiles")
    smaller = profiles.toDF("signature", "small").withColumn(
        "in_main", small["in_main"]
    )
    smaller = smaller.filter(
        index.suffices(small["reach"], small["size"], small["size"])
    )
    in_main_keys = when(large["in_main"], lit([False])).otherwise(lit([False, True]))
    larger = profiles.toDF("signature", "large").withColumn(
        "in_main", explode(in_main_keys)
    )

    max_overlap = sum(least(small[field], large[field]) for field in ("common", "rest"))
    is_candidate = _is_candidate_pair(index, small, large) & index.suffices(
        max_overlap, small["size"], large["size"]
    )
    pairs = skew_join(smaller, larger, ["signature", "in_main"]).filter(
        (small < large) & is_candidate
    )
    for profile_col, node_col in (("small", "node"), ("large", "other")):
        profile_nodes = profiled.toDF("signature", profile_col, node_col)
        pairs = skew_join(
            materialize(pairs, "profiles"), profile_nodes, ["signature", profile_col]
        )
    return pairs


def _merge_groups(
    groups: StagedTable | None, comparisons: StagedTable
) -> StagedTable | None:
    """Merge the groups that are connected by matching pairs in ``comparisons``."""
    if not comparisons.measured["links"]:
        return groups
    edges = comparisons.rows.filter("is_link")
    for node_col, edge_col in (("node", "src"), ("other", "dst")):
        edges = _with_group(edges, groups, node_col).withColumn(
            edge_col, col("group").cast("string")
        )
        edges = edges.drop("group")
    merged = connected_components(
        edges.select("src", "dst"), comparisons.measured["links"]
    )
    merged = merged.select(
        *(merged[name].cast("bigint") for name in ("node", "component"))
    )
    if groups is not None:
        # A group's id is one of its nodes, so that node appears in both tables.
        remapped = lookup_join(groups.rows, merged.toDF("group", "into"), ["group"])
        merged = merged.union(
            remapped.select("node", coalesce("into", "group"))
        ).distinct()
    return stage(merged.toDF("node", "group"), "groups")
