"""Strongly connected components, without computing the transitive closure.

Each node gets a pseudorandom label, and minimum labels are propagated forward and backward. If both
of a node's minimums come from the same node, it belongs to that node's component. Nodes in any
other component also share both minimums, so edges whose endpoints differ are dropped, and the
process repeats on the remaining graph with new labels.

Propagation uses pointer jumping: a node also adopts the minimum known to the node that its current
label came from. Chains and simple cycles therefore converge in about a logarithmic number of
iterations. Labels advance just one edge per iteration only where side branches keep supplying
smaller labels than the path itself.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from noticemill.operators.links import following
from noticemill.operators.skew import find_hot_key_sets, lookup_join
from noticemill.sources.scratch import StagedTable, read_staged, stage

_ENDPOINT_COLUMNS = ("src", "dst")
# Keep trimming sources and sinks only while a pass retains at most this fraction of the edges.
_PROGRESS_RATIO = 0.9


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node on a cycle of non-null (src, dst) edges.

    Mutually reachable nodes form a component, which is identified by one of them. Self-loops and
    duplicate edges are ignored.
    """
    remaining = _stage_with_count(
        links.select(*_ENDPOINT_COLUMNS).filter(col("src") != col("dst")).distinct()
    )
    results = []
    for seed in itertools.count():
        remaining = _trim_sources_and_sinks(remaining)
        labels = _propagate_min_labels_both_ways(remaining.rows, seed)
        matching = _join_endpoint_values(remaining.rows, labels.rows).filter(
            "src_value = dst_value"
        )
        above = col("src_value.above")
        below = col("src_value.below")
        labeled = matching.select(
            *_ENDPOINT_COLUMNS, when(above == below, above).alias("component")
        )
        results.append(
            stage(labeled, "cycles", unsettled=count_if(col("component").isNull()))
        )
        remaining.discard()
        labels.discard()
        if not results[-1].measured["unsettled"]:
            break
        remaining = _stage_with_count(
            results[-1]
            .rows.filter(col("component").isNull())
            .select(*_ENDPOINT_COLUMNS)
        )
    return (
        read_staged(results)
        .select(col("src").alias("node"), "component")
        .dropna()
        .distinct()
    )


def _stage_with_count(links: DataFrame) -> StagedTable:
    return stage(links, "links", size=count("*"))


def _join_endpoint_values(links: DataFrame, values: DataFrame) -> DataFrame:
    """Inner join (node, value) rows on both endpoints, adding ``src_value`` and ``dst_value``."""
    for end, hot_keys in zip(
        _ENDPOINT_COLUMNS,
        find_hot_key_sets(links, [[end] for end in _ENDPOINT_COLUMNS]),
    ):
        links = lookup_join(
            links, values.toDF(end, f"{end}_value"), [end], "inner", hot=hot_keys
        )
    return links


def _trim_sources_and_sinks(links: StagedTable) -> StagedTable:
    """Drop the edges of source and sink nodes, which cannot be part of a cycle."""
    while previous_count := links.measured["size"]:
        endpoints = links.rows.select(
            posexplode(array(*_ENDPOINT_COLUMNS)).alias("end", "node")
        )
        internal_flags = endpoints.groupBy("node").agg(F.min("end") < F.max("end"))
        trimmed = _join_endpoint_values(links.rows, internal_flags).filter(
            "src_value AND dst_value"
        )
        previous = links
        links = _stage_with_count(trimmed.select(*_ENDPOINT_COLUMNS))
        previous.discard()
        if links.measured["size"] > _PROGRESS_RATIO * previous_count:
            break
    return links


def _propagate_min_labels_both_ways(links: DataFrame, seed: int) -> StagedTable:
    """For each node, find the minimum-label node downstream (``above``) and upstream (``below``).

    Both directions include the node itself. A single propagation covers both by running over the
    graph together with a reversed copy.
    """

    def make_edge(src: str, dst: str, is_reversed: bool) -> Column:
        direction = lit(is_reversed).alias("reverse")
        endpoints = (struct(col(name).alias("id"), direction) for name in (src, dst))
        return struct(
            *(node.alias(name) for node, name in zip(endpoints, _ENDPOINT_COLUMNS))
        )

    edge_pair = array(make_edge("src", "dst", False), make_edge("dst", "src", True))
    mirrored = stage(links.select(inline(edge_pair)), "links")
    min_labels = _propagate_min_labels(mirrored.rows, seed)
    mirrored.discard()
    is_reversed = col("node.reverse")
    label_node = col("least.holder.id")
    above = F.max(when(is_reversed, label_node))
    below = F.max(when(~is_reversed, label_node))
    value = struct(above.alias("above"), below.alias("below")).alias("value")
    label_pairs = stage(min_labels.rows.groupBy("node.id").agg(value), "sides")
    min_labels.discard()
    return label_pairs


def _propagate_min_labels(links: DataFrame, seed: int) -> StagedTable:
    """Return each ``node`` with the minimum label among itself and all nodes that reach it.

    The label is stored in ``least`` as (lot, holder): a hash and the node it was computed from.
    """
    nodes = links.select(explode(array(*_ENDPOINT_COLUMNS)).alias("node")).distinct()
    label = struct(
        xxhash64("node.id", lit(seed)).alias("lot"), col("node").alias("holder")
    )
    changes = count_if("is_new")
    labels = stage(
        nodes.withColumns({"least": label, "is_new": lit(True)}), "lots", new=changes
    )
    with following(links) as propagate:
        while labels.measured["new"]:
            current = labels.rows.drop("is_new")
            pointers = current.select("node", "least.holder")
            jumped = lookup_join(
                pointers, current.toDF("holder", "least"), ["holder"], "inner"
            )
            propagated = propagate(labels.rows.filter("is_new").drop("is_new"))
            candidates = current.withColumn("before", col("least")).unionByName(
                jumped.drop("holder").unionByName(propagated), allowMissingColumns=True
            )
            updated = candidates.groupBy("node").agg(
                F.min("least").alias("least"),
                (F.min("least") < F.min("before")).alias("is_new"),
            )
            previous, labels = labels, stage(updated, "lots", new=changes)
            previous.discard()
    return labels
