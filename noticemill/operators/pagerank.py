"""PageRank over a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from noticemill.operators.links import following
from noticemill.operators.skew import find_hot_keys, lookup_join
from noticemill.sources.scratch import stage

# ID of the virtual node that holds the combined rank of all sinks (dangling nodes).
_VIRTUAL_NODE = ""
# Truncate lineage after this many iterations to limit recomputation when an executor is lost.
_ITERATIONS_PER_QUERY = 5


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return (node, in_links, out_links, rank) after a fixed number of PageRank iterations.

    Nodes are non-empty strings and start with equal ranks. Duplicate (src, dst) edges count once. A
    sink (a node without outgoing edges) distributes its rank across all nodes, so ranks sum to 1.
    This is modeled with ordinary weighted edges, so each iteration is one join and one aggregation.
    """
    deduped = stage(edges.distinct(), "links")
    is_sink = col("out_links") == 0
    degrees = stage(
        _compute_degrees(deduped.rows),
        "degrees",
        all=count("*"),
        sinks=count_if(is_sink),
    )
    node_count = degrees.measured["all"] or 1
    sink_count = degrees.measured["sinks"]
    weighted = stage(
        _build_weighted_edges(deduped.rows, degrees.rows, node_count), "weights"
    )
    deduped.discard()

    # Ranks are scaled by the node count, so each real node starts at 1.
    initial_rank = when(col("node") == _VIRTUAL_NODE, float(sink_count)).otherwise(1.0)
    nodes = weighted.rows.select(col("dst").alias("node")).distinct()
    ranks = nodes.withColumn("rank", initial_rank)
    checkpoint = None
    updated_rank = (1 - damping) * initial_rank + damping * F.sum(
        col("rank") * col("weight")
    )
    with following(weighted.rows) as propagate:
        for iteration in range(1, iterations + 1):
            ranks = propagate(ranks).groupBy("node").agg(updated_rank.alias("rank"))
            if iteration % _ITERATIONS_PER_QUERY == 0 or iteration == iterations:
                previous, checkpoint = checkpoint, stage(ranks, "ranks")
                ranks = checkpoint.rows
                if previous:
                    previous.discard()
    return degrees.rows.join(ranks, "node").withColumn("rank", col("rank") / node_count)


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = array(
        struct(col("src").alias("node"), lit(True).alias("leaves")),
        struct(col("dst").alias("node"), lit(False).alias("leaves")),
    )
    in_degree = count_if(~col("leaves"))
    out_degree = count_if("leaves")
    by_node = edges.select(inline(endpoints)).groupBy("node")
    return by_node.agg(in_degree.alias("in_links"), out_degree.alias("out_links"))


def _build_weighted_edges(
    edges: DataFrame, degrees: DataFrame, node_count: int
) -> DataFrame:
    """Build the (src, dst, weight) transition edges.

    The virtual node links to every node and receives a copy of every contribution to a sink.
    """
    non_sinks = degrees.filter(col("out_links") > 0)
    weights = non_sinks.select(
        col("node").alias("src"), (1 / col("out_links")).alias("weight")
    )
    targets = degrees.select(
        col("node").alias("dst"), (col("out_links") == 0).alias("to_sink")
    )
    real_edges = lookup_join(edges, weights, ["src"], "inner")
    real_edges = lookup_join(
        real_edges, targets, ["dst"], "inner", hot=find_hot_keys(edges, ["dst"])
    )
    virtual_edges = targets.withColumns(
        {"src": lit(_VIRTUAL_NODE), "weight": lit(1 / node_count)}
    )
    receivers = when(col("to_sink"), array("dst", lit(_VIRTUAL_NODE))).otherwise(
        array("dst")
    )
    # Keep the virtual node even when there are no sinks: only its edges reach every node.
    self_loop = edges.sparkSession.range(1).select(
        lit(_VIRTUAL_NODE), lit(_VIRTUAL_NODE), lit(0.0)
    )
    return (
        real_edges.unionByName(virtual_edges)
        .select("src", explode(receivers).alias("dst"), "weight")
        .union(self_loop)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
