"""Multi-source breadth-first search over an undirected graph.

Each step expands only the frontier, and candidates for high-degree nodes are pruned before the
shuffle. A few steps cover the dense part of a graph. The remainder is mostly long chains, which the
search traverses with path doubling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from noticemill.operators.links import symmetrize_edges, following
from noticemill.operators.ranking import top_per_group
from noticemill.operators.skew import skew_join, find_hot_keys, lookup_join
from noticemill.sources.scratch import StagedTable, read_staged, stage

_SINGLE_STEPS = 10
_STEPS_PER_STRIDE = 2
# Double the stride only if the join yields at most max(edge count, this many) paths.
_FREE_PATHS = 10_000_000


def find_nearest_origin(ties: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (node, origin, hops) for every node connected to an origin.

    ``ties`` contains undirected (src, dst) edges and ``origins`` contains distinct nodes. The
    smallest origin is chosen when several are equidistant, and each origin maps to itself.
    """
    edges = symmetrize_edges(ties).distinct().withColumn("length", lit(1))
    paths = stage(edges, "links", size=count("*"))
    max_join_rows = max(paths.measured["size"], _FREE_PATHS)
    initial = origins.select("node", col("node").alias("origin"), lit(0).alias("hops"))
    levels = [_stage_level(initial)]
    depth, stride, next_doubling = 0, 1, _SINGLE_STEPS
    while True:
        with following(paths.rows) as propagate:
            while len(levels) <= next_doubling:
                frontier = levels[-1].rows.filter(col("hops") == depth)
                neighbors = propagate(frontier).withColumn(
                    "hops", col("length") + depth
                )
                # In an undirected graph, a step can only revisit nodes in the last two levels.
                candidates = read_staged(levels[-2:]).unionByName(
                    neighbors.drop("length")
                )
                nearest = top_per_group(
                    candidates, ["node"], ["hops", "origin"], 1
                ).drop("rk")
                levels.append(_stage_level(nearest.filter(col("hops") > depth)))
                depth += stride
                if levels[-1].measured["farthest"] != depth:
                    return read_staged(levels)
        paths = stage(
            _prune_visited_paths(paths.rows, read_staged(levels), depth), "paths"
        )
        if _estimate_join_rows(paths.rows, stride) <= max_join_rows:
            paths = stage(_double_paths(paths.rows, stride), "paths")
            stride = 2 * stride
            next_doubling += _STEPS_PER_STRIDE
        else:
            next_doubling += _SINGLE_STEPS


def _stage_level(level: DataFrame) -> StagedTable:
    return stage(level, "level", farthest=F.max("hops"))


def _prune_visited_paths(paths: DataFrame, visited: DataFrame, depth: int) -> DataFrame:
    """Keep paths that lead from a frontier or unvisited node to an unvisited node."""
    expanded = visited.filter(col("hops") < depth)
    remaining = paths
    for end, excluded in (("dst", visited), ("src", expanded)):
        nodes = excluded.select(col("node").alias(end))
        remaining = lookup_join(
            remaining, nodes, [end], "anti", hot=find_hot_keys(paths, [end])
        )
    return remaining


def _estimate_join_rows(paths: DataFrame, stride: int) -> float:
    """Return the number of rows the join in :func:`_double_paths` would produce."""
    incoming = (
        paths.filter(col("length") == stride)
        .groupBy("dst")
        .count()
        .toDF("via", "arriving")
    )
    outgoing = paths.groupBy("src").count().toDF("via", "leaving")
    pair_count = F.sum(col("arriving").cast("double") * col("leaving"))
    return incoming.join(outgoing, "via").agg(pair_count).first()[0] or 0


def _double_paths(paths: DataFrame, stride: int) -> DataFrame:
    """Extend shortest paths of up to ``stride`` edges to those of up to ``2 * stride`` edges."""
    longest = paths.filter(col("length") == stride).select(
        "src", col("dst").alias("via")
    )
    extended = skew_join(
        longest, paths.withColumnRenamed("src", "via"), ["via"]
    ).select("src", "dst", (col("length") + stride).alias("length"))
    return (
        paths.unionByName(extended)
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )
