"""Roll up descendant totals in a hierarchy that may contain multi-parent nodes and cycles.

When a child has several parents, sums cannot simply be propagated upward, because a descendant must
be counted once regardless of how many paths lead to it. That requires the transitive closure. To
keep the closure small, pure subtrees of any depth are first aggregated into their roots. It then
covers only multi-parent nodes, cycles and their ancestors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from noticemill.operators.skew import skew_join, lookup_join
from noticemill.session import run_concurrently
from noticemill.sources.scratch import materialize, read_staged, stage

# Known paths serve as shortcuts only while no node has more ancestors than this.
_MOST_SHORTCUTS = 256


def descendant_totals(links: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return (node, amount, descendants, depth, amount_below) for every node with descendants.

    ``links`` contains non-null (child, parent) edges and ``amounts`` at most one (node, amount) row
    per node. ``depth`` is the maximum shortest-path distance to a descendant. A node is never its
    own descendant.
    """
    edges = links.filter(col("child") != col("parent")).distinct()
    zero_totals = dict.fromkeys(
        ("descendants", "depth", "amount_below", "knots"), lit(0)
    )
    initial = materialize(amounts.withColumns(zero_totals), "totals")
    totals, remaining_edges = _aggregate_subtrees(initial, materialize(edges, "links"))
    final_totals = _add_descendants(totals, shortest_paths(remaining_edges), totals)
    return final_totals.filter(col("descendants") > 0).drop("knots")


def shortest_paths(links: DataFrame) -> DataFrame:
    """Return (child, parent, hops) for every node-ancestor pair, given distinct edges.

    Each iteration extends the longest known paths by all known paths, doubling the search depth.
    Once a node has too many ancestors, this would generate many duplicate pairs, so the stride
    stays fixed from then on.
    """
    max_hops = F.max("hops")
    levels = [stage(links.withColumn("hops", lit(1)), "paths", longest=max_hops)]
    shortcuts = levels[0].rows
    stride = 1
    depth = 1
    can_double = True
    while levels[-1].measured["longest"] == depth:
        known_paths = read_staged(levels)
        if depth > 1 and (can_double := can_double and _has_few_ancestors(known_paths)):
            shortcuts, stride = known_paths, depth
        longest = levels[-1].rows.filter(col("hops") == depth)
        frontier = longest.select("child", col("parent").alias("via"))
        extended = (
            skew_join(frontier, shortcuts.withColumnRenamed("child", "via"), ["via"])
            .filter(col("child") != col("parent"))
            .select("child", "parent", (col("hops") + depth).alias("hops"))
        )
        candidates = known_paths.unionByName(extended)
        shortest = candidates.groupBy("child", "parent").agg(
            F.min("hops").alias("hops")
        )
        levels.append(
            stage(shortest.filter(col("hops") > depth), "paths", longest=max_hops)
        )
        depth += stride
    return read_staged(levels)


def _has_few_ancestors(paths: DataFrame) -> bool:
    return (
        paths.groupBy("child").count().filter(col("count") > _MOST_SHORTCUTS).isEmpty()
    )


def _aggregate_subtrees(
    totals: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Roll up pure subtrees, returning the updated totals and the edges outside those subtrees."""
    shared_flags = links.groupBy("child").agg((count("*") > 1).alias("is_shared"))
    flagged = materialize(lookup_join(links, shared_flags, ["child"], "inner"), "links")
    multi_parent = flagged.filter("is_shared").select("child", "parent")
    single_parent = flagged.filter(~col("is_shared")).select(
        "child", "parent", lit(1).alias("hops")
    )

    # "knots" counts edges to multi-parent children. A subtree is pure if it has none.
    shared_counts = multi_parent.select(
        col("parent").alias("node"), lit(1).alias("knots")
    )
    initial = _merge_totals(
        totals.unionByName(shared_counts, allowMissingColumns=True).fillna(0)
    )
    subtrees, cycle_nodes = _subtree_totals(
        materialize(initial, "subtrees"), single_parent
    )
    non_tree = (
        subtrees.filter(col("knots") > 0)
        .select("node")
        .union(cycle_nodes)
        .toDF("child")
    )

    rolled_up = _add_descendants(
        totals, single_parent.join(non_tree, "child", "anti"), subtrees
    )
    remaining_edges = multi_parent.union(
        single_parent.join(non_tree, "child", "semi").drop("hops")
    )
    return materialize(rolled_up, "totals"), materialize(remaining_edges, "links")


def _subtree_totals(totals: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return totals over single-parent ``edges``, and the nodes whose totals are unresolved.

    Uses pointer jumping: each iteration adds a node's current totals to the ancestor it points to,
    then doubles the jump distance. Pointers into a cycle never reach a root, so iteration stops
    when the number of distinct targets stops decreasing. Only cycle nodes remain at that point.
    """

    def materialize_subtrees(df: DataFrame) -> DataFrame:
        return materialize(df, "subtrees")

    jumps, previous_count = edges, None
    while (target_count := jumps.select("parent").distinct().count()) not in (
        0,
        previous_count,
    ):
        first_jump = jumps.select("child", col("parent").alias("via"))
        doubled = lookup_join(
            first_jump, jumps.withColumnRenamed("child", "via"), ["via"], "inner"
        )
        next_jumps = doubled.select("child", "parent", (2 * col("hops")).alias("hops"))
        next_totals = _add_descendants(totals, jumps, totals)
        jumps, totals = run_concurrently(
            edges.sparkSession, materialize_subtrees, [next_jumps, next_totals]
        )
        previous_count = target_count
    return totals, jumps.select("parent").distinct()


def _add_descendants(
    totals: DataFrame, paths: DataFrame, child_totals: DataFrame
) -> DataFrame:
    """Add each path's child, along with its ``child_totals``, to the parent's totals."""
    joined = lookup_join(
        paths, child_totals.withColumnRenamed("node", "child"), ["child"]
    ).fillna(0)
    contributions = joined.select(
        col("parent").alias("node"),
        lit(0).alias("amount"),
        (col("descendants") + 1).alias("descendants"),
        (col("depth") + col("hops")).alias("depth"),
        (col("amount") + col("amount_below")).alias("amount_below"),
        "knots",
    )
    return _merge_totals(totals.unionByName(contributions))


def _merge_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("node").agg(
        F.sum("amount").alias("amount"),
        F.sum("descendants").alias("descendants"),
        F.max("depth").alias("depth"),
        F.sum("amount_below").alias("amount_below"),
        F.sum("knots").alias("knots"),
    )
