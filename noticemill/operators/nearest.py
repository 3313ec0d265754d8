"""Find each node's nearest ancestor origin in a hierarchy with multi-parent nodes and cycles.

Most nodes in a hierarchy have one incoming edge, and such nodes can form long chains. These chains
are first contracted by pointer jumping. The search then covers only origins and nodes with several
incoming edges, and a final join extends the result to all other nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    shiftright,
    struct,
)

from noticemill.operators.links import following
from noticemill.operators.ranking import top_per_group
from noticemill.operators.sizes import fits_broadcast, total_bytes
from noticemill.operators.skew import find_hot_keys, lookup_join
from noticemill.sources.scratch import read_staged, stage

_NEAREST_FIRST = ["hops", "origin"]


def find_nearest_other_origin(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (node, origin, hops) for every node reachable from an origin other than itself.

    ``edges`` contains directed (src, dst) edges and ``origins`` contains distinct nodes. The
    smallest origin is chosen when several are equidistant.
    """
    paths = _contract_chains(edges, origins)
    sources = paths.select(col("src").alias("dst")).distinct()
    junctions = _find_two_nearest_origins(
        lookup_join(paths, sources, ["dst"], "semi"), origins
    )
    joined = lookup_join(
        paths, junctions.withColumnRenamed("node", "src"), ["src"], "inner"
    )
    candidates = joined.filter(col("dst") != col("origin")).select(
        col("dst").alias("node"), "origin", (col("hops") + col("length")).alias("hops")
    )
    return top_per_group(candidates, ["node"], _NEAREST_FIRST, 1).drop("rk")


def _contract_chains(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Extend each edge backward to the nearest non-relay node, returning (src, dst, length).

    A relay is a non-origin node with in-degree 1. Each iteration doubles the distance skipped. If
    an iteration resolves no paths, the remaining ones descend from cycles of relays, which are
    unreachable from any origin.
    """
    deduped = stage(edges.distinct(), "links")
    single_parent = (
        deduped.rows.groupBy(col("dst").alias("node")).count().filter("count = 1")
    )
    relays = stage(single_parent.join(origins, "node", "anti").select("node"), "relays")
    flagged = deduped.rows.withColumn("length", lit(1))
    for end in ("src", "dst"):
        flags = relays.rows.select(
            col("node").alias(end), lit(True).alias(f"{end}_relays")
        )
        flagged = lookup_join(
            flagged, flags, [end], hot=find_hot_keys(deduped.rows, [end])
        )

    unresolved_count = count_if("src_relays")
    paths = stage(flagged.fillna(False), "paths", open=unresolved_count)
    previous_count = None
    while paths.measured["open"] not in (0, previous_count):
        upstream = paths.rows.filter("dst_relays").select(
            col("dst").alias("src"),
            struct("src", "src_relays", "length").alias("earlier"),
        )
        extended = lookup_join(
            paths.rows.filter("src_relays"), upstream, ["src"], "inner"
        ).select(
            "earlier.src",
            "earlier.src_relays",
            "dst",
            "dst_relays",
            (col("earlier.length") + col("length")).alias("length"),
        )
        next_paths = paths.rows.filter(~col("src_relays")).unionByName(extended)
        previous = paths
        paths = stage(next_paths, "paths", open=unresolved_count)
        previous_count = previous.measured["open"]
        previous.discard()
    return paths.rows.filter(~col("src_relays")).select("src", "dst", "length")


def _find_two_nearest_origins(paths: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (node, origin, hops) for each node's two nearest origins via (src, dst, length) paths.

    An origin can reach itself through a cycle, so keeping two leaves room for a different one. Each
    iteration considers only nodes that receive a candidate, and writes only improvements.
    """
    staged_paths = stage(paths, "junction_paths")
    initial = origins.select("node", col("node").alias("origin"), lit(0).alias("hops"))
    updates = [stage(initial, "nearest", new=count("*"))]
    with following(staged_paths.rows) as propagate:
        while updates[-1].measured["new"]:
            messages = propagate(updates[-1].rows)
            distances = messages.withColumn("hops", col("hops") + col("length")).drop(
                "length"
            )
            candidates = stage(distances, "offers", size=total_bytes(distances))
            targets = candidates.rows.select("node")
            can_broadcast = fits_broadcast(targets, candidates.measured["size"])
            targets = broadcast(targets) if can_broadcast else targets.distinct()
            current = read_staged(updates).join(targets, "node", "semi")
            improved = (
                _merge_nearest_candidates(current, candidates.rows)
                .filter("is_new")
                .drop("is_new")
            )
            updates.append(stage(improved, "nearest", new=count("*")))
            candidates.discard()
    staged_paths.discard()
    return _merge_nearest_candidates(read_staged(updates), updates[-1].rows).drop(
        "is_new"
    )


def _merge_nearest_candidates(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each node's two nearest origins, flagging new or improved ones with ``is_new``."""
    # Pack the flag into the low bit so that an equidistant candidate does not count as new.
    min_packed = F.min(2 * col("hops") + col("offered"))
    shortest = (
        current.withColumn("offered", lit(0))
        .unionByName(candidates.withColumn("offered", lit(1)))
        .groupBy("node", "origin")
        .agg(
            shiftright(min_packed, 1).alias("hops"),
            (min_packed % 2 == 1).alias("is_new"),
        )
    )
    return top_per_group(shortest, ["node"], _NEAREST_FIRST, 2).drop("rk")
