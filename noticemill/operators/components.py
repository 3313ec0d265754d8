"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its edges and picks a root for each. A
node seen by several tasks connects their roots, and those edges form the next, much smaller graph.
Roots are chosen by a newly seeded hash each time, so the number of iterations is logarithmic in the
graph's size, regardless of its diameter (Łącki, Mirrokni and
Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    size,
    xxhash64,
)

from noticemill.operators.links import symmetrize_edges
from noticemill.operators.skew import lookup_join
from noticemill.sources.scratch import stage

# Maximum number of Arrow batches merged at once, to bound task memory.
_BATCHES_PER_MERGE = 100
# Target edge count per task. Contraction is effective only when a task has many edges.
_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame, count: int | None = None) -> DataFrame:
    """Map each ``node`` of the non-null (src, dst) string edges to a ``component``.

    Each component is identified by one of its nodes. A self-loop adds a node without connecting it
    to any other. ``count`` is the number of edges, if known.
    """
    levels = []
    for seed in itertools.count():
        roots = (
            _local_roots(edges, seed, count)
            .groupBy("node")
            .agg(
                min_by("root", xxhash64("root", lit(seed))).alias("component"),
                # A node gets one root per local merge it appears in, regardless of its degree.
                collect_set("root").alias("roots"),
            )
        )
        levels.append(stage(roots, "roots", ties=F.sum(size("roots") - 1)))
        if not (count := levels[-1].measured["ties"]):
            break
        root_edges = (
            levels[-1].rows.select("component", explode("roots")).toDF("src", "dst")
        )
        edges = root_edges.filter(col("src") != col("dst")).distinct()

    resolved = levels.pop()
    for level in reversed(levels):
        mapping = resolved.rows.select("node", "component").toDF("component", "into")
        labels = lookup_join(level.rows, mapping, ["component"]).select(
            "node", coalesce("into", "component").alias("component")
        )
        previous = resolved
        resolved = stage(labels, "components")
        level.discard()
        previous.discard()
    return resolved.rows.select("node", "component")


def _local_roots(edges: DataFrame, seed: int, count: int | None) -> DataFrame:
    """Return (node, root) for the local components within each partition."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        while buffered := list(itertools.islice(batches, _BATCHES_PER_MERGE)):
            table = pa.Table.from_batches(buffered)
            node_ids = pa.chunked_array(table["src"].chunks + table["dst"].chunks)
            encoded = (
                node_ids.cast(pa.large_string()).combine_chunks().dictionary_encode()
            )
            codes = encoded.indices.to_numpy()
            # Reindex nodes in hash order so that a component's root is its smallest index.
            hashes = np.empty(len(encoded.dictionary), dtype=np.int64)
            hashes[codes] = np.concatenate([table["src_hash"], table["dst_hash"]])
            hash_order = np.argsort(hashes)
            nodes = encoded.dictionary.take(hash_order)
            left, right = np.argsort(hash_order)[codes].reshape(2, -1)

            parent = np.arange(len(nodes))
            while (unmerged := left != right).any():
                left, right = left[unmerged], right[unmerged]
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(parent, grandparent := parent[parent]):
                    parent = grandparent
                left, right = parent[left], parent[right]

            output_schema = pa.schema(
                [("node", node_ids.type), ("root", node_ids.type)]
            )
            for indices in np.array_split(np.arange(len(nodes)), len(buffered)):
                columns = {
                    "node": nodes.take(indices),
                    "root": nodes.take(parent[indices]),
                }
                yield pa.record_batch(columns).cast(output_schema)

    # Rebalancing co-locates each node's edges and splits skewed partitions. Sorting makes retries
    # deterministic: a retried task merges the same batches and picks the same roots.
    rebalanced = symmetrize_edges(edges).hint("rebalance", "src")
    if count:
        rebalanced = rebalanced.coalesce(math.ceil(count / _EDGES_PER_TASK))
    sorted_edges = rebalanced.sortWithinPartitions("src", "dst")
    hashed = sorted_edges.withColumns(
        {f"{end}_hash": xxhash64(end, lit(seed)) for end in ("src", "dst")}
    )
    return hashed.mapInArrow(union_find, "node string, root string")
