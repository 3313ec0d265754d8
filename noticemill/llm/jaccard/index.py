"""Signature index over the shingle sets of a corpus that could meet the similarity threshold."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    inline,
    monotonically_increasing_id,
)

from noticemill.llm import arrays
from noticemill.llm.corpus import (
    document_key,
    join_decisions,
    limit_arrow_batch_size,
    text_or_empty,
)
from noticemill.llm.jaccard.shingles import (
    ShingleConfig,
    bucket_count,
    compute_set_stats,
    find_shared_slots,
    shingle_sets,
    build_shingle_config,
    to_signed_lists,
)
from noticemill.llm.jaccard.signatures import prefix_signatures
from noticemill.operators.projection import with_columns_no_pushdown
from noticemill.operators.skew import find_hot_keys, lookup_join, apply_bloom_filter
from noticemill.sources.scratch import StagedTable, stage


@dataclass(frozen=True)
class SignatureIndex:
    """Similarity join index. Documents with equal sets form an equivalence class, one ``node``.

    * ``members``: document, size and fingerprint of every row.
    * ``classes``: fingerprint, node, first document and number of copies of every non-empty set.
    * ``sets``: node, size, shared shingles and signatures of the classes that could have a match.
    """

    members: StagedTable
    classes: StagedTable
    sets: StagedTable
    percent: int

    @classmethod
    def build(cls, docs: DataFrame, width: int, percent: int) -> "SignatureIndex":
        """Index a corpus, pruning sets with too many unshared shingles (typically most sets)."""
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and a percentage is in 1..100"
            )
        limit_arrow_batch_size(docs.sparkSession)
        docs = docs.select("doc_id", "text")
        config = build_shingle_config(docs, width)
        members = stage(
            compute_set_stats(docs, config), "members", slots=F.sum("slots")
        )
        classes = (
            members.rows.filter(col("size") > 0)
            .groupBy("fingerprint", "holder", "size", "slots")
            .agg(F.min("document").alias("document"), count("*").alias("copies"))
            .sortWithinPartitions("fingerprint")
            .withColumn("node", monotonically_increasing_id())
        )
        classes = stage(classes, "classes")

        num_buckets = bucket_count(docs, members.measured["slots"] or 0)
        shared_slots = find_shared_slots(docs, config, num_buckets)
        unshared_count = col("slots") - F.size("shared")
        eligible = (
            classes.rows.join(shared_slots, "holder", "left")
            .withColumn("shared", coalesce("shared", array()))
            .filter(100 * (col("size") - unshared_count) >= percent * col("size"))
        )
        eligible = stage(eligible.select("document", "node", "shared"), "hopeful")

        eligible_keys = eligible.rows.select("document", "node")
        texts = join_decisions(docs, document_key(), eligible_keys, "inner")
        texts = texts.select("node", text_or_empty().alias("text")).dropDuplicates(
            ["node"]
        )
        record = _build_index_record(config, num_buckets, percent).alias("indexed")
        sets = (
            texts.join(eligible.rows, "node")
            .select("node", record)
            .select("node", "indexed.*")
        )
        sets = stage(sets, "sets", entries=F.sum(F.size("signatures")))
        eligible.discard()
        return cls(members, classes, sets, percent)

    def entries(self) -> DataFrame:
        """Return (node, size, commonness, signature, reach) for every signature of every set."""
        exploded = inline(arrays_zip("signatures", "reaches")).alias(
            "signature", "reach"
        )
        return self.sets.rows.select("node", "size", "commonness", exploded)

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with these sizes and this overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def compare(self, candidates: DataFrame) -> StagedTable:
        """Verify (node, other) candidates by set intersection, counting matches as ``links``.

        Returns ``common``, ``similarity``, ``is_link`` and ``rest``, the number of the node's
        shingles outside the intersection that also occur in some other set.
        """
        pairs = stage(candidates.select("node", "other").distinct(), "candidates")
        joined = pairs.rows
        for side in ("node", "other"):
            sets = self.sets.rows.select("node", "size", "shingles")
            sets = apply_bloom_filter(
                sets.toDF(side, f"{side}_size", f"{side}_shingles"), pairs.rows, side
            )
            hot_keys = find_hot_keys(pairs.rows, [side])
            joined = lookup_join(joined, sets, [side], "inner", hot=hot_keys)
        overlap = F.size(array_intersect("node_shingles", "other_shingles")).cast(
            "bigint"
        )
        common = col("common")
        sizes = (col("node_size"), col("other_size"))
        results = with_columns_no_pushdown(joined, common=overlap).select(
            "node",
            "other",
            common,
            (F.size("node_shingles") - common).alias("rest"),
            (common / (sum(sizes) - common)).alias("similarity"),
            self.suffices(common, *sizes).alias("is_link"),
        )
        results = stage(results, "compared", links=count_if("is_link"))
        pairs.discard()
        return results


def _build_index_record(
    config: ShingleConfig, num_buckets: int, percent: int
) -> Column:
    """Build a row's index record from its ``text`` and ``shared`` slots."""

    def build_records(
        sets: list[np.ndarray], levels: list[np.ndarray]
    ) -> pa.StructArray:
        signatures, overlap_bounds = zip(
            *(prefix_signatures(*pair, percent) for pair in zip(sets, levels))
        )
        columns = {
            "size": [len(shingles) for shingles in sets],
            "commonness": [set_levels.mean() for set_levels in levels],
            "shingles": to_signed_lists(
                [shingles[set_levels > 0] for shingles, set_levels in zip(sets, levels)]
            ),
            "signatures": to_signed_lists(signatures),
            "reaches": to_signed_lists(overlap_bounds),
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(
        "size bigint, commonness double,"
        " shingles array<bigint>, signatures array<bigint>, reaches array<bigint>"
    )
    def index_record_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, shared_slots in batches:
            slots = (row.values.to_numpy() for row in shared_slots)
            for texts in arrays.iter_slices([batch]):
                sets = shingle_sets(texts, config.width)
                yield build_records(
                    sets,
                    [
                        config.levels(shingles, next(slots), num_buckets)
                        for shingles in sets
                    ],
                )

    return index_record_udf("text", "shared")
