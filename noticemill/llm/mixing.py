"""Mix sources to target weights by systematic sampling.

A document's expected number of copies is its source's target divided by its source's size. A running
total of these expectations is computed per source and shifted by one random offset. A document is
emitted once for each integer the total crosses at that document. Documents are sorted by size, so a
source's sampled word count differs from its target by less than its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from noticemill.llm.corpus import (
    WORD_PATTERN,
    document_key,
    join_decisions,
    deduplicate_by_key,
    temp_column_names,
    text_or_empty,
)
from noticemill.llm.expressions import constant_array, uniform_hash
from noticemill.operators.ranking import sliced_running_total
from noticemill.operators.skew import lookup_join, null_safe_join
from noticemill.sources.scratch import materialize, stage

# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(24, 12)"


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning weights round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = sliced_running_total(sources, [], [asc_nulls_last("source")], lit(1))
    weight_idx = ((col("position") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", constant_array(weight_cycle, "double")[weight_idx].alias("weight")
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a per-row sampling plan: doc_id, source, size, source_size, target, copies, document.

    Sizes are word counts. A budget of ``scale`` times the total word count is split across sources
    according to the (source, weight) rows. Each target is capped at ``max_copies`` times its source's
    size, and the excess is redistributed to the other sources.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Documents without words are never sampled. Duplicate
    rows are sampled individually. The plan is deterministic for a given seed.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = stage(
        docs.select(
            document_key("source").alias("document"), "source", word_count.alias("size")
        ),
        "sizes",
        words=F.sum("size"),
    )
    budget = scale * (doc_sizes.measured["words"] or 0)
    targets = _compute_source_targets(doc_sizes.rows, weights, budget, max_copies)
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    expected_copies = lookup_join(
        doc_sizes.rows, targets, ["source"], "inner", null_safe=True
    ).withColumns(
        {
            "expected": sampling_rate.cast(_DECIMAL_TYPE),
            "lot": xxhash64("document", lit(seed)),
        }
    )
    running_totals = sliced_running_total(
        expected_copies, ["source"], ["size", "lot"], col("expected")
    )
    doc_sizes.discard()

    shifted_total = col("position") + uniform_hash("source", lit(seed)).cast(
        _DECIMAL_TYPE
    )
    num_copies = floor(shifted_total) - floor(shifted_total - col("expected"))
    return running_totals.select(
        "document.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        num_copies.cast("int").alias("copies"),
        "document",
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` as many times as the plan specifies, with ids unchanged.

    Rows with the same id, text and source are deduplicated, and one row supplies all their copies.
    """
    (copies_col,) = temp_column_names(docs, "copies")
    copy_counts = stage(
        plan.groupBy("document").agg(
            F.sum("copies").alias(copies_col), count("*").alias("rows")
        ),
        "drawn",
        repeated=count_if(col("rows") > 1),
    )
    join_key = document_key("source")
    if copy_counts.measured["repeated"]:
        docs = deduplicate_by_key(docs, join_key)
    sampled = join_decisions(
        docs,
        join_key,
        copy_counts.rows.filter(col(copies_col) > 0).drop("rows"),
        "inner",
    )
    copy_counts.discard()
    return sampled.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return (source, source_size, target), allocating the word budget by weighted water-filling."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast(_DECIMAL_TYPE)).alias("weight")
    )
    sources = materialize(
        null_safe_join(source_sizes, weights, ["source"], "left"), "sources"
    )
    weight = greatest("weight", lit(0))
    cap = col("source_size") * max_copies

    words_per_weight = 0.0
    while True:
        at_cap = cap <= weight * words_per_weight
        capped_words, active_weight = sources.agg(
            F.sum(when(at_cap, cap)), F.sum(when(~at_cap, weight))
        ).first()
        next_estimate = (
            (budget - (capped_words or 0)) / float(active_weight)
            if active_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            target = least(cap, weight * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_estimate
