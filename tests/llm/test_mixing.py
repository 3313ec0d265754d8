"""Tests for source mixing by systematic sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest

from noticemill.llm.mixing import apply_mixture, cyclic_weights, plan_mixture
from noticemill.llm.queries import source_mixture
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_passed_through,
    add_colliding_columns,
)
from tests.support import sample_dir, to_sorted_tuples

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def make_source_docs(spark, sizes_by_source):
    """Build a DataFrame of documents with the given word counts for each source."""
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], DOCS_SCHEMA)


def make_weights_df(spark, *weights):
    return spark.createDataFrame(weights, "source string, weight double")


def assert_near_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
        rate = row.target / row.source_size if row.size else 0
        assert math.floor(rate) <= row.copies <= min(math.ceil(rate), 3)
    for source_rows in by_source.values():
        sampled_words = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_words - source_rows[0].target) <= max(
            row.size for row in source_rows
        )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = make_source_docs(
        spark, dict.fromkeys([None, "b", "Z", "😀", "～", "a10", "a2"], [1])
    )
    weights = dict(cyclic_weights(docs_df, (5, 2, 1)).collect())
    assert weights == {"Z": 5, "a10": 2, "a2": 1, "b": 5, "～": 2, "😀": 1, None: 5}


def test_redistributes_excess_from_capped_sources(spark):
    # Of 1000 words, a's share of 556 is capped at 30. Then b's share of 485 is capped at 300.
    docs_df = make_source_docs(
        spark, {"a": [10], "b": [40, 60], "c": [400], None: [490]}
    )
    weights_df = make_weights_df(spark, ("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0))
    rows = plan_mixture(docs_df, weights_df).collect()
    assert {row.source: row.target for row in rows} == {
        "a": 30,
        "b": 300,
        "c": 335,
        None: 335,
    }
    assert_near_targets(rows)


def test_plan_for_skewed_sources_meets_targets_and_is_deterministic(spark, as_if_huge):
    rng = random.Random(2)
    counts = {"hot": 900, "a": 300, "b": 250, "c": 40}
    docs_df = make_source_docs(
        spark, {s: [rng.randint(1, 90) for _ in range(n)] for s, n in counts.items()}
    )
    weights_df = cyclic_weights(docs_df, (5, 2, 1))
    plan_df = plan_mixture(docs_df, weights_df)
    assert_near_targets(plan_df.collect())
    assert to_sorted_tuples(plan_df) == to_sorted_tuples(
        plan_mixture(docs_df.repartition(5), weights_df)
    )
    assert to_sorted_tuples(plan_df) != to_sorted_tuples(
        plan_mixture(docs_df, weights_df, seed=1)
    )


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = [(*doc, None) for doc in EDGE_CASE_DOCS] + [
        (1, "w " * 100_000, "big"),
        (2, "no weight", "x"),
    ]
    docs_df = add_colliding_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    plan_df = plan_mixture(
        docs_df, make_weights_df(spark, (None, 1.0), ("big", 1.0), ("x", None)), scale=9
    )
    mixed_df = apply_mixture(docs_df, plan_df)
    expected = Counter([row for row in rows[:-1] if (row[1] or "").strip()] * 3)
    assert (
        Counter(to_sorted_tuples(mixed_df.select("doc_id", "text", "source")))
        == expected
    )
    assert mixed_df.columns == docs_df.columns
    assert_passed_through(mixed_df)


def test_handles_empty_input(spark):
    docs_df = make_source_docs(spark, {})
    assert (
        apply_mixture(
            docs_df, plan_mixture(docs_df, cyclic_weights(docs_df, (1,)))
        ).collect()
        == []
    )


def test_query_allocates_full_word_budget(spark):
    rows = source_mixture(spark, sample_dir("sf0.01")).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_near_targets(rows)
