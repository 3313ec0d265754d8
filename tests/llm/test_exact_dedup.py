"""Tests for sort-based exact deduplication."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from noticemill.llm import exact_dedup
from noticemill.llm.exact_dedup import folded, mark_exact_duplicates
from noticemill.llm.queries import exact_duplicates
from noticemill.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_matches_reference_sql,
    assert_passed_through,
    add_colliding_columns,
    corpus,
)
from tests.support import (
    sort_rows,
    get_physical_plan,
    sample_dir,
    settings,
    to_sorted_tuples,
)

LONG_TEXT = "long " * 200_000
SKEWED_DOCS = [
    (n, "the hot text" if n % 3 == 0 else f"the hot text {n % 400}")
    for n in range(1200)
]


def collect_dedup_results(marked):
    return to_sorted_tuples(marked.select("doc_id", "keep_id", "group_size", "kept"))


def brute_force_dedup(docs, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text or ""].append(doc_id)
    rows = []
    for ids in ids_by_text.values():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        rows += [
            (member_id, keep_id, len(ids), i == ids.index(keep_id))
            for i, member_id in enumerate(ids)
        ]
    return sort_rows(rows)


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_cases_and_hot_key_match_brute_force(spark, keep, choose):
    docs = [*SKEWED_DOCS, *EDGE_CASE_DOCS, (None, "the hot text"), (0, "the hot text")]
    docs += [(-1, LONG_TEXT), (-2, LONG_TEXT), (-3, LONG_TEXT + ".")]
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        marked = mark_exact_duplicates(
            add_colliding_columns(corpus(spark, docs)), keep=keep
        )
        assert collect_dedup_results(marked) == brute_force_dedup(docs, choose)
        assert_passed_through(marked, "kept")


def test_hot_key_is_spread_across_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        marked = mark_exact_duplicates(corpus(spark, SKEWED_DOCS))
        partition_counts = (
            marked.groupBy(spark_partition_id()).agg(count("kept")).collect()
        )
    assert max(row_count for _, row_count in partition_counts) < 200
    assert "Python" not in get_physical_plan(marked)


def test_sort_key_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_sort_key", lambda content: lit("0" * 32))
    assert collect_dedup_results(
        mark_exact_duplicates(corpus(spark, SKEWED_DOCS))
    ) == brute_force_dedup(SKEWED_DOCS, min)


def test_normalization_ignores_case_and_collapses_whitespace(spark):
    docs = corpus(
        spark, [(1, " Hello \n World"), (2, "hello world "), (3, "helloworld")]
    )
    expected = [(1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True)]
    assert collect_dedup_results(mark_exact_duplicates(docs, folded)) == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(mark_exact_duplicates(corpus(spark, []))) == []


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_reference_sql(
        exact_duplicates(spark, data_dir), data_dir, EXACT_DUPLICATES_SQL
    )
