"""Tests for suffix array construction and deduplication of repeated line sequences."""

import random
from os.path import commonprefix

import pytest

from noticemill.llm.line_dedup import remove_repeated_lines
from noticemill.llm.queries import repeated_line_removal
from noticemill.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_passed_through,
    add_colliding_columns,
    corpus,
    split_words,
)
from tests.support import sort_rows, get_physical_plan, sample_dir, read_table_rows


def brute_force_line_dedup(docs, min_lines=2, min_words=50):
    """Scan documents in order with a sliding window and remove previously seen line sequences."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        nonblank = [line_no for line_no, line in enumerate(lines) if split_words(line)]
        duplicates = set()
        for i, line_no in enumerate(nonblank):
            is_long = len(split_words(lines[line_no])) >= min_words
            for length in {min_lines, 1} if is_long else {min_lines}:
                window = tuple(lines[n] for n in nonblank[i : i + length])
                if len(window) == length and window in seen:
                    duplicates.update(range(i, i + length))
                if len(window) == length:
                    seen.add(window)
        removed = {
            n
            for i in duplicates
            for n in range(nonblank[i], nonblank[i + (i + 1 in duplicates)] + 1)
        }
        cleaned[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return cleaned


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(9)
    sequences = [
        rng.choices(range(3), (6, 2, 1), k=rng.randint(1, 30)) for _ in range(25)
    ]
    sequences += [
        sequences[0],
        sequences[1][:-1] + [7],
        [0] * 32,
        [0] * 21,
        [0, 1] * 13,
    ]
    rows = [
        (document, position, symbol, len(sequence), len(sequence) - position)
        for document, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    schema = "document int, position int, symbol bigint, span int, remaining int"
    actual = (
        build_suffix_array(spark.createDataFrame(rows, schema))
        .rows.orderBy("index")
        .collect()
    )
    suffixes = [sequences[row.document][row.position :] for row in actual]
    assert [row["index"] for row in actual] == list(range(len(rows)))
    assert suffixes == sorted(suffixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert [row.lcp for row in actual] == expected_lcp


@pytest.mark.parametrize("min_lines", [1, 3])
def test_dedup_matches_brute_force_with_skewed_lines(spark, as_if_huge, min_lines):
    rng = random.Random(min_lines)
    boilerplate = [
        "menu",
        "menu",
        "menu",
        "home",
        "about us",
        "",
        " ",
        "a line of five words",
    ]

    def random_line():
        return rng.choice(boilerplate) if rng.random() < 0.8 else str(rng.random())

    docs = [
        (n, "\n".join(random_line() for _ in range(rng.randint(1, 8))))
        for n in range(150)
    ]
    cleaned_df = remove_repeated_lines(corpus(spark, docs), min_lines, min_words=5)
    assert dict(
        cleaned_df.select("doc_id", "text").collect()
    ) == brute_force_line_dedup(docs, min_lines, 5)
    assert "Python" not in get_physical_plan(cleaned_df)


def test_handles_known_examples_and_edge_cases(spark):
    long_line = "word " * 100_000
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (2, "x\n\na\n\nb\nc\n\ny\nd", "x\n\n\ny\nd", [(2, 5)]),
        (3, "c\nd", "", [(0, 1)]),
        (3, "c\nd", "", [(0, 1)]),
        (4, "e\ne\ne\ne", "e", [(1, 3)]),
        (5, "f\ng", "f\ng", []),
        (5, "f\ng", "f\ng", []),
        (None, "f\ng\nz\na\nb", "z", [(0, 1), (3, 4)]),
        (6, long_line, long_line, []),
        (7, f"own\n{long_line}", "own", [(1, 1)]),
        *((doc_id, text, text, []) for doc_id, text in EDGE_CASE_DOCS),
    ]
    cleaned_df = remove_repeated_lines(
        add_colliding_columns(corpus(spark, [case[:2] for case in cases]))
    )
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.removed)))
        for row in cleaned_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )
    assert_passed_through(cleaned_df)


def test_handles_empty_input(spark):
    assert (
        remove_repeated_lines(corpus(spark, [])).select("text", "removed").collect()
        == []
    )


def test_query_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    rows = repeated_line_removal(spark, data_dir).collect()
    assert {row.doc_id: row.text for row in rows} == brute_force_line_dedup(
        docs, min_lines=1
    )
    assert sum(row.n_removed_lines for row in rows) > 0
    distinct_lines = {
        line for _, text in docs for line in text.split("\n") if split_words(line)
    }
    remaining_lines = [
        line for row in rows for line in row.text.split("\n") if split_words(line)
    ]
    assert sorted(remaining_lines) == sorted(distinct_lines)
