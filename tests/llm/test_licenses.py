"""Tests for license notice detection."""

import re

from noticemill.llm.licenses import Rule, scan_licenses, load_default_rules
from noticemill.llm.queries import license_notices
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_passed_through,
    add_colliding_columns,
    corpus,
)
from tests.support import sort_rows, sample_dir, read_table_rows, to_sorted_tuples

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa-4.0"],
    "the GNU Lesser General\n * Public License, version 2.1": ["gpl", "lgpl-2.1"],
    "the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "GNU Affero General Public License v3 or later": ["agpl-3.0-or-later", "gpl"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: MIT": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License. Also BSD-3-Clause.": ["bsd-3-clause", "mit"],
    "Copyright (c) 2020. Alle Rechte vorbehalten.": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "Er kam mit Lizenz, an Apache helicopter and a general in public.": [],
    "accc by byte; call rights reserved": [],
}


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_assigns_most_specific_label(spark):
    scanned_df = scan_licenses(corpus(spark, enumerate(NOTICES)))
    assert dict(scanned_df.select("text", "licenses").collect()) == NOTICES
    assert all(
        bool(row.licenses) == (0 < row.score <= 1) for row in scanned_df.collect()
    )


def test_resolves_overlaps_by_containment_priority_and_rule_order(spark):
    rules = [
        Rule("inner", 2, "b", "b c"),
        Rule("outer", 2, "b", "a b c"),
        Rule("later", 2, "b", "a b c"),
        Rule("weak", 1, "e", "d e f"),
        Rule("strong", 3, "f", "f g"),
    ]
    detections = (
        scan_licenses(corpus(spark, [(1, "A, b c d e-f g; b c")]), rules)
        .first()
        .detections
    )
    assert {(d.label, d.first_word, d.last_word): d.suppressed for d in detections} == {
        ("outer", 0, 2): False,
        ("later", 0, 2): True,
        ("inner", 1, 2): True,
        ("weak", 3, 5): True,
        ("strong", 5, 6): False,
        ("inner", 7, 8): False,
    }


def expand_pattern(pattern):
    """Return all strings a rule matches, using one placeholder per digit or word wildcard."""
    pattern = pattern.replace(r"(?: \S+){0,8}?", "(?: x)?").replace(r"\d", "1")
    pattern = re.sub(r"\[(\w)(\w)\]", r"(?:\1|\2)", pattern)
    pattern = re.sub(r"([^()])\?", r"(?:\1)?", pattern)
    if not (group := re.search(r"\(\?:([^()]*)\)(\??)", pattern)):
        return set(pattern.split("|"))
    choices = group[1].split("|") + [""] * len(group[2])
    prefix = pattern[: group.start()]
    suffix = pattern[group.end() :].removeprefix("{1,2}")
    return set().union(
        *(expand_pattern(prefix + choice + suffix) for choice in choices)
    )


def test_keyword_prefilter_has_no_false_negatives():
    rules = load_default_rules()
    assert len(rules) > 300
    for rule in rules:
        for text in expand_pattern(rule.pattern):
            assert re.fullmatch(rule.pattern, text), (rule, text)
            assert rule.keyword in text.split(" "), (rule, text)
            assert " ".join(tokenize_words(text)) == text, (rule, text)


def test_handles_edge_cases_and_long_documents(spark):
    docs = [*EDGE_CASE_DOCS, (1, "All rights reserved. " * 30_000)]
    scanned_df = scan_licenses(add_colliding_columns(corpus(spark, docs)))
    expected = [
        (n, len(tokenize_words(text)), 30_000 * (n == 1), 0.4 * (n == 1))
        for n, text in docs
    ]
    actual_df = scanned_df.selectExpr("doc_id", "n_words", "size(detections)", "score")
    assert to_sorted_tuples(actual_df) == sort_rows(expected)
    assert_passed_through(scanned_df, "score")


def test_handles_empty_input(spark):
    assert scan_licenses(corpus(spark, [])).select("licenses").collect() == []


def test_query_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    rows_by_id = {row.doc_id: row for row in license_notices(spark, data_dir).collect()}
    for doc in read_table_rows(data_dir, "documents"):
        words, row = tokenize_words(doc["text"]), rows_by_id[doc["doc_id"]]
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 3)
        )
        matches = {pos: PHRASES[ngram] for pos, ngram in ngrams if ngram in PHRASES}
        bounds = (min(matches, default=None), max(matches, default=None))
        labels = set(matches.values())
        assert row[1:6] == (len(words), len(matches), *bounds, ",".join(sorted(labels)))
        assert labels <= set(row.labels.split(","))
