"""Tests for secret scanning. All credentials in this file are fake."""

import base64
import hashlib
import random
import re
import string

import numpy as np
import pytest

from noticemill.llm.queries import secret_findings
from noticemill.llm.randomness import ENCODINGS, assess_token
from noticemill.llm.secrets import _find_threshold_bin, scan_secrets
from tests.llm.support import EDGE_CASE_DOCS, add_colliding_columns, corpus
from tests.support import sort_rows, sample_dir, read_table_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def brute_force_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_pattern_findings(row):
    return [(f.kind, f.start, f.end) for f in row.findings if f.kind != "random"]


def test_patterns_match_brute_force_on_edge_cases(spark):
    rng = random.Random(6)
    parts = [
        "ToKen",
        "api_key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    parts += ["0123abcd", "ABCDEF9", "token=", "x" * 11]
    docs = [(n, "".join(rng.choices(parts, k=60))) for n in range(300)]
    docs += [*EDGE_CASE_DOCS, (-1, "é deadbeefdeadbeef " * 20_000)]
    rows = scan_secrets(add_colliding_columns(corpus(spark, docs))).collect()
    expected = sort_rows((doc_id, brute_force_spans(text)) for doc_id, text in docs)
    assert (
        sort_rows((row.doc_id, get_pattern_findings(row)) for row in rows) == expected
    )
    assert {kind for _, spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "encoding, length", [("hex", 32), ("base32", 26), ("base62", 40)]
)
def test_random_tokens_get_nearly_uniform_p_values(spark, encoding, length):
    rng = random.Random(7)
    tokens = ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(1500)]
    docs_df = corpus(spark, enumerate(tokens))
    results = [row[0] for row in docs_df.select(assess_token(docs_df.text)).collect()]
    assert {result.encoding for result in results} == {encoding}
    for alpha in (0.05, 0.5, 0.9):
        fraction_below = np.mean([result.p_value < alpha for result in results])
        assert fraction_below == pytest.approx(alpha, abs=0.06)


def test_detects_random_keys_and_ignores_long_identifiers(spark):
    rng = random.Random(8)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(60)]
    keys += [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(60)
    ]
    stems = (
        "user account manager request handler service default factory client".split()
    )
    identifiers = ["".join(map(str.title, rng.sample(stems, 4))) for _ in range(200)]
    identifiers += [sep.join(rng.sample(stems, 4)) for sep in "/_-" for _ in range(100)]
    identifiers += [
        "A" * 40,
        string.ascii_uppercase + string.ascii_lowercase + string.digits,
        "Ab1" * 12,
    ]
    texts = [f"é use {token}, please" for token in keys + identifiers]
    rows = scan_secrets(corpus(spark, enumerate(texts))).collect()
    detected = {
        texts[r.doc_id][f.start : f.end] for r in rows for f in r.findings if f.p_value
    }
    assert len(detected & set(keys)) >= 0.95 * len(keys)
    assert len(detected - set(keys)) <= 0.05 * len(detected)


def test_detects_short_standalone_keys_among_similar_length_identifiers(spark):
    rng = random.Random(23)
    alphabet = ENCODINGS["base62"]
    key_sets = [
        {"".join(rng.choices(alphabet, k=n)) for _ in range(100)} for n in (12, 16, 19)
    ]
    stems = "account manager request handler service default factory client transaction".split()
    pairs = [rng.sample(stems, 2) for _ in range(200)]
    identifiers = [sep.join(pair) for pair in pairs for sep in ("", "_", "/")]
    identifiers += ["".join(map(str.title, pair)) for pair in pairs]
    texts = [
        f"use {token}, please" for token in sorted(set().union(*key_sets)) + identifiers
    ]
    rows = scan_secrets(corpus(spark, enumerate(texts))).collect()
    detected = [
        texts[r.doc_id][f.start : f.end] for r in rows for f in r.findings if f.p_value
    ]
    assert (
        min(len(keys.intersection(detected)) / len(keys) for keys in key_sets) >= 0.95
    )
    assert sum(token in identifiers for token in detected) <= 0.05 * len(detected)


def test_threshold_rises_when_non_random_tokens_dominate_low_p_values():
    assert _find_threshold_bin([10] * 100, 0.05) == 1
    assert _find_threshold_bin([500] * 20 + [10] * 80, 0.05) == 20


def test_handles_empty_input(spark):
    assert scan_secrets(corpus(spark, [])).select("findings").collect() == []


def test_query_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    rows_by_id = {row.doc_id: row for row in secret_findings(spark, data_dir).collect()}
    for doc in read_table_rows(data_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], brute_force_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            [span[0] for span in spans].count(kind) for kind, *_ in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
