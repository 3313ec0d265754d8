"""Detect license notices with an ordered list of signature rules.

Rules are regular expressions matched against a text's words, lowercased and joined by single spaces,
so punctuation, line breaks and comment markers are ignored. Each rule declares a keyword that all its
matches contain. Spark prefilters on these keywords, so only texts that contain one are sent from the
JVM to Python, where just the corresponding rules are evaluated. No shuffle is needed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    arrow_udf,
    col,
    concat_ws,
    get,
    inline,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from noticemill.llm.corpus import extract_matches, temp_column_names, text_or_empty
from noticemill.llm.expressions import let

# A word is a run of ASCII alphanumeric or non-ASCII characters. The JVM matches named character
# classes many times faster than a list of ranges.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# Priority of base phrase rules, whose labels are reported even when the match is suppressed.
BASE = 0
# Detection confidence by priority: base phrase, mention, name, version, and license text.
_CONFIDENCE = [0.4, 0.5, 0.75, 0.9, 0.98]

_DETECTIONS_SCHEMA = """array<struct<
    label: string, priority: int, first_word: bigint, last_word: bigint, suppressed: boolean>>"""


class Rule(NamedTuple):
    """A whole-word pattern and a prefilter keyword that occurs in every match."""

    label: str
    priority: int
    keyword: str
    pattern: str


def load_default_rules() -> list[Rule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    content = (
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
    )
    fields = (
        line.split(maxsplit=3)
        for line in content.splitlines()
        if line and line[0] != "#"
    )
    return [
        Rule(label, int(priority), keyword, pattern.replace("<v>", "(?:version |v ?)?"))
        for label, priority, keyword, pattern in fields
    ]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``score`` to every row.

    Detections are sorted by the zero-based index of their first word. A detection is suppressed if
    it is contained in another of equal or higher priority, or overlaps an unsuppressed one that
    outranks it. Ranking is by higher priority, then longer span, then earlier rule. ``licenses``
    holds the sorted labels of unsuppressed detections and of all base phrases, and ``score`` is the
    highest detection confidence.

    A null or empty text has no detections and a score of 0. Duplicate rows are preserved.
    """
    rules = load_default_rules() if rules is None else rules
    keywords = sorted({rule.keyword for rule in rules})

    def prefilter(lowercase_words: Column) -> Column:
        # Spark also lowercases non-ASCII letters. That preserves the word count and can only add keywords.
        words = extract_matches(_WORD_PATTERN, text_or_empty())
        return let(
            array_intersect(lowercase_words, lit(keywords)),
            lambda matched_keywords: struct(
                size(lowercase_words).cast("bigint").alias("n_words"),
                matched_keywords.alias("keywords"),
                when(size(matched_keywords) > 0, concat_ws(" ", words)).alias("words"),
            ),
        )

    def is_reported(detection: Column) -> Column:
        return ~detection["suppressed"] | (detection["priority"] == BASE)

    count_col, keywords_col, words_col = temp_cols = temp_column_names(
        docs, "count", "keywords", "words"
    )
    prefilter_expr = inline(
        array(let(extract_matches(_WORD_PATTERN, lower(text_or_empty())), prefilter))
    )
    labels = F.filter("detections", is_reported)["label"]
    max_priority = array_max(col("detections")["priority"])
    return (
        docs.select("*", prefilter_expr.alias(*temp_cols))
        .withColumns(
            {
                "n_words": col(count_col),
                "detections": _detect_licenses(rules, words_col, keywords_col),
            }
        )
        .withColumn("licenses", sort_array(array_distinct(labels)))
        .withColumn("score", zeroifnull(get(lit(_CONFIDENCE), max_priority)))
        .drop(*temp_cols)
    )


class _Match(NamedTuple):
    first: int
    last: int
    priority: int
    order: int
    label: str


def _detect_licenses(
    rules: Sequence[Rule], words_col: str, keywords_col: str
) -> Column:
    return_type = DataType.fromDDL(_DETECTIONS_SCHEMA)
    arrow_type = to_arrow_type(return_type)
    rules_by_keyword = defaultdict(list)
    for rule_idx, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append((rule, rule_idx))

    def detect(text: str | None, keywords: list[str]) -> list[tuple]:
        # Lowercasing bytes affects only A-Z.
        padded_text = f" {text} ".encode().lower()
        matches = [
            m
            for kw in keywords
            for rule in rules_by_keyword[kw]
            for m in _find_matches(padded_text, *rule)
        ]
        unsuppressed = _drop_suppressed(matches)
        return [
            (m.label, m.priority, m.first, m.last, m not in unsuppressed)
            for m in sorted(matches)
        ]

    @arrow_udf(return_type)
    def detect_batch(texts: pa.Array, matched_keywords: pa.Array) -> pa.Array:
        rows = zip(texts, matched_keywords.to_pylist())
        return pa.array(
            [detect(text.as_py(), keywords) for text, keywords in rows], arrow_type
        )

    return detect_batch(words_col, keywords_col)


def _find_matches(padded_text: bytes, rule: Rule, rule_idx: int) -> Iterator[_Match]:
    """Yield a rule's matches, converting byte offsets to word indices."""
    word_idx, byte_offset = 0, 0
    for match in re.finditer(f" (?:{rule.pattern})(?= )".encode(), padded_text):
        word_idx += padded_text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield _Match(
            word_idx,
            word_idx + match[0].count(b" ") - 1,
            rule.priority,
            rule_idx,
            rule.label,
        )


def _drop_suppressed(matches: list[_Match]) -> set[_Match]:
    """Return the matches that are not suppressed by a containing or overlapping match."""
    outermost = []
    max_end_by_priority = [-1] * len(_CONFIDENCE)
    for match in sorted(
        matches, key=lambda m: (m.first, -m.last, -m.priority, m.order)
    ):
        if max(max_end_by_priority[match.priority :]) < match.last:
            outermost.append(match)
            max_end_by_priority[match.priority] = match.last

    unsuppressed, covered_words = set(), set()
    for match in sorted(
        outermost, key=lambda m: (-m.priority, m.first - m.last, m.order)
    ):
        if covered_words.isdisjoint(span := range(match.first, match.last + 1)):
            unsuppressed.add(match)
            covered_words.update(span)
    return unsuppressed
