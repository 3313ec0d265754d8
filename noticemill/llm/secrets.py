"""Detect credentials in text using regex patterns and statistical randomness tests.

Every long token is run through the tests in :mod:`noticemill.llm.randomness`. Random tokens have
uniform p-values and other tokens have low ones, so the upper half of the p-value range estimates
the number of random tokens (Storey, 2002). That gives, for each encoding and length bucket, the
minimum p-value at which tokens can be reported while controlling the false discovery rate. The
tests have less power on short tokens, which therefore get a stricter threshold than long ones.

Texts are read once and never shuffled. Only a fixed-size histogram is collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    explode,
    floor,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from noticemill.llm.corpus import extract_matches, text_or_empty
from noticemill.llm.expressions import constant_array, let, prefix_sums
from noticemill.llm.randomness import assess_token
from noticemill.sources.scratch import materialize

# Finding kinds, in tie-break order for findings with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"
_TOKEN_CHAR_PATTERN = r"[\p{Alnum}+/_-]"

# Number of equal-width p-value histogram bins. Tokens in the lowest bin are never reported.
_NUM_BINS = 100


def scan_secrets(
    docs: DataFrame, min_token_length: int = 12, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return ``doc_id`` and a ``findings`` array for each input row, including duplicates.

    A finding is a struct of ``kind``, ``start`` and ``end`` (0-based code points, end exclusive),
    plus ``encoding`` and ``p_value`` for the ``random`` kind. Findings are sorted by start and then
    in :data:`SECRET_KINDS` order, and findings of different kinds may overlap. An assignment's span
    includes the key name. Null or empty text yields an empty array.

    Only tokens of at least ``min_token_length`` characters are tested for randomness. The default
    matches the minimum length of an assigned secret.
    """
    text = text_or_empty()
    tokens = _find_spans(
        text, f"{_TOKEN_CHAR_PATTERN}{{{min_token_length},}}", "random", assess_token
    )
    scanned = materialize(
        docs.select(
            "doc_id", _find_pattern_spans(text).alias("matched"), tokens.alias("tokens")
        ),
        "secrets",
    )
    thresholds = _compute_fdr_thresholds(
        scanned.select(explode("tokens")), false_discovery_rate
    )
    random_tokens = F.filter(
        "tokens", lambda token: _p_value_bin(token) >= thresholds[_stratum(token)]
    )
    sorted_findings = sort_array(concat("matched", random_tokens))
    findings = transform(sorted_findings, lambda finding: finding.dropFields("order"))
    return scanned.select("doc_id", findings.alias("findings"))


def _null_test_result(_: Column) -> Column:
    return lit(None).cast("struct<encoding: string, p_value: double>")


def _find_spans(
    text: Column,
    pattern: str,
    kind: str,
    assess: Callable[[Column], Column] = _null_test_result,
) -> Column:
    """Return a finding per regex match. Offsets are prefix sums of the gap and match lengths."""

    def build_finding(match: Column, end: Column) -> Column:
        return let(
            assess(match),
            lambda result: struct(
                (end - length(match)).alias("start"),
                lit(SECRET_KINDS.index(kind)).alias("order"),
                end.alias("end"),
                lit(kind).alias("kind"),
                result["encoding"].alias("encoding"),
                result["p_value"].alias("p_value"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.slice(split(text, pattern), 1, size(matches)))
        gaps = gaps.otherwise(matches)
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(matches, prefix_sums(lengths), build_finding)

    return let(extract_matches(pattern, text), locate_matches)


def _find_pattern_spans(text: Column) -> Column:
    def drop_short_assignments(spans: Column) -> Column:
        def filter_by_value_length(values: Column) -> Column:
            return F.filter(
                spans, lambda _, i: length(values[i]) >= _MIN_ASSIGNED_VALUE_LENGTH
            )

        valid_spans = let(
            extract_matches(_ASSIGNMENT_PATTERN, text, 2), filter_by_value_length
        )
        return when(size(spans) > 0, valid_spans).otherwise(spans)

    return concat(
        let(_find_spans(text, _ASSIGNMENT_PATTERN, "assign"), drop_short_assignments),
        _find_spans(text, _ACCESS_KEY_PATTERN, "access"),
        _find_spans(text, _HEX_PATTERN, "hex"),
    )


def _stratum(token: Column) -> Column:
    """Return a token's stratum key: its encoding and length bucket (two buckets per doubling)."""
    length_bucket = floor(2 * log2(token["end"] - token["start"]))
    return concat_ws(" ", token["encoding"], length_bucket)


def _p_value_bin(token: Column) -> Column:
    return least(floor(token["p_value"] * _NUM_BINS), lit(_NUM_BINS - 1))


def _compute_fdr_thresholds(tokens: DataFrame, fdr: float) -> Column:
    """Return a map column from each stratum to the lowest p-value bin to report."""
    histograms: dict[str, list[int]] = defaultdict(lambda: [0] * _NUM_BINS)
    token = tokens[0]
    for stratum, bin_id, count in (
        tokens.groupBy(_stratum(token), _p_value_bin(token)).count().collect()
    ):
        histograms[stratum][bin_id] = count
    min_bins = [
        _find_threshold_bin(histogram, fdr) for histogram in histograms.values()
    ]
    return map_from_arrays(
        constant_array(histograms, "string"), constant_array(min_bins, "int")
    )


def _find_threshold_bin(histogram: list[int], fdr: float) -> int:
    """Return the lowest cutoff bin with an estimated false discovery rate of at most ``fdr``.

    One standard error is added to the random token count so a rare secret is not lost to noise.
    """
    upper_half_count = sum(histogram[_NUM_BINS // 2 :])
    random_per_bin = (upper_half_count + math.sqrt(upper_half_count + 1)) / (
        _NUM_BINS // 2
    )
    return next(
        min_bin
        for min_bin in range(1, _NUM_BINS)
        if random_per_bin * (_NUM_BINS - min_bin)
        >= (1 - fdr) * sum(histogram[min_bin:])
    )
