"""Voters (noisy labelling functions): hand-written lexicons and patterns, plus learnt lexicons."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from noticemill.llm import arrays
from noticemill.llm.label_model import FLAG, PASS
from noticemill.llm.toxicity.terms import (
    TERM_BITS,
    Terms,
    alphanumeric_mask,
    telling_terms,
)

# Words that often, but not always, make a text abusive.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons imbecile cretin stupid dumb dimwit fool",
    "worthlessness": "loser losers worthless pathetic useless hopeless lowlife deadbeat clown",
    "disgust": "scum scumbag trash garbage filth vermin parasite disgusting vile repulsive creep",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch dickhead prick wanker",
    "german": "arschloch vollidiot trottel dummkopf abschaum drecksau mistkerl versager schlampe",
    "french": "connard connasse abruti crétin imbécile salaud salope enfoiré ordure raclure",
    "spanish": "idiota imbécil estúpido estúpida gilipollas cabrón pendejo escoria capullo",
}

_ABUSE_PATTERN = "(?:idiot|moron|stupid|dumb|fool|loser|worthless|pathetic|useless|scum|trash|ugly|joke)"

# Abusive phrases in RE2 syntax, matched case-insensitively.
PATTERNS = {
    "name_calling": rf"\byou(?:'re| are)? (?:(?:an?|so|such|just|total) ){{0,3}}{_ABUSE_PATTERN}\b",
    "dismissal": r"\b(?:shut up|get lost|go to hell|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"\b(?:kill yourself|drop dead|go die|hope you die|you deserve to die)\b",
    "masked_profanity": r"\b(?:f[*#@]{1,3}c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t)",
}

# Minimum (evidence, lift) for a term to be a likely or a high-confidence toxicity signal.
LIKELY_THRESHOLDS = (7.0, 0.5)
_CONFIDENT_THRESHOLDS = (14.0, 0.85)
# Lexicon hits are dense if a text has at least one per this many words.
_DENSITY_THRESHOLD = 150
# Length of a passage (a sliding window over the text), in words.
_PASSAGE_LENGTH = 300


class ToxicitySignals(NamedTuple):
    """Per-text word count, hits per lexicon (last column: any lexicon) and pattern matches.

    ``peaks`` holds the maximum hits in any one passage. Benign uses of a word accumulate in long
    texts but, unlike abuse, are spread far apart.
    """

    words: np.ndarray
    hits: np.ndarray
    peaks: np.ndarray
    patterns: np.ndarray

    def votes(self) -> np.ndarray:
        """Return three votes based on overall hit counts, then one per lexicon and pattern."""
        total_hits = self.hits[:, -1]
        is_dense = total_hits * _DENSITY_THRESHOLD >= self.words
        count_flags = [
            (total_hits >= 2) & is_dense,
            (total_hits >= 4) & is_dense,
            self.peaks[:, -1] >= 2,
        ]
        flags = np.column_stack([*count_flags, self.hits[:, :-1] > 0, self.patterns])
        return np.where(flags, FLAG, PASS).astype(np.int32)


@dataclass(frozen=True)
class Voters:
    """Sorted term hashes, their lexicon membership matrix, and the regex patterns."""

    terms: np.ndarray
    membership: np.ndarray
    patterns: tuple[str, ...]
    alphanumeric: np.ndarray

    @classmethod
    def assemble(
        cls,
        lexicons: Mapping[str, str],
        patterns: Mapping[str, str],
        labelled: DataFrame,
    ) -> "Voters":
        """Build voters from the given lexicons and patterns, plus four lexicons learnt from
        (text, toxic) examples: high-confidence words and stems, and likely words and stems.
        """
        alphanumeric = alphanumeric_mask()
        lexicon_hashes = (
            Terms.of(pa.array([words]), alphanumeric).hashes
            for words in lexicons.values()
        )
        groups = [hashes[hashes % 2 == 0] for hashes in lexicon_hashes]
        predictive_terms = telling_terms(labelled, *LIKELY_THRESHOLDS)
        term, evidence, lift = (
            column.to_numpy() for column in predictive_terms.columns
        )
        confident = (evidence >= _CONFIDENT_THRESHOLDS[0]) & (
            lift >= _CONFIDENT_THRESHOLDS[1]
        )
        groups += [
            term[tier & (term % 2 == is_stem)]
            for tier in (confident, ~confident)
            for is_stem in (0, 1)
        ]
        terms = arrays.sorted_distinct(np.concatenate(groups))
        membership = np.column_stack(
            [np.isin(terms, group) for group in (*groups, terms)]
        )
        return cls(terms, membership, tuple(patterns.values()), alphanumeric)

    def read(self, texts: pa.Array, terms: Terms) -> ToxicitySignals:
        """Extract signals from a batch of texts. A word counts once even if several terms match."""
        hit_indices = np.flatnonzero(isin_hashes(terms.hashes, self.terms))
        lexicon_masks = self.membership[
            np.searchsorted(self.terms, terms.hashes[hit_indices])
        ].T

        def count_per_text(word_indices: np.ndarray | slice) -> np.ndarray:
            return np.bincount(terms.word_rows[word_indices], minlength=len(texts))

        def count_peak_hits(word_indices: np.ndarray) -> np.ndarray:
            rows = terms.word_rows[word_indices]
            max_hits = np.zeros(len(texts), np.int64)
            # Pad between texts so that a window never spans two of them.
            positions = word_indices + rows * _PASSAGE_LENGTH
            window_hits = np.searchsorted(
                positions, positions + _PASSAGE_LENGTH
            ) - np.arange(len(positions))
            np.maximum.at(max_hits, rows, window_hits)
            return max_hits

        hit_words = [
            arrays.sorted_distinct(terms.words[hit_indices[mask]])
            for mask in lexicon_masks
        ]
        hits = np.column_stack(
            [count_per_text(word_indices) for word_indices in hit_words]
        )
        peaks = np.column_stack(
            [count_peak_hits(word_indices) for word_indices in hit_words]
        )
        matches = [
            pc.match_substring_regex(texts, regex, ignore_case=True)
            for regex in self.patterns
        ]
        pattern_flags = np.array(matches, dtype=bool).reshape(-1, len(texts)).T
        return ToxicitySignals(count_per_text(slice(None)), hits, peaks, pattern_flags)


def isin_hashes(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the term hashes that are in ``vocabulary``, using a bitset."""
    bitset = np.zeros(2**TERM_BITS // 8, np.uint8)
    np.bitwise_or.at(bitset, vocabulary >> 3, (1 << (vocabulary & 7)).astype(np.uint8))
    return bitset[hashes >> 3] >> (hashes & 7).astype(np.uint8) & 1 == 1
