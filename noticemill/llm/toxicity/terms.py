"""Extract hashed terms from text and select those that predict toxicity.

Each word yields several terms: the word itself, and its prefixes of three to eight letters as
stems, which generalize across word forms. Every term is hashed into a fixed range, which bounds the
vocabulary size. Stems have odd hashes and whole words have even hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, octet_length, try_divide, zeroifnull

from noticemill.llm import arrays

TERM_BITS = 24
_STEM_LENGTHS = range(3, 9)
_ROW_BITS = 32
# Cap each text's contribution to a stem's count, even if a long text has many forms of it.
_MAX_TERM_FREQUENCY = 4


class Terms(NamedTuple):
    """Tokenized texts: the row index of each word, and the word index and hash of each term."""

    word_rows: np.ndarray
    words: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphanumeric: np.ndarray) -> "Terms":
        """Tokenize texts into lowercase alphanumeric words and extract their terms."""
        lowercased = pc.utf8_lower(texts)
        code_points = arrays.decode_code_points(arrays.to_byte_buffer(lowercased)[0])
        offsets = arrays.lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
        words = arrays.Words.find(code_points, alphanumeric[code_points], offsets)
        word_indices, hashes = [], []
        for stem_length in (0, *_STEM_LENGTHS):
            word_indices.append(np.flatnonzero(words.lengths >= stem_length))
            hashed = words.hashes(word_indices[-1], stem_length) >> 65 - TERM_BITS
            hashes.append(hashed.view(np.int64) * 2 + (stem_length > 0))
        return cls(words.rows, np.concatenate(word_indices), np.concatenate(hashes))

    def uses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (term, row, capped count of distinct words with the term), sorted by term."""
        postings = self.hashes << _ROW_BITS | self.word_rows[self.words]
        is_first = np.zeros(len(self.word_rows), dtype=bool)
        # Whole words precede stems in the term arrays.
        is_first[np.unique(postings[: len(is_first)], return_index=True)[1]] = True
        postings, counts = np.unique(postings[is_first[self.words]], return_counts=True)
        return *np.divmod(postings, 2**_ROW_BITS), np.minimum(
            counts, _MAX_TERM_FREQUENCY
        )


def alphanumeric_mask() -> np.ndarray:
    """Return a boolean mask of word characters, indexed by code point."""
    return np.isin(arrays.character_class_table(), (arrays.LETTER, arrays.NUMBER))


def telling_terms(
    examples: DataFrame, min_evidence: float, min_lift: float
) -> pa.Table:
    """Return (term, evidence, lift) for the terms that predict toxicity in (text, toxic) examples.

    ``toxic`` is a probability. Within a text, a term counts once per distinct word containing it, so
    a stem with many forms can be detected from few examples. ``evidence`` is the log-likelihood
    ratio of the term's toxic rate against the base rate over all text, and ``lift`` is
    (toxic rate - base rate) / (1 - base rate). A single toxic text is never enough to select a term.
    """
    alphanumeric = alphanumeric_mask()

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for texts in arrays.iter_slices([batch["text"]]):
                term, row, freq = Terms.of(texts, alphanumeric).uses()
                is_start = arrays.run_start_mask(term)
                counts = {
                    "uses": freq,
                    "toxic_uses": freq * labels[row],
                    "toxic_texts": labels[row],
                }
                sums = {
                    k: np.add.reduceat(n, np.flatnonzero(is_start))
                    for k, n in counts.items()
                }
                yield pa.record_batch({"term": term[is_start], **sums})
                labels = labels[len(texts) :]

    n_toxic = F.sum("toxic_uses")
    n_total = F.sum("uses")
    text_bytes = octet_length("text")

    def partial_llr(count: Column, rate: float) -> Column:
        return zeroifnull(count * log(try_divide(count, n_total * rate)))

    base_rate = (
        examples.agg(
            try_divide(F.sum(col("toxic") * text_bytes), F.sum(text_bytes))
        ).first()[0]
        or 0
    )
    return (
        examples.select("text", "toxic")
        .mapInArrow(
            count_terms,
            "term bigint, uses bigint, toxic_uses double, toxic_texts double",
        )
        .groupBy("term")
        .agg(
            (
                partial_llr(n_toxic, base_rate)
                + partial_llr(n_total - n_toxic, 1 - base_rate)
            ).alias("evidence"),
            try_divide(n_toxic / n_total - base_rate, lit(1 - base_rate)).alias("lift"),
            (F.round(F.sum("toxic_texts")) > 1).alias("recurs"),
        )
        .filter((col("evidence") >= min_evidence) & (col("lift") >= min_lift))
        .filter("recurs")
        .drop("recurs")
        .toArrow()
        .sort_by("term")
    )
