"""Score text quality using weak supervision.

Each rule flags a text, passes it, or abstains if its metric falls between the thresholds or the text
is too short. The label model learns each rule's reliability from the whole corpus. Filtering uses the
posterior probability of good quality, so one false positive does not reject a good document.

Texts are read once and never shuffled: all metrics are row-level array and string expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from noticemill.llm.corpus import WORD_PATTERN, extract_matches, text_or_empty
from noticemill.llm.expressions import let
from noticemill.llm.label_model import ABSTAIN, FLAG, PASS, fit_label_model
from noticemill.sources.scratch import materialize

# Common stop words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for on with as was are by be this
    der die das und den von zu mit ist im nicht für auf ein eine
    le la les de des et un une est en dans pour au sur que
    el los las y del por con se una para
""".split()

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}{2,}"
_NGRAM_SIZE = 3
# Below this word count, ratios are too noisy and the rules abstain.
_MIN_EVIDENCE_WORDS = 20


def score_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the metrics and the filter decision for each row, including duplicates.

    ``flags`` lists the rules that flagged the text and ``quality`` is the probability that it is
    good. ``base_failed`` marks texts that fail a hard filter regardless of votes: fewer than
    ``min_words`` words (including null and empty texts), or too many words in repeated trigrams.
    Any other text is ``kept`` if its quality is at least ``threshold``.
    """
    metrics_df = docs.select(
        "doc_id", inline(array(compute_text_metrics(text_or_empty())))
    )
    rules = _rule_votes()
    votes_df = materialize(metrics_df, "measures").withColumn(
        "votes", array(*rules.values())
    )
    votes = col("votes")
    model = fit_label_model(votes_df, votes)

    word_count = col("n_words")
    base_failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    scored_df = votes_df.withColumns(
        {
            "flags": F.filter(
                lit(list(rules)), lambda _, rule_idx: votes[rule_idx] == FLAG
            ),
            "quality": 1 - model.posterior(votes),
            "base_failed": base_failed,
        }
    )
    return scored_df.withColumn(
        "kept", ~base_failed & (col("quality") >= threshold)
    ).drop("votes")


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules."""

    def count_matched_bytes(*substrings: str) -> Column:
        stripped_sizes = (
            octet_length(replace(text, lit(substring))) for substring in substrings
        )
        return sum(octet_length(text) - size for size in stripped_sizes)

    def count_duplicates(items: Column) -> Column:
        return F.size(items) - F.size(array_distinct(items))

    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, count_duplicates),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_distinct_words": F.size(array_distinct(words)),
            "n_function_words": F.size(
                F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
            ),
            "n_capital_runs": regexp_count(text, lit(_UPPERCASE_PATTERN)),
            "n_exclamations": count_matched_bytes("!"),
            "n_clause_ends": count_matched_bytes(". ", ", ", ".\n") / 2,
            "n_extra_bytes": octet_length(text) - length(text),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(extract_matches(WORD_PATTERN, text), build_metrics)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal n-grams adjacent, which keeps the cost at O(n log n) for very long texts.
    """

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (item["window"] == prev_ngram) | (item["window"] == next_ngram)

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: array(*(start + n for n in range(_NGRAM_SIZE)))
        )
        return F.size(array_distinct(flatten(positions)))

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        all_distinct = F.size(array_distinct(ngrams)) == F.size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(sort_array(indexed_ngrams), count_covered_words)
        )

    def build_ngram(word: Column, i: Column) -> Column:
        return concat_ws(" ", word, *(get(words, i + n) for n in range(1, _NGRAM_SIZE)))

    start_words = F.slice(words, 1, greatest(F.size(words) - _NGRAM_SIZE + 1, lit(0)))
    return let(transform(start_words, build_ngram), count_repeated_words)


def _rule_votes() -> dict[str, Column]:
    """Map each rule name to its vote expression over the metric columns."""
    word_count = col("n_words")

    def per_word(count_col: str) -> Column:
        return when(word_count >= _MIN_EVIDENCE_WORDS, col(count_col) / word_count)

    def if_latin(metric: Column) -> Column:
        """Null out the metric for multi-byte scripts, whose words and punctuation differ from Latin."""
        return when(2 * col("n_extra_bytes") < col("word_chars"), metric)

    def vote(flag_condition: Column, pass_condition: Column) -> Column:
        return when(flag_condition, FLAG).when(pass_condition, PASS).otherwise(ABSTAIN)

    def flag_high(metric: Column, pass_below: float, flag_above: float) -> Column:
        return vote(metric > flag_above, metric < pass_below)

    def flag_low(metric: Column, flag_below: float, pass_above: float) -> Column:
        return vote(metric < flag_below, metric > pass_above)

    mean_word_length = if_latin(per_word("word_chars"))
    return {
        "symbols": flag_high(per_word("n_symbols"), pass_below=0.05, flag_above=0.1),
        "capitals": flag_high(
            per_word("n_capital_runs"), pass_below=0.1, flag_above=0.3
        ),
        "exclamations": flag_high(
            per_word("n_exclamations"), pass_below=0.05, flag_above=0.15
        ),
        "repeated_lines": flag_high(
            per_word("n_dup_lines"), pass_below=0.005, flag_above=0.02
        ),
        "repeated_phrases": flag_high(
            per_word("n_repeat_words"), pass_below=0.15, flag_above=0.35
        ),
        # Vocabulary size grows roughly as the square root of text length (Heaps' law).
        "small_vocabulary": flag_low(
            per_word("n_distinct_words") * sqrt(word_count), flag_below=3, pass_above=4
        ),
        "few_function_words": flag_low(
            if_latin(per_word("n_function_words")), flag_below=0.04, pass_above=0.1
        ),
        "few_clauses": flag_low(
            if_latin(per_word("n_clause_ends")), flag_below=0.02, pass_above=0.05
        ),
        "odd_word_length": vote(
            ~mean_word_length.between(3, 10), mean_word_length.between(3.5, 8)
        ),
    }
