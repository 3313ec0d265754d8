"""Statistical tests for whether a token was drawn at random from its encoding's alphabet."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    cbrt,
    coalesce,
    get,
    greatest,
    lit,
    position,
    regexp_count,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from noticemill.llm.expressions import let, logistic

# Alphabets, smallest first. A token's encoding is the first that contains all its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "_-",
    "mixed_base64": ascii_uppercase + ascii_lowercase + digits + "+/_-",
}

# Character classes: lowercase, uppercase and everything else.
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")
# The 13 letters that account for most text in Western European languages.
_COMMON_LETTERS = "etaoinsrhldcu"


def assess_token(token: Column) -> Column:
    """Return a struct of the token's inferred ``encoding`` and its randomness test ``p_value``.

    Five nearly independent statistics are summed into one chi-squared value: character uniformity,
    character class balance, the number of same-class runs, serial correlation, and the proportion
    of common letters, which catches short words.
    The p-value is roughly uniform for random tokens, and near 0 for words, names and paths.
    """

    def run_tests(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        class_probs = encoding["class_shares"]
        alphabet_size = F.length(alphabet).cast("double")
        length = F.length(token).cast("double")
        chars = regexp_extract_all(token, lit("."), 0)
        values = transform(chars, lambda char: position(char, alphabet) - 1)
        class_counts = array(
            *(regexp_count(token, lit(pattern)) for pattern in _CHARACTER_CLASSES)
        )
        num_runs = regexp_count(
            token, lit("|".join(f"{pattern}+" for pattern in _CHARACTER_CLASSES))
        )
        num_common = regexp_count(token, lit(f"(?i)[{_COMMON_LETTERS}]"))

        def sum_class_stats(c: Column) -> Column:
            letter_stat = _letter_frequency_statistic(
                num_common, c[0] + c[1], encoding["common_share"]
            )
            return (
                _class_balance_statistic(c, class_probs, length)
                + _runs_statistic(num_runs, c, length)
                + letter_stat
            )

        value_stat = let(
            values,
            lambda v: _uniformity_statistic(v, alphabet_size)
            + _serial_correlation_statistic(v, alphabet_size),
        )
        class_stat = let(class_counts, sum_class_stats)
        dof = F.size(array_remove(class_probs, 0.0)) + 3
        p_value = let(
            _chi_squared_to_z_score(value_stat + class_stat, dof), _normal_upper_tail
        )
        return struct(encoding["name"].alias("encoding"), p_value.alias("p_value"))

    return let(_infer_encoding(token), run_tests)


def _infer_encoding(token: Column) -> Column:
    def to_struct(name: str, alphabet: str) -> Column:
        num_lower, num_upper = (
            sum(map(predicate, alphabet)) for predicate in (str.islower, str.isupper)
        )
        class_sizes = (num_lower, num_upper, len(alphabet) - num_lower - num_upper)
        num_common = sum(char in _COMMON_LETTERS for char in alphabet.lower())
        return struct(
            lit(name).alias("name"),
            lit(alphabet).alias("alphabet"),
            lit([size / len(alphabet) for size in class_sizes]).alias("class_shares"),
            lit(num_common / (num_lower + num_upper)).alias("common_share"),
        )

    candidates = (
        when(token.rlike(f"^[{a}]+$"), to_struct(name, a))
        for name, a in ENCODINGS.items()
    )
    return coalesce(*candidates)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + zeroifnull(x))


def _uniformity_statistic(values: Column, alphabet_size: Column) -> Column:
    """Return the squared z-score of Pearson's chi-squared statistic over character counts."""

    def frequency(value: Column) -> Column:
        return F.size(values) - F.size(array_remove(values, value))

    sum_squares = _array_sum(
        transform(array_distinct(values), lambda value: frequency(value) ** 2)
    )
    return (
        _chi_squared_to_z_score(
            alphabet_size * sum_squares / F.size(values) - F.size(values),
            alphabet_size - 1,
        )
        ** 2
    )


def _class_balance_statistic(
    class_counts: Column, class_probs: Column, length: Column
) -> Column:
    """Return Pearson's chi-squared over character classes, the strongest signal for short tokens."""

    def chi_squared_term(count: Column, prob: Column) -> Column:
        return try_divide((count - prob * length) ** 2, prob * length)

    return _array_sum(zip_with(class_counts, class_probs, chi_squared_term))


def _runs_statistic(num_runs: Column, class_counts: Column, length: Column) -> Column:
    """Return the squared z-score of the Wald-Wolfowitz runs test, given the class counts."""
    sum_squares = _array_sum(transform(class_counts, lambda count: count**2))
    sum_cubes = _array_sum(transform(class_counts, lambda count: count**3))
    expected_runs = length + 1 - sum_squares / length
    numerator = (
        sum_squares * (sum_squares + length * (length + 1))
        - 2 * length * sum_cubes
        - length**3
    )
    variance = try_divide(numerator, length**2 * (length - 1))
    return when(variance > 0, (num_runs - expected_runs) ** 2 / variance).otherwise(0)


def _letter_frequency_statistic(
    num_common: Column, num_letters: Column, prob: Column
) -> Column:
    """Return the squared binomial z-score of the common-letter count, or its mean (1) with no letters."""
    score = try_divide(
        (num_common - prob * num_letters) ** 2, num_letters * prob * (1 - prob)
    )
    return coalesce(score, lit(1.0))


def _serial_correlation_statistic(values: Column, alphabet_size: Column) -> Column:
    """Return the squared z-score of the lag-1 autocorrelation of the character values."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    products = transform(
        values, lambda value, i: (value - mean) * (get(values, i + 1) - mean)
    )
    return (_array_sum(products) / variance) ** 2 / greatest(F.size(values) - 1, lit(1))


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared value to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance)


def _normal_upper_tail(score: Column) -> Column:
    """Approximate the standard normal upper tail to within 0.0002 (Bowling et al., 2009)."""
    return logistic(-1.5976 * score - 0.07056 * score**3)
