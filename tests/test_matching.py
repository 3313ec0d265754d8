"""Tests comparing string-matching joins with brute-force results."""

import itertools
import random

from noticemill.operators.matching import find_contained_names, one_edit_pairs
from tests.support import sort_rows, to_sorted_tuples


def create_string_df(spark, column_name, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_finds_all_pairs_at_edit_distance_one(spark, at_any_size):
    char_sequences = (
        itertools.product("a甲𠮷", repeat=length) for length in (1, 2, 3, 4)
    )
    words = ["".join(chars) for chars in itertools.chain.from_iterable(char_sequences)]
    long_name = "长" * 1500 + "名" * 1500
    left = [*words, long_name, "A", "a "]
    right = [
        *words[::2],
        long_name[1:],
        long_name + "x",
        "x" + long_name[1:],
        long_name[2:],
    ]
    expected = [
        pair for pair in itertools.product(left, right) if one_edit_apart(*pair)
    ]
    result_df = one_edit_pairs(
        create_string_df(spark, "left", left), create_string_df(spark, "right", right)
    )
    assert to_sorted_tuples(result_df) == sort_rows(expected)


def test_finds_all_substring_matches(spark, at_any_size):
    rng = random.Random(0)
    lengths = (0, 1, 7, 8, 127, 128, 129, 135, 700)
    texts = ["".join(rng.choices("a甲𠮷 ", k=length)) for length in lengths]
    # Cover names of varying lengths, including ones that span block boundaries or end a text.
    spans = itertools.product((0, 120, 127, 128, 690), (1, 3, 7, 8, 10, 300))
    names = {texts[-1][start : start + length] for start, length in spans}
    names |= {texts[3], texts[4][-9:] + "a", "A", "a.*"}
    result_df = find_contained_names(
        spark.createDataFrame(list(enumerate(texts)), "number int, text string"),
        ["number"],
        "text",
        create_string_df(spark, "name", names),
    )
    expected = [
        (n, name) for n, text in enumerate(texts) for name in names if name in text
    ]
    assert to_sorted_tuples(result_df.distinct()) == sort_rows(expected)
