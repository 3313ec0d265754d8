"""Small test corpora and shared brute-force reference implementations."""

import itertools
import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import to_sorted_tuples

Doc = tuple[int | None, str | None]

# Null IDs and texts, blank texts, a duplicate row, and an ID with two different texts.
EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the very same row"),
    (9004, "the very same row"),
    (9005, "one id"),
    (9005, "with two texts"),
    (9006, "Ünï cödé 😀 文本\x00\x0b end"),
]

# Names that the operators use for output or temporary columns.
COLLIDING_COLUMNS = """
    key _key Range _range _task _run _content _whole _runs _decided _copies _count _words _keywords
    _encoded _score _removed document node group size position count toxic votes weight kept score
""".split()

_STOP_WORDS = "the of and to in is that with for on".split()


def corpus(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows."""
    return spark.createDataFrame(list(docs), "doc_id bigint, text string")


def add_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add a column for every colliding name, plus one whose name needs quoting."""
    return docs.withColumns({name: lit("mine") for name in [*COLLIDING_COLUMNS, "a.b"]})


def assert_passed_through(result: DataFrame, *overwritten: str) -> None:
    """Assert that columns from :func:`add_colliding_columns` are intact, except ``overwritten``."""
    preserved = [
        f"`{name}`" for name in [*COLLIDING_COLUMNS, "a.b"] if name not in overwritten
    ]
    assert set(to_sorted_tuples(result.select(preserved))) == {
        ("mine",) * len(preserved)
    }


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return ["".join(rng.choices("abcdefghiklmnoprstu", k=7)) for _ in range(count)]


def random_prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` words of synthetic prose, including stop words and periods."""
    words = random_words(rng, count)
    words = [rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word for word in words]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int = 5) -> frozenset[tuple]:
    """Return the set of word shingles in a text."""
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], threshold_pct: int = 80
) -> list[tuple[int, int]]:
    """Return index pairs of sets with a Jaccard similarity of at least ``threshold_pct`` percent."""
    return [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2)
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]


def assert_matches_reference_sql(
    result: DataFrame, data_dir: str, reference_sql: str
) -> None:
    """Assert that the result matches the DuckDB reference query on the columns it returns."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(reference_sql).to_arrow_table()
    actual = result.select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
