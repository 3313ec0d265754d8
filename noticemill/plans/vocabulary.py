"""The event type vocabulary, which maps each event type to a sentiment.

A typical vocabulary of a few dozen types is inlined into the query as literals, which avoids a join
and allows predicate pushdown. Larger vocabularies fall back to a join.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, when

from noticemill.functions.labels import NEGATIVE
from noticemill.operators.skew import lookup_join

_MAX_INLINE_TYPES = 1000


def negative_types(vocabulary: DataFrame) -> DataFrame:
    """Return the vocabulary entries with negative sentiment."""
    return vocabulary.filter(col("event_property") == NEGATIVE)


def with_sentiment(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``event_property`` by exact match on ``event_type``; empty for an unknown or null type."""
    entries = _collect_if_small(vocabulary)
    if entries is None:
        return lookup_join(df, vocabulary, ["event_type"]).fillna(
            {"event_property": ""}
        )
    types_by_sentiment = defaultdict(list)
    for entry in entries:
        types_by_sentiment[entry.event_property].append(entry.event_type)
    cases = (
        when(col("event_type").isin(types), sentiment)
        for sentiment, types in types_by_sentiment.items()
    )
    return df.withColumn("event_property", coalesce(*cases, lit("")))


def filter_by_vocabulary(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep the rows whose ``event_type`` exactly matches a vocabulary entry."""
    entries = _collect_if_small(vocabulary)
    if entries is None:
        return lookup_join(df, vocabulary.select("event_type"), ["event_type"], "semi")
    return df.filter(col("event_type").isin([entry.event_type for entry in entries]))


def collect_type_names(vocabulary: DataFrame) -> list[str]:
    """Collect the sorted event type names, for jobs that store one value per type."""
    return sorted(
        entry.event_type for entry in vocabulary.select("event_type").collect()
    )


def _collect_if_small(vocabulary: DataFrame) -> list[Row] | None:
    entries = vocabulary.take(_MAX_INLINE_TYPES + 1)
    return entries if len(entries) <= _MAX_INLINE_TYPES else None
