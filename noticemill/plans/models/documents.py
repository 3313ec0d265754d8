"""Tokenise announcements into sets of terms.

Chinese has no spaces between words, so a term is a character n-gram within a phrase, or the whole
phrase if it is shorter. Terms and weights are stored as tables, so there is no limit on term count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, min_by

from noticemill.operators.matching import explode_text_windows
from noticemill.operators.portions import Step, plan_partitions
from noticemill.plans.text.phrases import explode_phrases
from noticemill.plans.vocabulary import filter_by_vocabulary
from noticemill.sources.scratch import materialize

# Set phrases in business Chinese are mostly four characters long.
NGRAM_SIZE = 4
# Decimal addition is exact, so sums of weights do not depend on row order.
WEIGHT_TYPE = "decimal(8, 4)"


def get_document_labels(events: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return (news_id, known_type), using each announcement's first event with a known type."""
    first_type = min_by("event_type", "auto_inc").alias("known_type")
    return filter_by_vocabulary(events, vocabulary).groupBy("news_id").agg(first_type)


def explode_terms(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per ``term``, dropping ``line_text``."""
    ngrams = explode_text_windows(explode_phrases(lines), "token", [NGRAM_SIZE])
    return ngrams.drop("token", "start").withColumnRenamed("window", "term")


def materialize_terms(lines: DataFrame, aggregate: Step) -> DataFrame:
    """Apply ``aggregate`` to each announcement's term occurrences and materialize the result.

    Tokenising yields nearly one row per character, so partitions are first sized by text length.
    """
    partition_plan = plan_partitions(lines, "news_id", F.sum(length("line_text")))
    return materialize(
        partition_plan.apply(lines, lambda df: aggregate(explode_terms(df))), "terms"
    )


def join_terms_to_documents(terms: DataFrame, documents: DataFrame) -> DataFrame:
    """Join materialized terms to ``documents``, keeping only the terms of those documents."""
    return plan_partitions(terms, "news_id", count("*")).join(terms, documents, "term")
