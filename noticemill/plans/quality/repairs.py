"""Suggested corrections for the two event grouping keys, ``subject_id`` and ``event_type``.

Rows without a company id are grouped into one result row per event type, regardless of company.
A misspelt event type splits an event into two groups and misses the sentiment lookup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, struct

from noticemill.functions.dates import max_dt, min_dt
from noticemill.functions.text import normalize_company_name, all_non_empty
from noticemill.operators.matching import one_edit_pairs
from noticemill.operators.skew import lookup_join
from noticemill.sources.scratch import materialize
from noticemill.sources.tables import read_table


def infer_subject_ids(landed: DataFrame) -> DataFrame:
    """Return the most frequent id for each company name that was landed without one.

    Names are normalized before matching, and ties go to the smallest id. The id and evidence
    columns are null for names that never appear with an id.
    """
    subject_id = nullif("subject_id", lit("")).alias("subject_id")
    name_id_counts = materialize(
        landed.filter(all_non_empty("event_subject"))
        .groupBy("event_subject", subject_id)
        .agg(count("*").alias("row_count"))
        .withColumn("normal_name", normalize_company_name("event_subject")),
        "usage",
    )
    most_frequent = F.min(struct(-col("rows"), "subject_id"))
    inferred_ids = (
        name_id_counts.filter(all_non_empty("subject_id", "normal_name"))
        .groupBy("normal_name", "subject_id")
        .agg(F.sum("row_count").alias("rows"))
        .groupBy("normal_name")
        .agg(
            most_frequent["subject_id"].alias("subject_id"),
            F.max("rows").alias("evidence_rows"),
            (F.max("rows") / F.sum("rows")).alias("evidence_share"),
        )
    )
    without_id = name_id_counts.filter(col("subject_id").isNull()).drop("subject_id")
    return lookup_join(without_id, inferred_ids, ["normal_name"]).drop("normal_name")


def infer_event_types(landed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Suggest a known event type for each landed type that is not in the vocabulary.

    An exact match after normalization (``spelling``) takes precedence over a match at edit distance
    one (``typo``). Ties are broken lexicographically. An unmatched type may be a new one.
    """
    unknown_types = materialize(
        landed.filter(all_non_empty("event_type"))
        .groupBy("event_type")
        .agg(
            count("*").alias("row_count"),
            min_dt(col("dt")).alias("first_dt"),
            max_dt(col("dt")).alias("last_dt"),
        )
        .join(vocabulary, "event_type", "anti")
        .withColumn("form", normalize_company_name("event_type")),
        "unknown_types",
    )
    known_types = vocabulary.groupBy(
        normalize_company_name("event_type").alias("known_form")
    ).agg(F.min("event_type").alias("suggested_type"))
    unknown_forms = (
        unknown_types.filter(all_non_empty("form")).select("form").distinct()
    )
    known_forms = known_types.filter(all_non_empty("known_form")).select("known_form")
    exact_matches = known_forms.select(
        col("known_form").alias("form"), "known_form", lit("spelling")
    )
    fuzzy_matches = one_edit_pairs(unknown_forms, known_forms).withColumn(
        "reason", lit("typo")
    )
    best_matches = (
        fuzzy_matches.union(exact_matches)
        .join(known_types, "known_form")
        .groupBy("form")
        .agg(F.min(struct("reason", "suggested_type")).alias("best"))
    )
    return lookup_join(unknown_types, best_matches, ["form"]).select(
        "event_type",
        "row_count",
        "first_dt",
        "last_dt",
        "best.suggested_type",
        "best.reason",
    )


def subject_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a company id for events landed without one, based on their company name."""
    return infer_subject_ids(read_table(spark, data_dir, "landed_events"))


def event_type_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event types missing from the vocabulary, each with its likely known match."""
    landed = read_table(spark, data_dir, "landed_events")
    return infer_event_types(landed, read_table(spark, data_dir, "event_types"))
