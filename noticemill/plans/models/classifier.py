"""Classify announcement text by event type with naive Bayes.

The model is two Parquet tables: one with a row per type, and one with a row per discriminative
term. Training uses aggregations and inference uses joins, so the model never has to fit in one
machine's memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    broadcast,
    col,
    collect_list,
    exp,
    expr,
    greatest,
    inline,
    lit,
    log,
    log1p,
    map_from_entries,
    right,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from noticemill.operators.portions import bounded_join, join_by_size, plan_partitions
from noticemill.operators.projection import with_columns_no_pushdown
from noticemill.operators.sizes import fits_broadcast
from noticemill.operators.skew import lookup_join
from noticemill.plans.models.documents import (
    WEIGHT_TYPE,
    get_document_labels,
    join_terms_to_documents,
    materialize_terms,
)
from noticemill.sources.metrics import report_metrics
from noticemill.sources.scratch import materialize, stage
from noticemill.sources.tables import read_table
from noticemill.sources.warehouse import resolve_output_dir

_SMOOTHING = 0.1


def is_held_out() -> Column:
    """Return a predicate for the holdout set used to evaluate the model (3 in 16 hex IDs)."""
    return right("news_id", lit(1)).isin("0", "1", "2")


def extract_document_terms(lines: DataFrame) -> DataFrame:
    """Extract the distinct (news_id, term) pairs from announcement lines."""
    return materialize_terms(
        lines.select("news_id", "line_text"), lambda terms: terms.distinct()
    )


def telling_terms(labelled_terms: DataFrame) -> DataFrame:
    """Return (term, uses) for terms whose distribution over types differs from that of the corpus.

    A term is selected if the log-likelihood ratio of the two distributions exceeds the chance level
    for the number of types it occurs in. ``uses`` lists each of those types with its count.
    """
    term_counts = labelled_terms.groupBy("term", "known_type").count()
    staged_counts = stage(term_counts, "counts", total=F.sum("count"))
    type_shares = staged_counts.rows.groupBy("known_type").agg(
        (F.sum("count") / lit(staged_counts.measured["total"])).alias("type_share")
    )
    count, total = col("count"), F.sum("count")
    llr = F.sum(count * log(count / col("type_share"))) - total * log(total)
    is_discriminative = (F.round(llr - 2 * F.count("*"), 6) > 0) & (total > 1)
    return (
        lookup_join(staged_counts.rows, type_shares, ["known_type"], "inner")
        .groupBy("term")
        .agg(
            is_discriminative.alias("tells"),
            collect_list(struct("known_type", count)).alias("uses"),
        )
        .filter("tells")
        .drop("tells")
    )


def train_classifier(terms: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Fit a model to document terms and (news_id, known_type) labels, and save it."""
    if labels.isEmpty():
        raise ValueError(
            "no announcement has both text and a known event type to learn from"
        )
    features = telling_terms(join_terms_to_documents(terms, labels))
    features = stage(features, "telling", size=F.count("*"))

    def compute_gain(type_count: Column) -> Column:
        gain_over_unseen = log1p(type_count["count"] / _SMOOTHING).cast(WEIGHT_TYPE)
        return struct(
            type_count["known_type"].alias("type"), gain_over_unseen.alias("gain")
        )

    type_totals = (
        features.rows.select(inline("uses")).groupBy("known_type").sum("count")
    )
    smoothed_total = zeroifnull("sum(count)") + _SMOOTHING * max(
        features.measured["size"], 1
    )
    type_stats = (
        labels.groupBy("known_type").count().join(type_totals, "known_type", "left")
    )
    tables = {
        "terms": features.rows.select(
            "term", transform("uses", compute_gain).alias("gains")
        ),
        "types": type_stats.select(
            col("known_type").alias("type"),
            log("count").alias("prior"),
            log(_SMOOTHING / smoothed_total).alias("unseen"),
        ),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{model_path}/{name}")
    features.discard()


def _sum_term_gains(matches: DataFrame) -> DataFrame:
    """Sum each document's term ``gains`` by type, returning (news_id, known_terms, gains)."""
    # Append a gain of 1 under a null type to count known terms in the same aggregation.
    gains_with_count = array_append(
        "gains", expr(f"struct(NULL AS type, CAST(1 AS {WEIGHT_TYPE}) AS gain)")
    )
    has_type = col("type").isNotNull()
    return (
        matches.select("news_id", inline(gains_with_count))
        .groupBy("news_id", "type")
        .agg(F.sum("gain").cast("double").alias("gain"))
        .groupBy("news_id")
        .agg(
            F.max(when(~has_type, col("gain"))).alias("known_terms"),
            collect_list(when(has_type, struct("type", "gain"))).alias("gains"),
        )
        .withColumn("gains", map_from_entries("gains"))
    )


def classify(model_path: str, documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` to (news_id, ...) rows based on their terms."""
    read_parquet = documents.sparkSession.read.parquet
    model_terms, model_types = read_parquet(f"{model_path}/terms"), read_parquet(
        f"{model_path}/types"
    )
    # Even a document with few terms can produce a row for every type.
    partition_plan = plan_partitions(
        terms, "news_id", greatest(F.count("*"), lit(model_types.count()))
    )
    if fits_broadcast(model_terms.select("term", inline("gains"))):
        model_terms = broadcast(model_terms)
        gains = partition_plan.apply(
            terms, lambda df: _sum_term_gains(df.join(model_terms, "term"))
        )
    else:
        # A sort-merge join keeps copies of a term's gains adjacent, so they compress in the shuffle.
        gains = partition_plan.apply(
            bounded_join(terms, model_terms.hint("merge"), "term"), _sum_term_gains
        )

    def score_type(type_params: Column) -> Column:
        gain = zeroifnull(col("gains")[type_params["type"]])
        score = (
            type_params["prior"]
            + type_params["unseen"] * zeroifnull("known_terms")
            + gain
        )
        return struct(score.alias("score"), type_params["type"].alias("type"))

    # The array is bounded: one entry per event type in the vocabulary.
    types = model_types.agg(collect_list(struct("*")))
    joined = documents.join(gains, "news_id", "left").withColumn(
        "types", types.scalar()
    )
    ranked = with_columns_no_pushdown(
        joined, scores=sort_array(transform("types", score_type), asc=False)
    )
    best = col("scores")[0]
    normalizer = aggregate(
        "scores", lit(0.0), lambda acc, x: acc + exp(x.score - best.score)
    )
    return ranked.select(
        *documents.columns,
        best["type"].alias("predicted_type"),
        (1 / normalizer).alias("confidence"),
    )


def predict_event_types(model_path: str, lines: DataFrame) -> DataFrame:
    """Return (news_id, predicted_type, confidence) for each announcement using a saved model."""
    return classify(
        model_path, lines.select("news_id").distinct(), extract_document_terms(lines)
    )


def event_type_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the classifier and predict event types for unlabelled and held-out announcements."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/event_type_classifier"
    lines = read_table(spark, data_dir, "announcement_lines")
    events = read_table(spark, data_dir, "announcement_events")
    labels = get_document_labels(events, read_table(spark, data_dir, "event_types"))
    documents = lines.select("news_id").distinct().join(labels, "news_id", "left")
    documents = materialize(documents, "documents")
    terms = extract_document_terms(lines)
    is_training = col("known_type").isNotNull() & ~is_held_out()
    train_classifier(terms, documents.filter(is_training), f"{job_dir}/model")

    inference_docs = documents.filter(~is_training)
    inference_terms = join_by_size(
        terms, inference_docs.select("news_id"), "news_id", "semi"
    )
    predictions = stage(
        classify(
            f"{job_dir}/model", inference_docs, materialize(inference_terms, "terms")
        ),
        "predictions",
        held_out=F.count("known_type"),
        accuracy=avg((col("predicted_type") == col("known_type")).cast("double")),
    )
    report_metrics(spark, job_dir, predictions.measured)
    return predictions.rows
