"""Discover recurring topics in unlabelled announcements (those with no known event type).

A topic is a cluster of unlabelled announcements. Labelled announcements are then assigned to the
same clusters. If most of those in a topic share one type, the topic indicates an extraction gap.
A topic with few labelled announcements is a candidate for a new event type.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    log,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from noticemill.operators.portions import (
    join_by_size,
    plan_partitions,
    estimate_task_count,
)
from noticemill.operators.projection import with_columns_no_pushdown
from noticemill.operators.ranking import top_per_group
from noticemill.plans.models.documents import (
    WEIGHT_TYPE,
    get_document_labels,
    join_terms_to_documents,
    materialize_terms,
    explode_terms,
)
from noticemill.sources.scratch import StagedTable, materialize, stage
from noticemill.sources.tables import read_table

# Terms are hashed into this many dimensions, which approximately preserves cosine similarity.
_DIMENSIONS = 256
# Weight multipliers for terms that are likely boilerplate or part of a company name.
_BOILERPLATE_WEIGHT = 0.1
_NAME_WEIGHT = 0.02
# Clusters whose centroids have at least this cosine similarity are merged into one topic.
_TOPIC_SIMILARITY_THRESHOLD = 0.8
_TERMS_PER_TOPIC = 5


def compute_term_weights(
    terms: DataFrame, documents: StagedTable, events: DataFrame
) -> DataFrame:
    """Return (term, weight), scoring how well each term indicates an unlabelled document's topic.

    Terms score higher if they recur without being too common, and if they mostly occur in unlabelled
    documents. Terms found only in titles or only in bodies are downweighted as possible boilerplate.
    """
    term_stats = (
        join_terms_to_documents(terms, documents.rows)
        .groupBy("term")
        .agg(
            count("*").alias("uses"),
            count_if(col("known_type").isNull()).alias("untyped_uses"),
            (bool_or("in_title") & bool_or("in_body")).alias("in_both"),
        )
    )
    names = events.select(
        explode(array("event_subject", "event_object")).alias("line_text")
    )
    names = stage(names.distinct(), "names", length=F.sum(length("line_text")))
    repartitioned_names = names.rows.repartition(
        estimate_task_count(events.sparkSession, names.measured["length"])
    )
    name_terms = (
        explode_terms(repartitioned_names).distinct().withColumn("in_name", lit(True))
    )
    doc_freq = col("uses")
    weight = (
        log(doc_freq + 0.1)
        * log((documents.measured["all"] + 1) / doc_freq)
        * sqrt((col("untyped_uses") + 1) / (doc_freq + 2))
        * when(col("in_both"), 1).otherwise(_BOILERPLATE_WEIGHT)
        * when(col("in_name"), _NAME_WEIGHT).otherwise(1)
    )
    return term_stats.join(name_terms, "term", "left").select(
        "term", weight.cast(WEIGHT_TYPE).alias("weight")
    )


def find_topics(
    lines: DataFrame, events: DataFrame, vocabulary: DataFrame, max_topics: int = 24
) -> DataFrame:
    """Return one row per topic with its size, top terms, an example and the closest known type.

    Announcements with no terms are counted under a null topic.
    """
    is_unlabelled = col("known_type").isNull()
    labels = get_document_labels(events, vocabulary)
    documents = lines.select("news_id").distinct().join(labels, "news_id", "left")
    documents = stage(documents, "documents", all=count("*"))
    terms = materialize_terms(
        lines.select("news_id", "line_no", "line_text"), _aggregate_term_locations
    )
    weights = materialize(compute_term_weights(terms, documents, events), "weights")
    weighted = join_by_size(terms, weights, "term")
    weighted = materialize(weighted.select("news_id", "term", "weight"), "terms")

    vectors = _build_feature_vectors(weighted, documents.rows)
    vectors = stage(vectors, "vectors", clustered=count_if(is_unlabelled))
    assignments = documents.rows.withColumn("topic", lit(None).cast("int"))
    if vectors.measured["clustered"]:
        kmeans = KMeans(k=max_topics, distanceMeasure="cosine", seed=0)
        model = kmeans.fit(vectors.rows.filter(is_unlabelled))
        topic = lit(_merge_similar_clusters(model.clusterCenters()))[
            col("prediction")
        ].alias("topic")
        topics = model.transform(vectors.rows).select("news_id", topic)
        assignments = materialize(
            documents.rows.join(topics, "news_id", "left"), "topics"
        )
    return _summarise_topics(
        assignments.filter(is_unlabelled), assignments.filter(~is_unlabelled), weighted
    )


def _aggregate_term_locations(occurrences: DataFrame) -> DataFrame:
    """Return (news_id, term, in_title, in_body), flagging where a term occurs in an announcement."""
    in_title = col("line_no") == 1
    return occurrences.groupBy("news_id", "term").agg(
        bool_or(in_title).alias("in_title"), bool_or(~in_title).alias("in_body")
    )


def _hash_term_features(weighted: DataFrame) -> DataFrame:
    """Apply signed feature hashing to weighted terms, returning sparse vectors as (news_id, cells)."""
    term_hash = xxhash64("term")
    signed_weight = when(term_hash < 0, -col("weight")).otherwise(col("weight"))
    return (
        weighted.groupBy("news_id", pmod(term_hash, _DIMENSIONS).alias("dimension"))
        .agg(F.sum(signed_weight).cast("double").alias("value"))
        .filter(col("value") != 0)
        .groupBy("news_id")
        .agg(collect_list(struct("dimension", "value")).alias("cells"))
    )


def _build_feature_vectors(weighted: DataFrame, documents: DataFrame) -> DataFrame:
    """Return (news_id, features, known_type) with a dense feature vector per announcement."""
    sparse = plan_partitions(weighted, "news_id", count("*")).apply(
        weighted, _hash_term_features
    )
    # K-means initialisation depends on row position, so replace the size-based partitioning.
    sparse = sparse.hint("rebalance", "news_id").join(documents, "news_id")
    dimensions = sequence(lit(0), lit(_DIMENSIONS - 1))
    dense = transform(
        dimensions, lambda index: zeroifnull(col("cells")[index.cast("bigint")])
    )
    feature_maps = with_columns_no_pushdown(
        sparse.sortWithinPartitions("news_id"), cells=map_from_entries("cells")
    )
    return feature_maps.select(
        "news_id", array_to_vector(dense).alias("features"), "known_type"
    )


def _merge_similar_clusters(centroids: list[np.ndarray]) -> list[int]:
    """Map each cluster to the topic of the first earlier similar cluster, or to its own index."""
    topic_ids: list[int] = []
    for cluster_id, similarities in enumerate(np.inner(centroids, centroids)):
        similar_ids = np.flatnonzero(
            similarities[:cluster_id] >= _TOPIC_SIMILARITY_THRESHOLD
        )
        topic_ids.append(topic_ids[similar_ids[0]] if len(similar_ids) else cluster_id)
    return topic_ids


def _summarise_topics(
    unlabelled: DataFrame, labelled: DataFrame, weighted: DataFrame
) -> DataFrame:
    topic_sizes = unlabelled.groupBy("topic").agg(
        count("*").alias("announcement_count"),
        F.min("news_id").alias("example_news_id"),
    )
    grouped_terms = join_terms_to_documents(weighted, unlabelled).groupBy(
        "topic", "term"
    )
    term_totals = grouped_terms.agg(F.sum("weight").alias("weight"))
    top_terms = (
        top_per_group(
            term_totals, ["topic"], [desc("weight"), "term"], _TERMS_PER_TOPIC
        )
        .withColumn("best", F.max("weight").over(Window.partitionBy("topic")))
        .filter(4 * col("weight") >= col("best"))
        .groupBy("topic")
        .agg(sort_array(collect_list(struct("rk", "term")))["term"].alias("top_terms"))
    )
    closest_types = (
        labelled.groupBy("topic", "known_type")
        .count()
        .groupBy("topic")
        .agg(
            F.sum("count").alias("typed_count"),
            F.min(struct(-col("count"), "known_type"))["known_type"].alias(
                "closest_type"
            ),
            (F.max("count") / F.sum("count")).alias("closest_type_share"),
        )
    )
    summary = topic_sizes.join(top_terms, "topic", "left").join(
        closest_types, "topic", "left"
    )
    return summary.fillna({"typed_count": 0})


def announcement_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics in announcements with no known event type, as candidates for new types."""
    return find_topics(
        read_table(spark, data_dir, "announcement_lines"),
        read_table(spark, data_dir, "announcement_events"),
        read_table(spark, data_dir, "event_types"),
    )
