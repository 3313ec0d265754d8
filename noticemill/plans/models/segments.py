"""Cluster companies into peer groups by event type distribution, using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    zip_with,
)

from noticemill.functions.text import all_non_empty
from noticemill.plans.results.grouping import EVENT_KEY
from noticemill.plans.vocabulary import collect_type_names
from noticemill.session import run_concurrently
from noticemill.sources.scratch import stage
from noticemill.sources.tables import read_table


def build_event_profiles(
    landed: DataFrame, event_types: list[str], min_events: int
) -> DataFrame:
    """Return (subject_id, event_count, profile), where ``profile`` is each event type's share."""
    shares = (count_if(col("event_type") == name) / count("*") for name in event_types)
    return (
        landed.filter(all_non_empty("subject_id") & col("event_type").isin(event_types))
        .select(*EVENT_KEY)
        .distinct()
        .groupBy("subject_id")
        .agg(
            count("*").alias("event_count"),
            array(*shares).cast("array<double>").alias("profile"),
        )
        .filter(col("event_count") >= min_events)
    )


def _fit_best_kmeans(
    vectors: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, predictionCol="segment", seed=seed).fit(vectors)

    models = run_concurrently(vectors.sparkSession, fit, range(num_runs))
    return min(models, key=lambda model: model.summary.trainingCost)


def segment_companies(
    landed: DataFrame,
    vocabulary: DataFrame,
    num_segments: int = 6,
    min_events: int = 10,
    num_runs: int = 3,
) -> DataFrame:
    """Return the segment and distance to its centroid for each company with enough events.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` models is used.
    """
    event_types = collect_type_names(vocabulary)
    profiles = stage(
        build_event_profiles(landed, event_types, min_events),
        "profiles",
        size=count("*"),
    )
    assignments = profiles.rows.withColumn("segment", lit(0))
    if profiles.measured["size"]:
        vectors = profiles.rows.withColumn("features", array_to_vector(col("profile")))
        assignments = _fit_best_kmeans(vectors, num_segments, num_runs).transform(
            vectors
        )

    mean_profile = array(
        *(avg(col("profile")[index]) for index in range(len(event_types)))
    )
    centroids = assignments.groupBy("segment").agg(mean_profile.alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "segment").select(
        "subject_id", "event_count", "segment", distance.alias("distance")
    )


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies with at least ten events into six peer groups."""
    landed = read_table(spark, data_dir, "landed_events")
    return segment_companies(landed, read_table(spark, data_dir, "event_types"))
