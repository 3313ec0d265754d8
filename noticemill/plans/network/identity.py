"""Entity resolution: link ids that belong to the same company through shared names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, substr, when

from noticemill.functions.text import all_non_empty
from noticemill.operators.components import connected_components
from noticemill.operators.skew import lookup_join
from noticemill.sources.tables import read_table

# These prefixes distinguish id nodes from name nodes in the same graph.
_ID_PREFIX = "id:"
_NAME_PREFIX = "name:"


def find_identity_clusters(landed: DataFrame) -> DataFrame:
    """Return each subject_id with its cluster's canonical (minimum) id, id count and name count.

    Edges link ids to names rather than to other ids, so a name shared by many ids needs only one
    edge per id.
    """
    edges = landed.filter(all_non_empty("subject_id", "event_subject")).select(
        concat(lit(_ID_PREFIX), "subject_id").alias("src"),
        concat(lit(_NAME_PREFIX), "event_subject").alias("dst"),
    )
    subject_id = when(
        col("node").startswith(_ID_PREFIX), substr("node", lit(len(_ID_PREFIX) + 1))
    )
    components = connected_components(edges.distinct())
    nodes = components.select("component", subject_id.alias("subject_id"))
    clusters = nodes.groupBy("component").agg(
        F.min("subject_id").alias("canonical_id"),
        count("subject_id").alias("id_count"),
        count_if(col("subject_id").isNull()).alias("name_count"),
    )
    return lookup_join(nodes.dropna(), clusters, ["component"]).drop("component")


def company_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids of each company, matching shared names transitively to handle renames."""
    return find_identity_clusters(read_table(spark, data_dir, "landed_events"))
