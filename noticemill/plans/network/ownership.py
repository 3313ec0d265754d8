"""Ownership graph: groups, intragroup events, cycles, listed owners and negative event rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    when,
)

from noticemill.functions.text import all_non_empty
from noticemill.operators.components import connected_components
from noticemill.operators.cycles import strongly_connected_components
from noticemill.operators.hierarchy import descendant_totals
from noticemill.operators.nearest import find_nearest_other_origin
from noticemill.operators.skew import find_hot_keys, lookup_join
from noticemill.plans.listings.lists import read_listed
from noticemill.plans.results.grouping import EVENT_KEY
from noticemill.plans.vocabulary import negative_types, filter_by_vocabulary
from noticemill.sources.scratch import materialize
from noticemill.sources.tables import read_table


def _get_ownership_edges(registry: DataFrame) -> DataFrame:
    """Return the registry rows that link a company to an owner, excluding self-loops."""
    edges = registry.filter(all_non_empty("qiye_id", "parent_id"))
    return edges.filter(col("qiye_id") != col("parent_id"))


def find_corporate_groups(registry: DataFrame) -> DataFrame:
    """Return each company with the minimum id and size of its connected ownership component."""
    company, owner = (nullif(name, lit("")) for name in ("qiye_id", "parent_id"))
    # A row with only one id becomes a self-loop, so the company is still assigned a group.
    edges = registry.select(
        coalesce(company, owner).alias("src"), coalesce(owner, company).alias("dst")
    )
    members = connected_components(edges.dropna())
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    group_members = lookup_join(members, groups, ["component"])
    return group_members.select(col("node").alias("qiye_id"), "group_id", "group_size")


def find_ownership_cycles(registry: DataFrame) -> DataFrame:
    """Return companies in ownership cycles, each with the minimum id and size of its cycle.

    Each strongly connected component counts as one cycle. ``outside_owners`` counts non-members
    that directly own a member. A cycle with no outside owners has no ultimate owner.
    """
    edges = (
        _get_ownership_edges(registry).select("qiye_id", "parent_id").toDF("src", "dst")
    )
    members = materialize(strongly_connected_components(edges), "members")
    member_edges = lookup_join(
        edges, members.toDF("src", "component"), ["src"], "inner"
    )
    owners = lookup_join(
        materialize(member_edges, "held"),
        members.toDF("dst", "owner_component"),
        ["dst"],
    )
    is_outside = ~col("owner_component").eqNullSafe(col("component"))
    cycles = owners.groupBy("component").agg(
        F.min("src").alias("circle_id"),
        count_distinct("src").alias("circle_size"),
        count_distinct(when(is_outside, col("dst"))).alias("outside_owners"),
    )
    cycle_members = lookup_join(members, cycles, ["component"])
    return cycle_members.withColumnRenamed("node", "qiye_id").drop("component")


def find_intragroup_events(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Return events between two companies in the same corporate group, with their relationship.

    ``object_role`` says whether the object is the subject's direct ``owner``, direct
    ``subsidiary``, both (``cross_holding``), or another group member (``affiliate``).
    """
    party_cols = ["subject_id", "object_id"]
    two_party_rows = landed.filter(
        all_non_empty(*party_cols) & (col("subject_id") != col("object_id"))
    )
    events = two_party_rows.groupBy(*EVENT_KEY, "object_id").agg(
        count_distinct("unique_id").alias("source_count")
    )
    groups = materialize(
        find_corporate_groups(registry).select("qiye_id", "group_id"), "groups"
    )
    for join_key, group_col in zip(party_cols, ("group_id", "object_group")):
        hot_keys = find_hot_keys(two_party_rows, [join_key])
        events = lookup_join(
            events, groups.toDF(join_key, group_col), [join_key], "inner", hot=hot_keys
        )

    holdings = _get_ownership_edges(registry)
    child_to_parent = holdings.select("qiye_id", "parent_id", lit(True))
    parent_to_child = holdings.select("parent_id", "qiye_id", lit(False))
    direct_roles = (
        child_to_parent.union(parent_to_child)
        .toDF(*party_cols, "upward")
        .groupBy(party_cols)
        .agg(
            when(bool_and("upward"), "owner")
            .when(bool_or("upward"), "cross_holding")
            .otherwise("subsidiary")
            .alias("object_role")
        )
    )
    intragroup = events.filter(col("group_id") == col("object_group")).join(
        direct_roles, party_cols, "left"
    )
    return intragroup.fillna({"object_role": "affiliate"}).select(
        *EVENT_KEY, "object_id", "group_id", "object_role", "source_count"
    )


def find_nearest_listed_owners(registry: DataFrame, listed: DataFrame) -> DataFrame:
    """Return each company (``subject_id``) with its nearest listed owner other than itself.

    The relation is only set for direct owners, since a multi-hop path has no single relation.
    """
    listed_names = listed.select(col("company_name").alias("qiye_name"))
    owners = materialize(
        lookup_join(
            registry.filter(all_non_empty("qiye_id")),
            listed_names,
            ["qiye_name"],
            "semi",
        )
        .groupBy(col("qiye_id").alias("listed_id"))
        .agg(F.min("qiye_name").alias("subject_ass_public_company")),
        "listed_owners",
    )
    holdings = _get_ownership_edges(registry)
    parent_to_child = holdings.select(
        col("parent_id").alias("src"), col("qiye_id").alias("dst")
    )
    origins = find_nearest_other_origin(
        parent_to_child, owners.select(col("listed_id").alias("node"))
    )
    nearest = origins.withColumnsRenamed({"node": "subject_id", "origin": "listed_id"})
    relations = holdings.groupBy(
        col("qiye_id").alias("subject_id"), col("parent_id").alias("listed_id")
    ).agg(F.min("relation").alias("with_event_subject_relation"))
    with_owner_names = lookup_join(
        nearest, owners, ["listed_id"], hot=find_hot_keys(nearest, ["listed_id"])
    )
    return with_owner_names.join(relations, ["subject_id", "listed_id"], "left")


def count_negative_events_by_owner(
    registry: DataFrame, landed: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Count each owner's own negative events and those of all its descendants."""
    edges = (
        _get_ownership_edges(registry)
        .select("qiye_id", "parent_id")
        .toDF("child", "parent")
    )
    event_counts = (
        filter_by_vocabulary(
            landed.filter(all_non_empty("subject_id")), negative_types(vocabulary)
        )
        .groupBy(col("subject_id").alias("node"))
        .agg(count_distinct("dt", "event_type").alias("amount"))
    )
    return descendant_totals(edges, event_counts).select(
        col("node").alias("parent_id"),
        col("descendants").alias("descendant_count"),
        col("depth").alias("max_depth"),
        col("amount").alias("own_negative_events"),
        col("amount_below").alias("descendant_negative_events"),
    )


def company_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each company to a corporate group, following ownership links in both directions."""
    return find_corporate_groups(read_table(spark, data_dir, "company_groups"))


def cross_holding_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that own one another, directly or indirectly, and count their outside owners."""
    return find_ownership_cycles(read_table(spark, data_dir, "company_groups"))


def related_party_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events between companies in the same corporate group, which are not at arm's length."""
    landed = read_table(spark, data_dir, "landed_events")
    return find_intragroup_events(landed, read_table(spark, data_dir, "company_groups"))


def associated_listed_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result's associated-company columns from each event subject's nearest listed owner."""
    registry = read_table(spark, data_dir, "company_groups")
    owners = find_nearest_listed_owners(registry, read_listed(spark, data_dir))
    subjects = (
        read_table(spark, data_dir, "landed_events").select("subject_id").distinct()
    )
    return owners.join(subjects, "subject_id", "semi")


def group_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up negative event counts to each owner from its subsidiaries at any depth."""
    return count_negative_events_by_owner(
        read_table(spark, data_dir, "company_groups"),
        read_table(spark, data_dir, "landed_events"),
        read_table(spark, data_dir, "event_types"),
    )
