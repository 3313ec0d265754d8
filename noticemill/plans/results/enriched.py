"""The enriched result table, which populates the columns that the daily job leaves empty.

The result schema has columns for a second (object) company, listed owners, sentiment, heat (repeat
count) and the original text. This variant populates them all, so it also groups by object company.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from noticemill.functions.labels import news_type_label
from noticemill.operators.gather import GroupAggregator
from noticemill.operators.skew import find_hot_keys, lookup_join, null_safe_join
from noticemill.plans.listings.lists import read_listed, with_listing_label
from noticemill.plans.listings.short_names import get_most_common_short_names
from noticemill.plans.network.ownership import find_nearest_listed_owners
from noticemill.plans.results.enrichment import assemble_announcement_texts
from noticemill.plans.results.grouping import (
    COMPANY_FIRST_KEY,
    EVENT_GROUPS,
    build_result_rows,
)
from noticemill.plans.vocabulary import with_sentiment
from noticemill.sources.dated import overwrite_date_partitions
from noticemill.sources.scratch import materialize
from noticemill.sources.tables import read_latest_partition, read_table
from noticemill.sources.warehouse import resolve_output_dir

_ENRICHED_GROUPS = GroupAggregator(
    keys=(*COMPANY_FIRST_KEY, "object_id"),
    first=(*EVENT_GROUPS.first, "event_object"),
    distinct=EVENT_GROUPS.distinct,
    repeated=EVENT_GROUPS.repeated,
)
_OWNER_COLUMNS = [
    "subject_id",
    "subject_ass_public_company",
    "with_event_subject_relation",
]


def _group_events_with_heat(landed: DataFrame) -> DataFrame:
    """Group landed rows by event key and object company, counting distinct ids per group."""
    rows = landed.fillna("", ["object_id"])
    repeat_counts = rows.groupBy(*_ENRICHED_GROUPS.keys).agg(
        count_distinct("id").cast("string").alias("event_repeat_count")
    )
    return null_safe_join(
        _ENRICHED_GROUPS.of_rows(rows), repeat_counts, _ENRICHED_GROUPS.keys, "inner"
    )


def _get_first_event_texts(
    groups: DataFrame, events: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return (id, event_main) for each group's first event. No other text is assembled."""
    first_ids = groups.select(col("id").alias("auto_inc")).distinct()
    first_events = events.select("auto_inc", "news_id").join(first_ids, "auto_inc")
    first_events = materialize(first_events, "sources")
    matching_lines = lookup_join(
        lines, first_events.select("news_id").distinct(), ["news_id"], "semi"
    )
    texts = assemble_announcement_texts(
        matching_lines, find_hot_keys(lines, ["news_id"])
    )
    joined = lookup_join(first_events, texts, ["news_id"], "inner")
    return joined.select(col("auto_inc").alias("id"), "event_main")


def build_enriched_results(
    landed: DataFrame,
    listed: DataFrame,
    owners: DataFrame,
    short_names: DataFrame,
    vocabulary: DataFrame,
    events: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Build one result row per date, event type and company pair. Unknown values are empty strings.

    ``owners`` is the output of :func:`find_nearest_listed_owners`, and ``short_names`` is the
    output of :func:`get_most_common_short_names`.
    """
    groups = materialize(_group_events_with_heat(landed), "groups")
    owners = materialize(owners, "owners")
    texts = _get_first_event_texts(groups, events, lines)

    enriched = with_sentiment(lookup_join(groups, texts, ["id"]), vocabulary)
    object_names = short_names.select("subject_id", "short_name").toDF(
        "object_id", "event_object_short"
    )
    enriched = lookup_join(
        enriched, object_names, ["object_id"], hot=find_hot_keys(groups, ["object_id"])
    )
    enriched_columns = [
        "event_main",
        "event_property",
        "event_repeat_count",
        "event_object",
        *object_names.columns,
    ]
    for side, default_label in (("subject", news_type_label()), ("object", lit(""))):
        name_col = f"event_{side}"
        id_col = f"{side}_id"
        label_col = f"{side}_type"
        owner_columns = [f"{side}_ass_public_company", f"with_event_{side}_relation"]
        owner_lookup = owners.select(_OWNER_COLUMNS).toDF(id_col, *owner_columns)
        enriched = lookup_join(
            enriched, owner_lookup, [id_col], hot=find_hot_keys(groups, [id_col])
        )
        hot_names = find_hot_keys(groups, [name_col])
        enriched = with_listing_label(
            enriched, listed, name_col, label_col, default_label, hot_names
        )
        enriched_columns += [label_col, *owner_columns]
    return build_result_rows(enriched.fillna("", enriched_columns), enriched_columns)


def event_result_enriched(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest date's result with object companies, owners, sentiment, heat and text."""
    listed = read_listed(spark, data_dir, required=True)
    results = build_enriched_results(
        read_latest_partition(spark, data_dir, "landed_events", required=True),
        listed,
        find_nearest_listed_owners(
            read_table(spark, data_dir, "company_groups"), listed
        ),
        get_most_common_short_names(read_table(spark, data_dir, "landed_events")),
        read_table(spark, data_dir, "event_types"),
        read_table(spark, data_dir, "announcement_events"),
        read_table(spark, data_dir, "announcement_lines"),
    )
    return overwrite_date_partitions(
        results, f"{resolve_output_dir(spark, out_dir)}/event_result_enriched"
    )
