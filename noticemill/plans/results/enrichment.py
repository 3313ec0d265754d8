"""Views that enrich the result: drill-down counts, sentiment, object companies and full text."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    lit,
    min_by,
    sort_array,
    struct,
)

from noticemill.functions.labels import format_event_id, news_type_label
from noticemill.functions.text import all_non_empty
from noticemill.operators.gather import GroupAggregator
from noticemill.operators.sizes import broadcast_if_small
from noticemill.operators.skew import HotKeys, find_hot_keys, lookup_join
from noticemill.plans.listings.lists import read_listed, with_listing_label
from noticemill.plans.results.grouping import COMPANY_FIRST_KEY, EVENT_KEY
from noticemill.plans.vocabulary import with_sentiment
from noticemill.sources.scratch import materialize
from noticemill.sources.tables import read_table

_PAIR_GROUPS = GroupAggregator(
    keys=(*COMPANY_FIRST_KEY, "object_id"),
    first=("id", "event_subject", "event_object"),
    distinct="url",
)

# Very long announcements are first concatenated in blocks of this many line numbers.
_LINES_PER_BLOCK = 4096


def add_group_counts(landed: DataFrame) -> DataFrame:
    """Add the event's row, link and source counts to each landed row.

    Most events are counted with a window function. Hot keys are too large for one task, so they
    are aggregated separately and their counts are joined back to the rows.
    """
    hot_keys = find_hot_keys(landed, EVENT_KEY)
    event_window = Window.partitionBy(*COMPANY_FIRST_KEY)
    url = col("url")
    is_new_url = url.isNotNull() & ~url.eqNullSafe(
        lag(url).over(event_window.orderBy(url))
    )
    with_counts = (
        hot_keys.light(landed, EVENT_KEY)
        .withColumn("is_new_url", is_new_url)
        .select(
            *landed.columns,
            count("*").over(event_window).alias("group_rows"),
            count_if("is_new_url").over(event_window).alias("group_urls"),
            count("unique_id").over(event_window).alias("group_sources"),
        )
    )
    if hot_keys:
        skewed_rows = hot_keys.heavy(landed, EVENT_KEY)
        counts = skewed_rows.groupBy(*EVENT_KEY).agg(
            count("*").alias("group_rows"),
            count_distinct(url).alias("group_urls"),
            count("unique_id").alias("group_sources"),
        )
        counts = broadcast_if_small(materialize(counts, "counts"))
        skewed_rows = lookup_join(
            skewed_rows, counts, EVENT_KEY, null_safe=True, hot=hot_keys
        )
        with_counts = with_counts.unionByName(skewed_rows)
    return with_counts.select(
        "dt",
        format_event_id().alias("id"),
        "event_type",
        "subject_id",
        news_type_label().alias("subject_type"),
        "url",
        "group_rows",
        "group_urls",
        "group_sources",
    )


def compute_sentiment_and_heat(landed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each event with its type's sentiment and its count of distinct landed ids."""
    repeat_counts = landed.groupBy(*EVENT_KEY).agg(
        count_distinct("id").alias("event_repeat_count")
    )
    labelled = with_sentiment(repeat_counts, vocabulary)
    return labelled.select(*EVENT_KEY, "event_property", "event_repeat_count")


def group_company_pairs(landed: DataFrame, listed: DataFrame) -> DataFrame:
    """Group two-company events by subject and object, and add a listing label for each company."""
    pair_rows = landed.filter(all_non_empty("object_id"))
    events = _PAIR_GROUPS.of_rows(pair_rows)
    for name_col, label_col in (
        ("event_subject", "subject_type"),
        ("event_object", "object_type"),
    ):
        hot_keys = find_hot_keys(pair_rows, [name_col])
        events = with_listing_label(
            events, listed, name_col, label_col, lit(""), hot_keys
        )
    return events.select(
        *EVENT_KEY,
        "object_id",
        format_event_id().alias("id"),
        "event_subject",
        "event_object",
        "subject_type",
        "object_type",
        col("url").alias("related_news_url"),
    )


def assemble_announcement_texts(lines: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Concatenate each announcement's lines in order.

    Returns the columns (news_id, line_count, title, event_main).
    """

    def concat_fragments(fragments: DataFrame, *block_keys: Column) -> DataFrame:
        sorted_fragments = sort_array(collect_list(struct("line_no", "event_main")))
        texts = fragments.groupBy("news_id", *block_keys).agg(
            F.min("line_no").alias("line_no"),
            F.sum("line_count").alias("line_count"),
            min_by("title", "line_no").alias("title"),
            array_join(sorted_fragments["event_main"], "\n").alias("event_main"),
        )
        return texts.select(fragments.columns)

    fragments = lines.select(
        "news_id",
        "line_no",
        lit(1).cast("bigint").alias("line_count"),
        col("line_text").alias("title"),
        col("line_text").alias("event_main"),
    )
    if hot_keys:
        block_id = floor(col("line_no") / _LINES_PER_BLOCK)
        fragments = hot_keys.light(fragments, ["news_id"]).union(
            concat_fragments(hot_keys.heavy(fragments, ["news_id"]), block_id)
        )
    return concat_fragments(fragments).drop("line_no")


def add_announcement_text(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the announcement's title and full text to each source event; null if it has no lines."""
    texts = assemble_announcement_texts(lines, find_hot_keys(lines, ["news_id"]))
    joined = lookup_join(events.select("auto_inc", "news_id"), texts, ["news_id"])
    columns = ["auto_inc", "news_id", "line_count", "title", "event_main"]
    return joined.fillna({"line_count": 0}).select(columns)


def event_row_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed row with its event's row, link and source counts for that day."""
    return add_group_counts(read_table(spark, data_dir, "landed_events"))


def event_sentiment_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment and heat (repeat count) columns for events on all dates."""
    landed = read_table(spark, data_dir, "landed_events")
    return compute_sentiment_and_heat(
        landed, read_table(spark, data_dir, "event_types")
    )


def two_company_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events between two companies, with each company's listing label."""
    landed = read_table(spark, data_dir, "landed_events")
    return group_company_pairs(landed, read_listed(spark, data_dir))


def event_original_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the original-text column by concatenating the lines of each event's announcement."""
    events = read_table(spark, data_dir, "announcement_events")
    return add_announcement_text(
        events, read_table(spark, data_dir, "announcement_lines")
    )
