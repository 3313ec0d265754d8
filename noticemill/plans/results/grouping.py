"""Aggregate landed rows into one result row per date, event type and company."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from noticemill.functions.labels import (
    ANNOUNCEMENT_SOURCE,
    format_event_id,
    news_type_label,
)
from noticemill.operators.gather import GroupAggregator
from noticemill.operators.skew import HotKeys
from noticemill.operators.slices import SLICE, DateSlices
from noticemill.sources.schemas import EVENT_RESULT

EVENT_KEY = ("dt", "event_type", "subject_id")
# The same key reordered for sorting, which is faster with a high-cardinality leading column.
COMPANY_FIRST_KEY = ("subject_id", "event_type", "dt")

# The row with the smallest id represents its group, so the table and the export always agree.
EVENT_GROUPS = GroupAggregator(
    keys=COMPANY_FIRST_KEY,
    first=("id", "event_subject", "stock_name", "news_type"),
    distinct="url",
    repeated=("unique_id",),
)

# The result columns whose values vary between rows.
CORE_COLUMNS = (
    "dt",
    "id",
    "event_subject_short",
    "event_subject",
    "subject_id",
    "subject_type",
    "event_type",
    "related_news_url",
    "news_source",
)


def build_result_rows(
    groups: DataFrame, enriched_columns: Sequence[str] = (), kept: Sequence[str] = ()
) -> DataFrame:
    """Project aggregated groups onto the result schema, labelled by their news type.

    Columns that the daily job does not populate are empty strings, except for ``enriched_columns``,
    which are taken from ``groups``. The ``kept`` columns are appended after the schema's columns.
    """
    column_exprs = {
        "id": format_event_id(),
        "event_subject_short": col("stock_name"),
        "subject_type": news_type_label(),
        "source_type": lit(ANNOUNCEMENT_SOURCE),
        "related_news_url": col("url"),
        "news_source": col("unique_id"),
        **{
            name: col(name) for name in (*EVENT_KEY, "event_subject", *enriched_columns)
        },
    }
    columns = (
        column_exprs.get(name, lit("")).alias(name) for name in EVENT_RESULT.names
    )
    return groups.select(*columns, *kept)


def group_events(
    landed: DataFrame, hot: HotKeys | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate landed rows into result rows, without applying listing labels.

    The ``within`` columns are additional grouping keys and are included in the output.
    """
    aggregator = replace(EVENT_GROUPS, keys=(*EVENT_GROUPS.keys, *within))
    return build_result_rows(aggregator.of_rows(landed, hot), kept=within)


def group_in_slices(
    slices: DateSlices, landed: DataFrame, hot: HotKeys
) -> list[DataFrame]:
    """Return the result rows for regular keys and for any hot keys, partitioned by ``SLICE``.

    Regular keys are aggregated in their slice's task; hot keys are first aggregated across many
    tasks. The two are returned separately because a union would lose their output partitioning.
    """
    regular_rows = slices.deal(slices.mark(hot.light(landed, COMPANY_FIRST_KEY)))
    regular_results = group_events(regular_rows, HotKeys({}), within=[SLICE])
    if not hot:
        return [regular_results]
    skewed_results = group_events(hot.heavy(landed, COMPANY_FIRST_KEY), hot)
    return [regular_results, slices.deal(slices.mark(skewed_results))]
