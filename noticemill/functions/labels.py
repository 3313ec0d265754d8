"""Source system codes and their business-facing labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

# Values of news_type that mark a stock announcement.
A_SHARE_NEWS = 5
HONG_KONG_NEWS = 6

# Labels for companies listed on the mainland, in Hong Kong, or on both markets.
A_SHARE_LABEL = "A股上市公司"
HONG_KONG_LABEL = "港股上市公司"
DUAL_LABEL = f"{A_SHARE_LABEL},{HONG_KONG_LABEL}"

# Sentiment values of event_property.
POSITIVE = "利好"
NEGATIVE = "利空"
NEUTRAL = "中性"

# The id prefix and source type of result rows derived from announcements.
EVENT_ID_PREFIX = "GG"
ANNOUNCEMENT_SOURCE = "公告"


def is_stock_news(news_type: Column | None = None) -> Column:
    """Check whether a news type (default: the ``news_type`` column) is a stock announcement."""
    code = col("news_type") if news_type is None else news_type
    return code.isin(A_SHARE_NEWS, HONG_KONG_NEWS)


def format_event_id(id_col: str = "id") -> Column:
    """Prefix a numeric id to build the published event id. Nulls are preserved."""
    return concat(lit(EVENT_ID_PREFIX), col(id_col).cast("string"))


def news_type_label(news_type_col: str = "news_type") -> Column:
    """Map a news type to its listing label, or to an empty string for non-stock news."""
    return (
        when(col(news_type_col) == A_SHARE_NEWS, A_SHARE_LABEL)
        .when(col(news_type_col) == HONG_KONG_NEWS, HONG_KONG_LABEL)
        .otherwise("")
    )


def listing_label(is_a_share: Column, is_hong_kong: Column, default: Column) -> Column:
    """Return a company's listing label, or ``default`` if unlisted. Null flags count as false."""
    return (
        when(is_a_share & is_hong_kong, DUAL_LABEL)
        .when(is_a_share, A_SHARE_LABEL)
        .when(is_hong_kong, HONG_KONG_LABEL)
        .otherwise(default)
    )
