"""Strict parsers for string columns. Invalid values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

# A registration status that contains this word ("in existence") is active.
ACTIVE_STATUS = "存续"

_YEAR_PATTERN = "(?!0000)([0-9]{4})"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-([0-9]{{2}})-([0-9]{{2}})\z"
_OTHER_DATE_PATTERNS = (
    rf"\A{_YEAR_PATTERN}([0-9]{{2}})([0-9]{{2}})\z",
    rf"\A{_YEAR_PATTERN}/([0-9]{{1,2}})/([0-9]{{1,2}})\z",
    rf"\A{_YEAR_PATTERN}年([0-9]{{1,2}})月([0-9]{{1,2}})日\z",
)
# Validate the range on the string, because a value just above 100 can round to 100 as a double.
_SCORE_PATTERN = r"\A0*(100(\.0+)?|[0-9]{1,2}(\.[0-9]+)?)\z"


def is_active(status_col: str = "qiye_status") -> Column:
    """Check whether a registration status is active; false for null."""
    return coalesce(col(status_col).contains(ACTIVE_STATUS), lit(False))


def parse_iso_date(text_col: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(col(text_col).rlike(_ISO_DATE_PATTERN), col(text_col).try_cast("date"))


def parse_date(text_col: str) -> Column:
    """Parse a valid date formatted as yyyy-MM-dd, yyyyMMdd, yyyy/M/d or yyyy年M月d日."""
    fallbacks = (
        when(
            col(text_col).rlike(pattern),
            regexp_replace(text_col, pattern, "$1-$2-$3").try_cast("date"),
        )
        for pattern in _OTHER_DATE_PATTERNS
    )
    return coalesce(parse_iso_date(text_col), *fallbacks)


def parse_score(text_col: str) -> Column:
    """Parse a plain decimal number between 0 and 100 inclusive."""
    return when(col(text_col).rlike(_SCORE_PATTERN), col(text_col).try_cast("double"))
