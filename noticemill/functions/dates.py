"""Partition dates, run dates and the daily cutoff.

A ``dt`` is a date formatted as yyyyMMdd. Timestamps are wall-clock times without a time zone, and
nothing here depends on the session time zone.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    lpad,
    make_date,
    replace,
    substring,
    unix_date,
)

# A run date covers events published from this time on the previous day to this time on that date.
CUTOFF = timedelta(hours=16, minutes=20)


def format_dt(day: date) -> str:
    """Format a date as a dt."""
    return day.isoformat().replace("-", "")


def shift_dt(dt: str, days: int) -> str:
    """Add ``days`` days to ``dt``."""
    return format_dt(date.fromisoformat(dt) + timedelta(days=days))


def get_run_window(run_date: date) -> tuple[datetime, datetime]:
    """Return the start (inclusive) and end (exclusive) of a run date's publication window."""
    end = datetime.combine(run_date, time()) + CUTOFF
    return end - timedelta(days=1), end


def in_run_window(timestamp_col: str, run_date: date) -> Column:
    """Check whether a timestamp is in the run window, in a form that allows predicate pushdown."""
    start, end = (
        lit(bound.isoformat()).cast("timestamp_ntz")
        for bound in get_run_window(run_date)
    )
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def dt_to_date(dt_col: str = "dt") -> Column:
    """Convert a dt column to a date."""
    year, month, day = (
        substring(dt_col, *part).cast("int") for part in ((1, 4), (5, 2), (7, 2))
    )
    return make_date(year, month, day)


def dt_to_day_number(dt_col: str = "dt") -> Column:
    """Convert a dt column to epoch days, for range frames and calendar-day differences."""
    return unix_date(dt_to_date(dt_col))


def date_to_dt(value: Column) -> Column:
    """Format a date or timestamp column as a dt."""
    return replace(value.cast("date").cast("string"), lit("-"))


def day_number_to_dt(day_col: str) -> Column:
    """Convert epoch days to a dt. Inverse of :func:`dt_to_day_number`."""
    return date_to_dt(date_from_unix_date(day_col))


def timestamp_to_run_dt(timestamp_col: str) -> Column:
    """Return a timestamp's run dt: the same day before the cutoff, otherwise the next day."""
    return date_to_dt(col(timestamp_col) + lit(timedelta(days=1) - CUTOFF))


def cutoff_timestamp(dt_col: str = "dt") -> Column:
    """Return the timestamp at which a run date's window ends."""
    return dt_to_date(dt_col).cast("timestamp_ntz") + lit(CUTOFF)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def min_dt(dt: Column) -> Column:
    """Aggregate to the earliest dt. Compares integers, as a string buffer would force a sort."""
    return lpad(F.min(dt.cast("int")).cast("string"), 8, "0")


def max_dt(dt: Column) -> Column:
    """Aggregate to the latest dt. See :func:`min_dt`."""
    return lpad(F.max(dt.cast("int")).cast("string"), 8, "0")
