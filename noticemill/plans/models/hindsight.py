"""Point-in-time company features and outcomes for a series of cutoff dates.

To avoid data leakage, a model predicting from ``as_of`` trains on earlier cutoffs, using outcomes
observed by ``as_of``. Features only use data dated on or before their own cutoff.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    lit,
    min_by,
    regr_sxx,
    regr_sxy,
)

from noticemill.functions.dates import dt_to_date, format_dt
from noticemill.functions.text import all_non_empty

DEFAULT_AS_OF = date(2021, 4, 30)

# Prediction horizon, also used as the lookback window for events.
HORIZON_DAYS = 60
FEATURE_KEY = ["qiye_id", "cutoff"]

_CUTOFF_SPACING_DAYS = 30
# Time scale over which score weights decay.
_LOOKBACK_DAYS = 90
# Shrinks the trend toward zero unless the records span well over this many days.
_TREND_DAMPING_DAYS = 100


def get_training_cutoffs(daily_records: DataFrame, as_of: date) -> list[date]:
    """Return monthly training cutoffs going back to the earliest ``record_date``.

    Cutoffs with no records in their horizon are skipped, so a very old outlier date adds only a few.
    """
    month = floor(datediff(lit(as_of), "record_date") / _CUTOFF_SPACING_DAYS)
    months = {
        row[0]
        for row in daily_records.filter(month >= 0).select(month).distinct().collect()
    }
    lags = range(1, HORIZON_DAYS // _CUTOFF_SPACING_DAYS + 1)
    offsets = {
        month + lag for month in months for lag in lags if month + lag <= max(months)
    }
    return [
        as_of - timedelta(days=_CUTOFF_SPACING_DAYS * offset)
        for offset in sorted(offsets)
    ]


def expand_by_cutoff(
    df: DataFrame, date_col: Column, cutoffs: Sequence[date]
) -> DataFrame:
    """Repeat each row per ``cutoff`` and add its ``age`` in days (negative if after the cutoff).

    The input has daily grain, so the date range bounds the rows per company. Repartitioning by
    company before the explode lets aggregations by company and cutoff avoid another shuffle.
    """
    expanded = df.repartition("qiye_id").withColumn(
        "cutoff", explode(lit(list(cutoffs)))
    )
    return expanded.withColumn("age", datediff("cutoff", date_col))


def get_observed_outcomes(
    daily_records: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return the daily records in each cutoff's horizon, excluding any after the last cutoff."""
    observed = daily_records.filter(col("record_date") <= max(cutoffs))
    expanded = expand_by_cutoff(observed, col("record_date"), cutoffs)
    return expanded.filter(col("age").between(-HORIZON_DAYS, -1))


def build_score_features(daily_scores: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute the last, mean and recency-weighted score and the trend per company and cutoff."""
    age = col("age")
    score = col("score_sum") / col("score_count")
    weight = 1 / (1 + age / _LOOKBACK_DAYS) ** 2
    slope = -regr_sxy(score, age) / (regr_sxx(score, age) + _TREND_DAMPING_DAYS**2)
    return (
        expand_by_cutoff(daily_scores, col("record_date"), cutoffs)
        .filter(age >= 0)
        .groupBy(FEATURE_KEY)
        .agg(
            min_by(score, age).alias("last_score"),
            (F.sum("score_sum") / F.sum("score_count")).alias("mean_score"),
            (F.sum(weight * score) / F.sum(weight)).alias("recent_score"),
            (slope * HORIZON_DAYS).alias("trend"),
        )
    )


def get_recent_events(landed: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return (qiye_id, cutoff, event_type, age) for distinct events in each cutoff's lookback."""
    start_date = min(cutoffs) - timedelta(days=HORIZON_DAYS)
    in_date_range = col("dt").between(format_dt(start_date), format_dt(max(cutoffs)))
    events = (
        landed.filter(all_non_empty("subject_id") & in_date_range)
        .select(col("subject_id").alias("qiye_id"), "event_type", "dt")
        .distinct()
    )
    return expand_by_cutoff(events, dt_to_date(), cutoffs).filter(
        col("age").between(0, HORIZON_DAYS)
    )
