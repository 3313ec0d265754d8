"""Detect which dates of a table were added or reloaded since a job last processed them."""

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    isnull,
    regexp_extract,
    shiftright,
    xxhash64,
)

_PARTITION_PATH_PATTERN = r"(.*/dt=([0-9]{8}))/[^/]+"


def compute_date_fingerprints(df: DataFrame) -> dict[str, str]:
    """Return a fingerprint per dt that changes when the date is rewritten with different rows.

    If every date has its own partition folder, only file paths, sizes and modification times are
    hashed and no rows are read. Otherwise the rows are hashed, so pass only the relevant columns.
    """
    matches = [re.fullmatch(_PARTITION_PATH_PATTERN, path) for path in df.inputFiles()]
    if matches and all(matches):
        folders = sorted({unquote(match[1]) for match in matches})
        files_df = (
            df.sparkSession.read.format("binaryFile").load(folders).drop("content")
        )
        df = files_df.withColumn(
            "dt", regexp_extract("path", _PARTITION_PATH_PATTERN, 2)
        )
    # xxhash64 skips nulls, so hash null flags too. Sum each half separately to avoid overflow.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    sums = (F.sum(half) for half in (shiftright(row_hash, 32), row_hash % 2**31))
    return dict(df.groupBy("dt").agg(concat_ws(" ", *sums)).collect())


def find_changed_dates(
    current: Mapping[str, str], previous: Mapping[str, str | None]
) -> list[str]:
    """Return the sorted dates whose current fingerprint differs from the previous one.

    A date that no longer has rows also counts, unless it precedes all remaining dates: old dates
    expire from a landing table, and the data derived from them should be retained.
    """
    emptied_dates = {
        dt
        for dt, fingerprint in previous.items()
        if fingerprint and current and dt > min(current)
    } - current.keys()
    return sorted(
        emptied_dates | {dt for dt in current if current[dt] != previous.get(dt)}
    )
