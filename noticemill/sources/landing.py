"""The landing table: one line of delimited text per ingested event, partitioned by run date.

The format is Hive's plain text layout, without quoting. It is parsed with ``split`` because Spark's
CSV reader cannot distinguish empty strings from nulls in this format.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    translate,
    when,
)
from pyspark.sql.types import StructType

from noticemill.operators.projection import with_columns_no_pushdown
from noticemill.sources import files
from noticemill.sources.dated import DatePartitionedTable
from noticemill.sources.schemas import LANDED_EVENTS, TEXT, schema_of

# Text format: the field delimiter, the null marker and the characters not allowed in values.
SEPARATOR = "\x01"
NULL_MARKER = "\\N"
RESERVED_CHARS = "\n\r" + SEPARATOR

FIELDS = [field for field in LANDED_EVENTS if field.name != "dt"]

_SPLIT_EXPR = f"split(line_text, '{SEPARATOR}')"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_SUCCESS_MARKER = "_SUCCESS"


def strip_reserved_chars(name: str) -> Column:
    """Remove line breaks and delimiters from a string column. They are rare, so check first."""
    text = col(name)
    has_reserved_chars = reduce(operator.or_, map(text.contains, RESERVED_CHARS))
    return when(has_reserved_chars, translate(text, RESERVED_CHARS, "")).otherwise(text)


def normalize_landed_text(name: str) -> Column:
    """Normalize a string column to its value after a round trip through the landing table."""
    return nullif(strip_reserved_chars(name), lit(NULL_MARKER))


def format_line() -> Column:
    """Serialize a row's landing columns into one delimited line."""
    values = (
        (
            strip_reserved_chars(field.name)
            if field.dataType == TEXT
            else col(field.name).cast(TEXT)
        )
        for field in FIELDS
    )
    return concat_ws(
        SEPARATOR, *(coalesce(value, lit(NULL_MARKER)) for value in values)
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line_text`` into a ``fields`` array of strings."""
    return with_columns_no_pushdown(lines, fields=expr(_SPLIT_EXPR))


def typed_field_expr(name: str) -> str:
    """Return SQL that parses one column from ``fields``. Missing or malformed values are null."""
    field_expr = f"get(fields, {LANDED_EVENTS.names.index(name)})"
    dtype = LANDED_EVENTS[name].dataType.simpleString()
    if dtype == "string":
        return f"nullif({field_expr}, r'{NULL_MARKER}')"
    return f"CASE WHEN {field_expr} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({field_expr} AS {dtype}) END"


def typed_field_exprs() -> list[str]:
    """Return aliased SQL expressions that parse all landing columns from ``fields``."""
    return [f"{typed_field_expr(field.name)} AS {field.name}" for field in FIELDS]


class LandingTable(DatePartitionedTable):
    """The landing table. A date counts as landed only once its partition is known to be complete."""

    file_format = "text"

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        super().__init__(spark, path, LANDED_EVENTS, name)

    def dates(self) -> list[str]:
        """Return the dates that have a success marker or were registered by a completed load."""
        complete_dates = {
            *self._dates_matching(f"dt=*/{_SUCCESS_MARKER}"),
            *self.registered_dates(),
        }
        return [dt for dt in super().dates() if dt in complete_dates]

    def lines(self) -> DataFrame:
        """Return raw (line_id, dt, line_text) rows for all dates. IDs are not stable across runs."""
        line_id = monotonically_increasing_id().alias("line_id")
        return self._load(self.dates()).select(line_id, "dt", "line_text")

    def register(self, dates: Iterable[str] | None = None) -> None:
        """Register the table and a ``<name>_typed`` view exposing typed columns to SQL users."""
        super().register(dates)
        if not self.spark.catalog.tableExists(f"{self.name}_typed"):
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.name}_typed AS "
                f"SELECT {', '.join(typed_field_exprs())}, dt "
                f"FROM (SELECT {_SPLIT_EXPR} AS fields, dt FROM {self.name})"
            )

    def _publish(self, dates: list[str]) -> None:
        for dt in dates:
            files.write_text(self.spark, f"{self._folder(dt)}/{_SUCCESS_MARKER}")
        super()._publish(dates)

    def _stored_schema(self) -> StructType:
        return schema_of(line_text=TEXT, dt=TEXT)

    def _encode(self, df: DataFrame) -> DataFrame:
        return df.select(format_line().alias("line_text"), "dt")

    def _decode(self, stored_df: DataFrame) -> DataFrame:
        return split_lines(stored_df).selectExpr(*typed_field_exprs(), "dt")
