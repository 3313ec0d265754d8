"""Projections that evaluate each column once, regardless of downstream references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns used by a downstream filter, placing them last.

    With ``withColumns``, predicate pushdown would inline each expression into the filter once per
    reference, then evaluate it again for the rows that pass. Generator output is not inlined.
    """
    passthrough_cols = (name for name in df.columns if name not in columns)
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, inline(array(values)))
