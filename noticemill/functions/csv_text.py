"""Parse CSV text stored in a column into records and fields.

Spark's CSV reader works on files and cannot report a record's field count, which determines
whether a delivered record is valid. The patterns use possessive quantifiers, so they run in linear
time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

# A quote opens a quoted section only at the start of a field; a lone CR is ordinary text.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_BYTE_ORDER_MARK = "\ufeff"


def split_csv_records(text_col: str) -> Column:
    """Split CSV file contents into records, header included, skipping empty lines and the BOM."""
    return regexp_extract_all(
        text_col, lit(rf"\G(?:\A{_BYTE_ORDER_MARK})?+{_RECORD}"), 1
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    quoted_prefix = '"(?:[^"]++|"")*+'
    complete_fields = rf'(?:(?:{quoted_prefix}"|(?!"))[^,]*+,)*+'
    return line.contains('"') & line.rlike(
        rf"\A{_BYTE_ORDER_MARK}?+{complete_fields}{quoted_prefix}\z"
    )


def split_csv_fields(record_col: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(record_col, lit(",")), lit(f"({_FIELD}),"), 1)


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )
