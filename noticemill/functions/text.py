"""Column expressions for names, URLs and announcement text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    split,
    substring,
    translate,
    when,
)

# Phrase delimiters in Chinese text: full-width comma, full stop and colon.
PHRASE_DELIMITERS = "，。："

# Tab, space, no-break space and ideographic space.
_SPACES = "\t \u00a0\u3000"
_URL_HOST_PATTERN = r"(?i)\Ahttps?://([^/:?#]+)"
_ASCII_FORMS = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH_FORMS = "".join(map(chr, range(0xFF01, 0xFF5F)))


def all_non_empty(*columns: str) -> Column:
    """Check that none of the given string columns is null or empty."""
    condition = lit(True)
    for name in columns:
        condition &= col(name).isNotNull() & (col(name) != "")
    return condition


def split_phrases(text_col: str, delimiters: str = PHRASE_DELIMITERS) -> Column:
    """Split on every delimiter character, keeping empty strings: k delimiters give k + 1 parts."""
    if not delimiters:
        raise ValueError("at least one delimiter is needed")
    escaped = "".join(f"\\x{{{ord(delimiter):x}}}" for delimiter in delimiters)
    return split(text_col, f"[{escaped}]")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(text.rlike("[A-Z]"), lowered).otherwise(text)


def normalize_company_name(name_col: str) -> Column:
    """Remove spaces, convert full-width characters to ASCII and lowercase ASCII letters."""
    return translate(
        name_col,
        _FULL_WIDTH_FORMS + string.ascii_uppercase + _SPACES,
        _ASCII_FORMS.lower() + string.ascii_lowercase,
    )


def url_host(url_col: str) -> Column:
    """Extract the host of an HTTP(S) URL without normalizing it; empty for any other text."""
    return regexp_extract(url_col, _URL_HOST_PATTERN, 1)


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names whose condition is true, in argument order."""
    names = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(*names), "")


def format_list(array_col: str) -> Column:
    """Format a string array for export as ``[a, b]``."""
    return concat(lit("["), array_join(array_col, ", "), lit("]"))


def parse_list(text: Column) -> Column:
    """Parse ``[a, b]`` into an array, returning null if the brackets are missing."""
    inner = substring(text, lit(2), length(text) - 2)
    items = when(inner == "", array()).otherwise(split(inner, ", "))
    return when(text.startswith("[") & text.endswith("]"), items)
