"""Column expressions for text. Whitespace means space, tab, carriage return and line feed."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)

WHITE_SPACE = " \t\r\n"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace; the built-in ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a user-entered label for comparison, returning null if it is empty."""
    return nullif(lower(strip(text)), lit(""))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null input yields an empty array."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{N}]+"), 0)


def format_template(template: str, **values: Column) -> Column:
    """Fill a ``str.format`` template with verbatim column values. Nulls become empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(values[name].cast("string"))
    return concat_ws("", *parts)
