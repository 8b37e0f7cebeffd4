"""Column expressions for cleaning strings and building string keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces, tabs and line breaks; null for null input."""
    # Blank strings sort before "!", so the comparison short-circuits the regex for almost every value.
    return (text < "!") & text.rlike(r"\A[ \t\r\n]*+\z")


def is_non_empty(text: Column) -> Column:
    """Check that a string is neither null nor empty. Whitespace-only strings count as non-empty."""
    return text.isNotNull() & (text != "")


def blank_to_null(text: Column) -> Column:
    return F.when(~is_blank(text), text)


def truncate_to_width(text: Column, width: int) -> Column:
    """Truncate a string to ``width`` characters to fit a column of that declared width."""
    return F.substring(text, 1, width)


def replace_sentinel(text: Column, sentinel: str, replacement: str) -> Column:
    """Replace a sentinel value with ``replacement``."""
    return F.when(text == sentinel, replacement).otherwise(text)


def upper_key(*cols: Column) -> Column:
    """Concatenate and uppercase the columns without trimming; null if any column is null."""
    return F.upper(F.concat(*cols))


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and lowercase a string for case-insensitive matching."""
    return F.lower(F.trim(text))


def split_item(text: Column, index: int) -> Column:
    """Return the item at the 0-based ``index`` of a comma-separated string; null if out of range."""
    return F.get(F.split(text, ","), index)
