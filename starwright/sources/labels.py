"""Parser for SAS format programs, which map codes to labels.

A program contains blocks such as ``value $ports 'ALC' = 'ALCAN, AK' ;`` mixed with comments and other statements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quantifiers are possessive: with backtracking, a block of a few hundred entries overflows the JVM stack.
_QUOTED = r"'(?:[^']++|'')*+'"
_COMMENT = r"/\*(?:[^*]++|\*(?!/))*+(?:\*/|\z)"
_SEPARATOR = rf"(?:\s++|{_COMMENT})"
_UNQUOTED = r"(?:[^\s'=;/]++|/(?!\*))++"
_BODY = rf"(?:[^';/]++|{_QUOTED}|{_COMMENT}|/)*+"
# Both patterns also match comments, with empty capture groups, so that commented-out text is skipped.
_BLOCK = rf"{_COMMENT}|\b(?i:value){_SEPARATOR}++({_UNQUOTED})({_BODY});"
_ENTRY = rf"{_COMMENT}|({_QUOTED}|{_UNQUOTED}){_SEPARATOR}*+={_SEPARATOR}*+({_QUOTED})|{_QUOTED}"


def parse_labels(files: DataFrame) -> DataFrame:
    """Parse ``(file_path, content)`` rows into ``(format, code, label)``, unquoting and trimming codes and labels.

    Duplicate codes within a format keep the last entry, ordered by file path and then position in the file.
    """
    blocks = files.select(
        "file_path",
        F.posexplode(_extract_group_pairs(F.col("content"), _BLOCK)).alias(
            "block_no", "block"
        ),
    )
    entries = blocks.select(
        "file_path",
        "block_no",
        F.col("block.head").alias("format"),
        F.posexplode(_extract_group_pairs(F.col("block.tail"), _ENTRY)).alias(
            "entry_no", "entry"
        ),
    ).filter(F.col("entry.head") != "")
    sort_key = F.struct("file_path", "block_no", "entry_no")
    return entries.groupBy("format", _unquote(F.col("entry.head")).alias("code")).agg(
        F.max_by(_unquote(F.col("entry.tail")), sort_key).alias("label")
    )


def _extract_group_pairs(text: Column, pattern: str) -> Column:
    """Extract both capture groups of every match, in order."""
    first_groups, second_groups = (
        F.regexp_extract_all(text, F.lit(pattern), group) for group in (1, 2)
    )
    return F.arrays_zip(first_groups.alias("head"), second_groups.alias("tail"))


def _unquote(token: Column) -> Column:
    unquoted = F.replace(
        F.substring(token, 2, F.length(token) - 2), F.lit("''"), F.lit("'")
    )
    return F.trim(F.when(token.startswith("'"), unquoted).otherwise(token))
