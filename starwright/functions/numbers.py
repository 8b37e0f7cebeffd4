"""Numeric parsing and conversion for string and floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,18} *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_id(text: Column) -> Column:
    """Check for 1 to 18 ASCII digits and nothing else."""
    return text.rlike(_ID_PATTERN)


def is_integer(text: Column) -> Column:
    """Check for an optional sign and 1 to 18 digits, allowing surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN)


def is_numeric(text: Column) -> Column:
    """Check for a decimal number with optional sign, fraction and exponent. Rejects ``NaN`` and ``1d``."""
    return text.rlike(_NUMBER_PATTERN)


def parse_id(text: Column) -> Column:
    """Parse an ID as a bigint (``007`` becomes 7); null if invalid."""
    return F.when(is_id(text), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a string as a double; null if not numeric."""
    return F.when(is_numeric(text), text.try_cast("double"))


def parse_integer(text: Column, kind: str = "bigint") -> Column:
    """Parse a string and truncate toward zero (``582.0`` becomes 582); null if not numeric or it overflows ``kind``."""
    # Try a direct integer cast first because a double loses precision above 2**53.
    return F.when(
        is_numeric(text),
        F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind)),
    )


def parse_exact_integer(text: Column, kind: str = "bigint") -> Column:
    """Like :func:`parse_integer`, but return null for a number with a fractional part."""
    return F.when(
        is_numeric(text),
        F.coalesce(
            text.try_cast(kind), to_exact_integer(text.try_cast("double"), kind)
        ),
    )


def parse_rounded(text: Column, scale: int) -> Column:
    """Parse a string with decimal rounding, ties away from zero, so ``1.005`` becomes 1.01 at scale 2."""
    rounded = F.trim(text).try_cast(f"decimal(38,{scale})").cast("double")
    return F.when(is_numeric(text), F.coalesce(rounded, text.try_cast("double")))


def toward_zero(number: Column, kind: str = "bigint") -> Column:
    """Truncate a double toward zero; null if it is not finite or overflows ``kind``."""
    return number.try_cast(kind)


def to_exact_integer(number: Column, kind: str = "bigint") -> Column:
    """Cast a double to the integer type ``kind``; null if the cast would be lossy."""
    return F.when(number == F.rint(number), number.try_cast(kind))


def zero_if_negligible(number: Column) -> Column:
    """Replace near-zero values with zero to remove floating-point error from sums whose terms cancel."""
    return F.when(F.abs(number) <= 1e-9, 0.0).otherwise(number)


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down even for negative numbers."""
    quotient = F.call_function("div", number, F.lit(divisor))
    return F.when(number % divisor < 0, quotient - 1).otherwise(quotient)


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(number), F.lit(0))
