"""Date and time functions. Timestamps are UTC values (``timestamp_ntz``) regardless of the session time zone."""

from __future__ import annotations

import datetime as dt
import re
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.numbers import floor_div, toward_zero

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UNIX_EPOCH = dt.date(1970, 1, 1)
SAS_EPOCH = dt.date(1960, 1, 1)


class WeekdayStyle(Enum):
    """Weekday format for a time dimension. Databases that consume the star schema use different conventions."""

    MONDAY_ZERO = "monday_zero"
    SUNDAY_ZERO = "sunday_zero"
    SHORT_NAME = "short_name"


def epoch_millis(date: dt.date) -> int:
    """Return the start of a UTC day in epoch milliseconds, for use in pushed-down filters."""
    return (date - UNIX_EPOCH).days * DAY


def utc_time(millis: Column, precision: int = 1) -> Column:
    """Convert epoch milliseconds to a timestamp, rounded down to a multiple of ``precision`` milliseconds."""
    if precision > 1:
        millis = F.try_subtract(millis, F.pmod(millis, F.lit(precision)))
    return F.try_add(
        F.expr("TIMESTAMP_NTZ '1970-01-01'"),
        F.try_multiply(F.expr("INTERVAL '0.001' SECOND"), millis),
    )


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(millis, DAY).try_cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, day, ISO week, month and calendar year. Note that 2018-12-31 gives week 1 and year 2018."""
    date = timestamp.cast("date")
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(date),
        "week": F.weekofyear(date),
        "month": F.month(date),
        "year": F.year(date),
    }


def weekday(timestamp: Column, style: WeekdayStyle) -> Column:
    """Return the weekday as a number from 0 to 6, or as ``Mon`` to ``Sun`` regardless of locale."""
    date = timestamp.cast("date")
    if style is WeekdayStyle.SHORT_NAME:
        return F.dayname(date)
    return (
        F.weekday(date) if style is WeekdayStyle.MONDAY_ZERO else F.dayofweek(date) - 1
    )


def sas_day_number(date: dt.date) -> int:
    """Convert a date to a SAS date value (days since 1960-01-01)."""
    return (date - SAS_EPOCH).days


def sas_date(days: Column) -> Column:
    """Convert ``days`` since 1960-01-01 to a date, or null if it falls outside the years 1 to 9999."""
    whole_days = toward_zero(days, "int")
    in_range = whole_days.between(
        sas_day_number(dt.date.min), sas_day_number(dt.date.max)
    )
    return F.when(
        in_range, F.date_from_unix_date(whole_days - sas_day_number(UNIX_EPOCH))
    )


def parse_date(text: Column, date_format: str = "yyyy-MM-dd") -> Column:
    """Parse text that exactly matches a numeric ``date_format``. Return null for mismatches and invalid dates."""
    pattern = re.sub("[Md]", "[0-9]", date_format).replace("yyyy", "(?!0000)[0-9]{4}")
    # Casting is much faster than parsing with a format, and avoids converting through the session time zone.
    iso_text = F.concat_ws(
        "-",
        *[
            F.substring(text, date_format.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        ],
    )
    return F.when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))
