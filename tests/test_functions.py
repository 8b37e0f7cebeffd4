from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from starwright.functions import codes, geo, numbers, text, times
from starwright.functions.times import WeekdayStyle
from tests.comparison import collect_tuples
from tests.samples import MONDAY_NOON


@pytest.fixture
def assert_maps(frame):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def check(column_fn, expected: dict, dtype: str = "string") -> None:
        result_df = frame(f"value {dtype}", [(value,) for value in expected]).select(
            column_fn(F.col("value"))
        )
        assert (
            dict(zip(expected, [value for (value,) in collect_tuples(result_df)]))
            == expected
        )

    return check


def test_parse_id_requires_one_to_eighteen_ascii_digits(assert_maps):
    invalid = dict.fromkeys([None, "", " 7", "7\n", "-7", "7.0", "٧", "9" * 19])
    assert_maps(numbers.parse_id, {"0": 0, "007": 7, "9" * 18: 10**18 - 1, **invalid})


def test_parse_number_accepts_only_decimal_notation(assert_maps):
    invalid = dict.fromkeys(
        [None, "", ".", "NaN", "Infinity", "1,5", "1d", "0x10", "\t1", "1e"]
    )
    assert_maps(
        numbers.parse_number,
        {" 1.5 ": 1.5, "-.5": -0.5, "+2.": 2.0, "1E3": 1000.0, **invalid},
    )


def test_integer_conversion_truncates_toward_zero_and_preserves_precision(assert_maps):
    assert_maps(
        numbers.parse_integer,
        {"582.0": 582, "-1.9": -1, str(2**53 + 1): 2**53 + 1, "1e19": None},
    )
    assert_maps(
        numbers.toward_zero,
        {-1.9: -1, math.nan: None, math.inf: None, 1e19: None},
        "double",
    )


def test_parse_exact_integer_rejects_fractions_and_overflow(assert_maps):
    assert_maps(
        lambda value: numbers.parse_exact_integer(value, "int"),
        {"2e3": 2000, "1.5": None, "3000000000": None},
    )


def test_parse_rounded_uses_exact_decimal_value(assert_maps):
    assert_maps(
        lambda value: numbers.parse_rounded(value, 2),
        {"1.005": 1.01, " -1.005": -1.01, "1e40": 1e40},
    )


def test_floor_div_rounds_toward_negative_infinity(assert_maps):
    assert_maps(
        lambda value: numbers.floor_div(value, 10),
        {-11: -2, -10: -1, -1: -1, 0: 0, 19: 1},
        "bigint",
    )


def test_blank_text_becomes_null(assert_maps):
    assert_maps(
        text.blank_to_null,
        {
            None: None,
            "": None,
            " \t\r\n": None,
            " a": " a",
            "\x0b": "\x0b",
            "\xa0": "\xa0",
        },
    )


def test_width_counts_characters_not_bytes(assert_maps):
    assert_maps(
        lambda value: text.truncate_to_width(value, 2),
        {"é😀x": "é😀", "a": "a", None: None},
    )


def test_split_item_returns_null_for_out_of_range_index(assert_maps):
    assert_maps(
        lambda value: text.split_item(value, 1), {"a, b,c": " b", "a,": "", "a": None}
    )


def test_upper_key_is_null_if_any_part_is_null(assert_maps):
    assert_maps(
        lambda value: text.upper_key(F.lit("élm "), value), {"ef": "ÉLM EF", None: None}
    )


def test_replace_sentinel_requires_exact_match(assert_maps):
    assert_maps(
        lambda value: text.replace_sentinel(value, "D/S", "x"),
        {"D/S": "x", "D/S ": "D/S ", None: None},
    )


def test_unmapped_values_become_null_or_pass_through(assert_maps):
    assert_maps(
        lambda value: codes.encode(value, codes.enumerate_codes("ab")),
        {"a": 1, "b": 2, "A": None, None: None},
    )
    assert_maps(
        lambda value: codes.encode(value, {"a": "z"}, unlisted=value),
        {"a": "z", "b": "b", None: None},
    )


def test_hash_key_treats_null_part_as_empty_string(assert_maps):
    expected = {
        None: hashlib.md5(b"1||2").hexdigest(),
        "é": hashlib.md5("1|é|2".encode()).hexdigest(),
    }
    assert_maps(lambda value: codes.hash_key(F.lit(1), value, F.lit(2)), expected)


def test_epoch_milliseconds_are_interpreted_as_utc(assert_maps):
    noon = dt.datetime(2018, 11, 5, 12)
    assert_maps(
        times.utc_time,
        {MONDAY_NOON: noon.replace(microsecond=250_000), 2**62: None},
        "bigint",
    )
    whole_seconds = {MONDAY_NOON: noon, -1: dt.datetime(1969, 12, 31, 23, 59, 59)}
    assert_maps(
        lambda value: times.utc_time(value, times.SECOND), whole_seconds, "bigint"
    )


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    ts = F.expr("TIMESTAMP_NTZ '2018-12-31 23:30:00'")
    parts_df = spark.range(1).select(
        *times.calendar_parts(ts).values(),
        *[times.weekday(ts, s) for s in WeekdayStyle],
    )
    assert tuple(parts_df.first()) == (23, 31, 1, 12, 2018, 0, 1, "Mon")


def test_sas_date_uses_1960_epoch(assert_maps):
    expected = {
        20545.9: dt.date(2016, 4, 1),
        -1.0: dt.date(1959, 12, 31),
        1e9: None,
        math.nan: None,
        None: None,
    }
    assert_maps(times.sas_date, expected, "double")


def test_parse_date_requires_valid_zero_padded_date(assert_maps):
    invalid = dict.fromkeys(
        ["4012016", "02302016", "01010000", "04012016 ", "D/S", None]
    )
    expected = {"02292016": dt.date(2016, 2, 29), "12319999": dt.date.max, **invalid}
    assert_maps(lambda value: times.parse_date(value, "MMddyyyy"), expected)


def test_signed_degrees_negates_unless_suffix_is_positive_hemisphere(assert_maps):
    expected = {"36.20N": 36.2, "36.20S": -36.2, "36.20n": -36.2, "N": None, "": None}
    assert_maps(lambda value: geo.signed_degrees(value, positive="N"), expected)


def test_split_coordinates_returns_longitude_first(assert_maps):
    assert_maps(
        lambda value: geo.split_coordinates(value)[0],
        {"-74.9336, 40.07": -74.93, "x, 1": None},
    )
    assert_maps(
        lambda value: geo.split_coordinates(value)[1],
        {"-74.9336, 40.07": 40.07, "1": None},
    )


def test_haversine_distance_across_antimeridian(spark):
    distance = geo.haversine_km(*map(F.lit, (0.0, 179.5, 0.0, -179.5)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        math.radians(1) * 6371
    )
