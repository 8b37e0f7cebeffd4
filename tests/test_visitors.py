"""Tests for the arrivals reports against manually calculated results."""

from __future__ import annotations

import datetime as dt
import math

from starwright.analytics import climate, visitors
from starwright.datasets import read_raw
from starwright.models.stays import build_visit_features
from starwright.plans.travel.queries import arrival_flags_recode
from tests.comparison import assert_rows
from tests.samples import AIRPORT, CITY, LABEL_FILE, make_arrival, write_raw_zone

APRIL = dt.date(2016, 4, 1)


def test_non_finite_or_out_of_range_day_offsets_are_treated_as_null(spark, tmp_path):
    invalid_offsets = [math.nan, math.inf, -math.inf, 1e300]
    # One version of record 1 has a valid departure date; the other records have invalid arrival dates.
    records = [
        make_arrival(),
        *(make_arrival(depdate=days) for days in invalid_offsets),
    ]
    records += [
        make_arrival(cicid=float(cic_id), arrdate=days)
        for cic_id, days in enumerate(invalid_offsets, start=2)
    ]
    zone = write_raw_zone(tmp_path, arrivals=records, label_files=[LABEL_FILE])
    assert_rows(
        visitors.arrivals_by_origin(spark, zone).select("month", "arrivals"),
        [(APRIL, 1)],
    )
    assert_rows(
        climate.port_month_climate(spark, zone).select("month", "visitors"),
        [(APRIL, 1)],
    )
    assert_rows(
        visitors.stays_and_overstays(spark, zone), [("B2", 1, 0, 0, 10.0, 10.0, 0)]
    )
    assert_rows(
        build_visit_features(read_raw(spark, zone, "arrivals")).select(
            "cic_id", "stay_days"
        ),
        [(1, 10.0)],
    )


def test_port_city_join_is_case_insensitive_and_excludes_non_us_airports(
    spark, tmp_path
):
    ports = LABEL_FILE | {
        "content": "value $i94prtl 'PER' = 'PERTH, WA' 'OAK' = 'Oakton, WA';"
    }
    region_by_city = {"Perth": "AU-WA", "oakton": "US-WA"}
    airports = [
        AIRPORT | {"municipality": city, "iso_region": region}
        for city, region in region_by_city.items()
    ]
    cities = [CITY | {"city": "Oakton", "state_code": "WA"}]
    zone = write_raw_zone(
        tmp_path, label_files=[ports], airports=airports, city_demographics=cities
    )
    expected = [("PER", "PERTH", "WA", 0, 0, None), ("OAK", "Oakton", "WA", 0, 1, 220)]
    assert_rows(visitors.port_city_profile(spark, zone), expected)


def test_unmapped_flags_pass_through(spark, tmp_path):
    codes = {"G": "1", None: "18", "null": "18", "g": "g", "G ": "G ", "3": "3", "": ""}
    zone = write_raw_zone(
        tmp_path, arrivals=[make_arrival(entdepa=flag, matflag=flag) for flag in codes]
    )
    assert_rows(
        arrival_flags_recode(spark, zone),
        [(1, code, "2", flag) for flag, code in codes.items()],
    )
