"""Tests that models produce valid output on any input and are accurate on held-out rows given enough data."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from starwright.functions.times import DAY
from starwright.models import churn, climates, stays, tastes
from tests import samples
from tests.comparison import assert_rows, collect_tuples

BEFORE_2019 = "epoch_ms(ts) < DATE '2019-01-01'"


@pytest.fixture
def zones(zones, data_root) -> dict[str, str]:
    return {**zones, "large": f"{data_root}/sf0.1"}


def sets_by_key(pairs) -> dict:
    sets = defaultdict(set)
    for key, value in pairs:
        sets[key].add(value)
    return sets


def test_churn_features_do_not_leak_target_month(spark):
    past_events = [samples.event(user_id=user) for user in ("1", "2")]
    future_event = samples.event(
        user_id="2", ts=samples.MONDAY_NOON + 30 * DAY, level="paid"
    )
    events_df = spark.createDataFrame(
        samples.to_arrow("activity_log", [*past_events, future_event])
    )
    features_df = churn.build_listener_features(events_df, dt.date(2018, 12, 1))
    assert features_df.select(*churn.FEATURES).distinct().count() == 1
    assert sorted(collect_tuples(features_df.select("user_id", "churned"))) == [
        (1, True),
        (2, False),
    ]


def test_recommends_held_out_artist_from_listener_genre(frame):
    genres = {user: "folk" if user % 2 else "jazz" for user in range(120)}
    held_out = {user: user // 2 % 12 for user in genres}
    pairs = [
        (user, f"{genres[user]}{artist}")
        for user in genres
        for artist in range(12)
        if artist != held_out[user]
    ]
    plays_df = frame("user_id bigint, artist string", pairs)
    recs_df = tastes.recommend(plays_df, tastes.fit(plays_df, tastes=4), size=1).filter(
        "NOT is_baseline"
    )
    assert_rows(
        recs_df.select("user_id", "artist"),
        [(user, f"{genres[user]}{held_out[user]}") for user in genres],
    )


def test_open_visit_predictions_follow_visa_type_and_ignore_test_split(spark, tmp_path):
    def make_visit(cic_id: int, visa_type: str | None, days: int | None) -> dict:
        departure = None if days is None else samples.ARRIVAL["arrdate"] + days
        return samples.make_arrival(
            cicid=float(cic_id), visatype=visa_type, depdate=departure
        )

    typical_stays = [("B2", 10), ("F1", 200)]
    closed_visits = [
        (
            make_visit(key, *typical_stays[key % 2])
            if key % 5
            else make_visit(key, "B2", 9000)
        )
        for key in range(100)
    ]
    open_visits = [
        make_visit(101, "B2", None),
        make_visit(102, "F1", None),
        make_visit(103, None, None),
    ]
    scored_df = stays.stay_length_model(
        spark, samples.write_raw_zone(tmp_path, arrivals=closed_visits + open_visits)
    )
    predicted = dict(
        collect_tuples(
            scored_df.filter("split = 'open'").select("cic_id", "predicted_days")
        )
    )
    assert (predicted[101], predicted[102]) == pytest.approx((10, 200), rel=0.05)
    assert 10 < predicted[103] < 200


def test_sites_with_same_climate_share_a_cluster(spark, tmp_path):
    readings = [
        samples.READING
        | {
            "city": f"{climate}/{site}",
            "dt": f"2015-{month:02d}-01",
            "average_temperature": str(9 * climate + site / 10),
        }
        for climate, site, month in itertools.product(range(6), range(3), range(1, 13))
    ]
    clusters_df = climates.city_climate_clusters(
        spark, samples.write_raw_zone(tmp_path, city_temperatures=readings[1:])
    )
    assignments = [
        (city[0], cluster)
        for city, cluster in collect_tuples(clusters_df.select("city", "cluster"))
    ]
    assert len(assignments) == 17
    assert len(set(assignments)) == len({cluster for _, cluster in assignments}) == 6
