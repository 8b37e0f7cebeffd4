"""Tests for the general-purpose operators, mostly against brute-force reference implementations."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starwright.operators import cooccurrence, dedup, graph, joins, ordered, reshape
from starwright.operators.cooccurrence import top_cooccurring_items
from starwright.operators.fuzzy import edit_distance_join
from starwright.operators.numbering import number_rows, number_within_group
from starwright.operators.spatial import nearest_within
from tests.comparison import assert_rows, assert_unique_ids, collect_tuples


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


def group_by_first_column(rows) -> dict:
    """Map each first-column value to a sorted list of tuples of the remaining columns."""
    groups = defaultdict(list)
    for key, *rest in sorted(rows):
        groups[key].append(tuple(rest))
    return groups


def test_first_and_last_per_key_return_entire_rows_and_sort_nulls_first(frame):
    df = frame(
        "key int, rank int, value string",
        [(1, 2, None), (1, None, "z"), (1, 1, "a"), (None, 1, "n")],
    )
    assert_rows(
        dedup.first_per_key(df, ["key"], ["rank"]), [(1, None, "z"), (None, 1, "n")]
    )
    assert_rows(
        dedup.last_per_key(df, ["key"], ["rank"]), [(1, 2, None), (None, 1, "n")]
    )


def test_null_join_keys_never_match_and_duplicate_keys_fan_out(frame):
    left = frame("key double, a int", [(0.0, 1), (None, 2), (5.0, 3)])
    right = frame("key double, b int", [(-0.0, 8), (0.0, 7), (None, 9)])
    unmatched_rows = [(None, 2, None), (5.0, 3, None)]
    assert_rows(
        joins.skew_join(left, right, ["key"], "left"),
        [(0.0, 1, 7), (0.0, 1, 8), *unmatched_rows],
    )
    assert_rows(
        joins.first_match_join(left, right, ["key"], ["b"]),
        [(0.0, 1, 7), *unmatched_rows],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, rng, how):
    left = frame(
        "k int, a int",
        [
            (rng.choice([0, 0, 0, 1, None, None, rng.randrange(9)]), a % 50)
            for a in range(200)
        ],
    )
    right = frame("k int, b int", [(0, 1), (0, 2), (5, 3), (None, 4)])
    salts = joins.hot_key_salts(left.select("k"))
    assert len(salts) == 3
    assert_rows(
        joins.skew_join(left, right, ["k"], how, salts),
        collect_tuples(left.join(right, "k", how)),
    )


@pytest.mark.parametrize("tile", [3, 1000])
def test_fan_out_join_emits_each_matching_pair_once(frame, rng, tile):
    left, right = (
        [
            (rng.choice([0, 0, 0, 1, 2, unmatched_key, None]), rng.randrange(9))
            for _ in range(40)
        ]
        for unmatched_key in (3, 4)
    )
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key and key is not None
    ]
    assert_rows(
        joins.fan_out_join(
            frame("k int, a int", left), frame("k int, b int", right), ["k"], tile
        ),
        expected,
    )


def test_skew_join_rejects_mismatched_key_types(frame):
    with pytest.raises(TypeError, match="key"):
        joins.skew_join(frame("key int"), frame("key bigint"), ["key"])


def test_null_safe_anti_join_treats_nulls_as_equal(frame):
    assert_rows(
        joins.null_safe_anti_join(
            frame("a int", [(None,), (1,)]), frame("a int", [(None,)]), ["a"]
        ),
        [(1,)],
    )


def test_split_by_treats_null_condition_as_false(frame):
    positive_df, remaining_df = reshape.split_by(
        frame("a int", [(1,), (0,), (None,)]), F.col("a") > 0
    )
    assert_rows(positive_df, [(1,)])
    assert_rows(remaining_df, [(0,), (None,)])


def test_union_fills_missing_columns_with_null_and_sorts_columns(frame):
    union_df = reshape.union_by_name(
        [frame("b int, a int", [(1, 2)]), frame("c string, b int", [("x", 3)])]
    )
    assert union_df.columns == ["a", "b", "c"]
    assert_rows(union_df, [(2, 1, None), (None, 3, "x")])


def test_ids_are_consecutive_and_ordered_across_files(spark, configure):
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": "50",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(1000, numPartitions=5).select(
        (F.col("id") * 37 % 101).alias("rank")
    )
    numbered_df = number_rows(df, "id", first=10, order=["rank"])
    assert_unique_ids(numbered_df, "id", first=10)
    assert [rank for _, rank in sorted(collect_tuples(numbered_df))] == sorted(
        index * 37 % 101 for index in range(1000)
    )
    assert_unique_ids(number_rows(df, "id", first=0), "id", first=0)


def test_group_row_numbers_continue_across_range_buckets(frame, rng):
    rows = {(rng.randrange(3), rng.randrange(-40, 40)) for _ in range(90)}
    expected = [
        (key, *row, row_number)
        for key, group in group_by_first_column(rows).items()
        for row_number, row in enumerate(group, start=1)
    ]
    assert_rows(
        number_within_group(
            frame("key int, item bigint", rows), ["key"], "item", "place", span=7
        ),
        expected,
    )


def test_value_runs_continue_across_range_buckets(frame, rng):
    rows = [
        (rng.randrange(4), rng.randrange(60), tiebreaker, rng.choice("aaab"))
        for tiebreaker in range(200)
    ]
    expected = []
    for key, group in group_by_first_column(rows).items():
        runs = [list(run) for _, run in itertools.groupby(group, lambda row: row[-1])]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], None]), start=1
        ):
            expected.append(
                (
                    key,
                    run_number,
                    run[0][-1],
                    run[0][0],
                    next_run and next_run[0][0],
                    len(run),
                )
            )
    df = frame("key int, time bigint, tie int, value string", rows)
    assert_rows(
        ordered.find_value_runs(df, "key", "value", "time", ["tie"], span=5), expected
    )


@pytest.mark.parametrize("long_group", [0, 40, 1000])
def test_finds_value_changes_within_and_across_positions(frame, rng, long_group):
    rows = [
        (rng.choice([0, 0, 0, 1, 2, 3]), rng.randrange(30), rng.choice("abcd"))
        for _ in range(180)
    ]
    expected = [
        (a[1], b[1])
        for group in group_by_first_column(rows).values()
        for a, b in itertools.pairwise(group)
        if a[1] != b[1]
    ]
    df = frame("key int, position bigint, value string", rows)
    assert_rows(
        ordered.find_value_changes(df, "key", "position", "value", long_group, span=4),
        expected,
    )


def test_gap_equal_to_threshold_extends_interval(frame):
    df = frame(
        "key int, time bigint", [(1, time) for time in (-3, 0, 0, 10, 21, 25, 35, 99)]
    )
    intervals_df = ordered.merge_intervals(
        ordered.build_partial_intervals(df, "key", "time", gap=10), "key", gap=10
    )
    assert_rows(intervals_df, [(1, -3, 10, 4), (1, 21, 35, 3), (1, 99, 99, 1)])


def test_histogram_median_is_exact(frame, rng):
    rows = [(rng.randrange(12), float(rng.randrange(6))) for _ in range(60)]
    histogram_df = (
        frame("key int, value double", [*rows, (0, None)])
        .groupBy("key", "value")
        .count()
    )
    medians_df = (
        ordered.with_median_bounds(histogram_df, ["key"], "value", "count")
        .groupBy("key")
        .avg("middle")
    )
    assert_rows(
        medians_df,
        [
            (key, statistics.median(v for (v,) in group))
            for key, group in group_by_first_column(rows).items()
        ],
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for index, y in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[index + 1] + 1, prev_row[index] + (x != y))
            )
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_finds_all_matches_within_limit(frame, rng, limit):
    queries, candidates = (
        {
            (rng.randrange(2), "".join(rng.choices("ab😀", k=rng.randrange(9))))
            for _ in range(150)
        }
        for _ in range(2)
    )
    expected = [
        (scope, query, candidate, distance)
        for (scope, query), (candidate_scope, candidate) in itertools.product(
            queries, candidates
        )
        if scope == candidate_scope
        and (distance := edit_distance(query, candidate)) <= limit
    ]
    input_dfs = [
        frame("scope int, text string", texts) for texts in (queries, candidates)
    ]
    assert_rows(edit_distance_join(*input_dfs, limit), expected)


def test_connected_components_handles_long_chains_and_hubs(frame, rng):
    chain = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *[(250, spoke) for spoke in range(200, 240)],
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 240), 250)
    ]
    assert_rows(
        graph.connected_components(frame("one int, other int", edges)), expected
    )


@pytest.mark.parametrize("broadcast_nodes", [1, graph.BROADCAST_NODES])
def test_page_rank_redistributes_dangling_node_scores(
    frame, rng, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(graph, "BROADCAST_NODES", broadcast_nodes)
    nodes = range(12)
    weights = Counter((rng.randrange(7), rng.randrange(10)) for _ in range(40))
    out_degree = Counter(source for source, _ in weights.elements())
    scores = [1 / 12] * 12
    for _ in range(7):
        contributions = [
            sum(
                scores[a] * (weights[a, b] / out_degree[a] if out_degree[a] else 1 / 12)
                for a in nodes
            )
            for b in nodes
        ]
        scores = [0.15 / 12 + 0.85 * contribution for contribution in contributions]
    edges_df = frame(
        "source int, target int, weight int",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert_rows(
        graph.page_rank(frame("node int", zip(nodes)), edges_df, iterations=7),
        list(enumerate(scores)),
    )


@pytest.mark.parametrize(
    ("large_group", "min_shared", "masked"),
    [(512, 2, 200), (10, 2, 200), (10, 1, 200), (2, 2, 200), (2, 2, 3)],
    ids=["none", "few", "any_overlap", "most", "more_than_a_mask_holds"],
)
def test_cooccurrence_is_exact_for_any_number_of_large_groups(
    frame, rng, monkeypatch, large_group, min_shared, masked
):
    monkeypatch.setattr(cooccurrence, "MASKED_GROUPS", masked)
    sizes = [rng.randrange(1, 8) for _ in range(120)] + [25, 40, 60, 60]
    groups = [rng.sample(range(45 if size < 8 else 70), size) for size in sizes]
    memberships = [
        (group, f"item{item}") for group, items in enumerate(groups) for item in items
    ]
    groups_by_item = {
        item: set(rows)
        for item, rows in group_by_first_column(
            (item, group) for group, item in memberships
        ).items()
    }
    expected = []
    for item, item_groups in groups_by_item.items():
        ranked = sorted(
            (-len(item_groups & other_groups), other)
            for other, other_groups in groups_by_item.items()
            if other != item
        )
        expected += [
            (
                item,
                rank,
                other,
                -neg_overlap,
                -neg_overlap / len(item_groups | groups_by_item[other]),
            )
            for rank, (neg_overlap, other) in enumerate(ranked[:3], start=1)
            if -neg_overlap >= min_shared
        ]
    assert_rows(
        top_cooccurring_items(
            frame("group int, item string", memberships * 2), 3, min_shared, large_group
        ),
        expected,
    )


def distance_km(point_a: tuple, point_b: tuple) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
    )


@pytest.mark.parametrize("crowded", [8, 1000])
def test_finds_nearest_site_near_pole_and_antimeridian(frame, rng, crowded):
    def sample_point() -> tuple:
        lat, lon, width = rng.choice([(40, -100, 1), (0, 180, 1), (89.5, 0, 180)])
        return (
            lat + rng.uniform(-0.5, 0.5),
            (lon + rng.uniform(-width, width) + 180) % 360 - 180,
        )

    points = [sample_point() for _ in range(150)]
    sites = [(*sample_point(), site) for site in range(90)]
    nearest = {
        point: min((distance_km(point, site[:2]), site[2]) for site in sites)
        for point in points
    }
    expected = [
        (*point, site, distance)
        for point, (distance, site) in nearest.items()
        if distance <= 25
    ]
    input_dfs = frame("lat double, lon double", points), frame(
        "lat double, lon double, site int", sites
    )
    assert 0 < len(expected) < len(points)
    assert_rows(nearest_within(*input_dfs, radius_km=25, crowded=crowded), expected)
