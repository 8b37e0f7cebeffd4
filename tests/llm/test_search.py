from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from starwright.llm.search import quantize, top_k
from tests.comparison import assert_rows, executed_plan, collect_tuples
from tests.llm.corpus import with_conflicting_columns

INT_VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    expected = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_hits = sorted(hit for hit in neg_scores if hit[1] != query_id)[:k]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_hits, 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("tile_components", "fan_in"),
    [(1 << 20, 32), (60, 3)],
    ids=["one merge", "deep tree"],
)
def test_ties_are_broken_by_smallest_id(frame, tile_components, fan_in):
    rng = random.Random(1)
    vectors = [
        (vec_id, [rng.randint(-2, 2) for _ in range(3)])
        for vec_id in rng.sample(range(-50, 900), 300)
    ]
    queries, candidates = (
        with_conflicting_columns(frame(INT_VECTOR_SCHEMA, rows))
        for rows in (vectors[:40], vectors)
    )
    assert_rows(
        top_k(queries, candidates, 7, tile_components, fan_in),
        brute_force_top_k(vectors[:40], vectors, 7),
    )


def test_edge_case_rows(frame):
    valid_rows = [
        (1, [1, 2]),
        (2, [3, 4]),
        (2, [3, 4]),
        (2, [0, 1]),
        (3, []),
        (4, [5]),
        (5, [1, 1, 1]),
    ]
    df = frame(
        INT_VECTOR_SCHEMA, [*valid_rows, (None, [9, 9]), (6, None), (7, [9, None])]
    )
    distinct_queries = [valid_rows[0], *valid_rows[2:]]
    assert_rows(top_k(df, df), brute_force_top_k(distinct_queries, valid_rows, 10))


def test_integer_scores_are_exact_beyond_double_precision_and_clamped_on_overflow(
    frame,
):
    large = 2**31 + 1
    candidates = frame(
        INT_VECTOR_SCHEMA,
        [(1, [large, 0]), (2, [large, 1]), (3, [2**62, 0]), (4, [-(2**62), 0])],
    )
    result_df = top_k(frame(INT_VECTOR_SCHEMA, [(0, [large, 1])]), candidates)
    assert_rows(
        result_df,
        [
            (0, 1, 3, 2**63 - 1),
            (0, 2, 2, large**2 + 1),
            (0, 3, 1, large**2),
            (0, 4, 4, 1 - 2**63),
        ],
    )


def test_float_vectors_get_double_scores_and_non_finite_vectors_are_excluded(frame):
    vectors = [
        (1, [0.5, 1.0]),
        (2, [0.25, -1.0]),
        (3, [math.nan, 1.0]),
        (4, [math.inf, 1.0]),
    ]
    df = frame("vec_id bigint, vector array<double>", vectors)
    assert_rows(top_k(df, df), [(1, 1, 2, -0.875), (2, 1, 1, -0.875)])
    assert collect_tuples(df.select(quantize(F.col("vector"), 3))) == [
        ([1, 3],),
        ([0, -3],),
        (None,),
        (None,),
    ]


def test_empty_input_or_self_match_returns_no_rows(frame):
    single_df = frame(INT_VECTOR_SCHEMA, [(1, [1])])
    empty_df = frame(INT_VECTOR_SCHEMA)
    assert all(
        top_k(*dfs).isEmpty()
        for dfs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    )


def test_plan_has_no_broadcast_or_cartesian_product(frame):
    df = frame(INT_VECTOR_SCHEMA, [(1, [1]), (2, [2])])
    plan = executed_plan(top_k(df, df))
    assert "Broadcast" not in plan and "Cartesian" not in plan
