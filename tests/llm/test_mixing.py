from __future__ import annotations

import random
import struct
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F

from starwright.llm import mixing
from tests.comparison import assert_rows, collect_tuples
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    with_conflicting_columns,
)

SIZED = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


def uniform_hash(doc_id, size):
    """Hash a document to a uniform value in (0, 1) for sampling seed 0. Each field's hash seeds the next."""
    state = 42
    for value in (
        struct.pack("<i", 0),
        struct.pack("<q", doc_id),
        struct.pack("<q", size),
    ):
        state = xxhash.xxh64_intdigest(value, state)
    return ((state >> 12) + 0.5) / 2**52


def expected_pareto_copies(rows, target):
    """Compute one source's copy counts by a full sort on Pareto rank, with probability proportional to size."""
    base_copies, remainder = divmod(target, sum(size for _, _, size in rows))
    rate = remainder / sum(size * size for _, _, size in rows)

    def pareto_rank(row):
        uniform = uniform_hash(row[0], row[2])
        probability = rate * row[2]
        return uniform / (1 - uniform) * max(1 - probability, 1e-18) / probability

    ranked = sorted(rows, key=pareto_rank)
    errors = [
        abs(total - remainder)
        for total in accumulate((size for _, _, size in ranked), initial=0)
    ]
    return [
        (row[0], int(base_copies) + (i < errors.index(min(errors))))
        for i, row in enumerate(ranked)
    ]


def test_sample_matches_full_sort_regardless_of_order_and_partitioning(frame):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice("aabc"), int(rng.paretovariate(1.5) * 20))
        for doc_id in range(2000)
    ]
    weights = {"a": 1.0, "b": 2.0, "c": 4.0}
    total_size = sum(size for _, _, size in rows)
    expected = [
        copies
        for source, weight in weights.items()
        for copies in expected_pareto_copies(
            [row for row in rows if row[1] == source], total_size * weight / 7
        )
    ]
    for doc_sizes in (
        with_conflicting_columns(frame(SIZED, rows)),
        frame(SIZED, rows[::-1]).repartition(3),
    ):
        allocated = mixing.allocate_copies(
            doc_sizes, frame(WEIGHTS, weights.items()), preference=F.col("size")
        )
        assert_rows(allocated.select("doc_id", "copies"), expected)


def test_inclusion_probability_is_proportional_to_preference(spark, frame):
    doc_sizes = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(1).alias("size")
    )
    preference = F.col("doc_id") % 3 + 1
    allocated = mixing.allocate_copies(
        doc_sizes,
        frame(WEIGHTS, [("a", 1.0)]),
        share=1.4,
        preference=preference,
        seed=7,
    )
    mean_copies = dict(
        collect_tuples(allocated.groupBy(preference).agg(F.avg("copies")))
    )
    assert mean_copies == pytest.approx({1: 1.2, 2: 1.4, 3: 1.6}, abs=0.02)
    assert sum(mean_copies.values()) == pytest.approx(4.2)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(frame):
    # Equal weights give 250 each. Capping a at 30 pushes b over its cap of 300; c and the null source split the rest.
    doc_sizes = frame(
        SIZED, [(1, "a", 10), (2, "b", 100), (3, "c", 400), (4, None, 490)]
    )
    allocated = mixing.allocate_copies(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, [1])
    )
    assert_rows(
        allocated.select("target", "copies"),
        [(30.0, 3), (300.0, 3), (335.0, 1), (335.0, 1)],
    )


def test_upsampling_preserves_input_columns(spark, frame):
    docs = with_conflicting_columns(
        make_documents(
            spark, [(1, "a b", "a"), (2, "c d", "b"), (3, None, "a")], source="string"
        )
    )
    mix = mixing.mix_documents(
        docs,
        lambda doc_sizes: mixing.allocate_copies(
            doc_sizes, frame(WEIGHTS, [("a", 1.0)])
        ),
    )
    assert mix.columns == [*docs.columns, "size", "copy"]
    assert_rows(
        mix.select("text", "target", "size", "copy"),
        [("a b", "own", 2, 1), ("a b", "own", 2, 2)],
    )


def test_weights_cycle_by_code_point_with_null_last(frame):
    sources = frame("source string", zip([None, "b", "B", "😀", "～", "b", ""]))
    expected = [("", 1), ("B", 2), ("b", 3), ("～", 1), ("😀", 2), (None, 3)]
    assert_rows(mixing.assign_cyclic_weights(sources, (1, 2, 3)), expected)


def test_handles_edge_case_rows(frame):
    rows = [
        (1, "a", None),
        (2, "a", 0),
        (None, "a", 5),
        (None, "a", 5),
        (3, "blank", 0),
        (4, "unweighted", 100),
    ]
    weights = frame(
        WEIGHTS,
        [("a", 1.0), ("a", 1.0), ("blank", 1.0), ("unweighted", None), ("absent", 1.0)],
    )
    allocated = mixing.allocate_copies(frame(SIZED, rows), weights).select(
        "source_size", "target", "copies"
    )
    assert_rows(
        allocated, [*[(10, 30.0, 0), (10, 30.0, 3)] * 2, (0, 0.0, 0), (100, 0.0, 0)]
    )


def test_word_counts(spark):
    rows = [*edge_case_documents(), (1, "a\x0bb\x0cc\xa0d\x1ce")]
    word_counts = make_documents(spark, rows).select("doc_id", mixing.word_count())
    assert_rows(
        word_counts,
        [*((doc_id, len((text or "").split())) for doc_id, text in rows[:-1]), (1, 3)],
    )


def test_empty_table(frame):
    assert mixing.allocate_copies(
        frame(SIZED), mixing.assign_cyclic_weights(frame(SIZED), [1])
    ).isEmpty()
