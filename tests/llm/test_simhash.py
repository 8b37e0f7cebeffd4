from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from starwright.llm import simhash
from tests.comparison import assert_rows, executed_plan, collect_tuples
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.int64)
    left, right = np.nonzero(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    return zip(fingerprints[left].tolist(), fingerprints[right].tolist())


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(0, 256), (2, 256), (2, 3), (3, 40), (5, 100)]
)
def test_connected_components_against_brute_force(
    frame, monkeypatch, max_distance, cell_size
):
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 500)
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    bases = [*centres * 3, *centres[:3] * 150]
    fingerprints = {
        to_signed_int64(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for base in bases
    }
    edges_df = simhash.find_near_duplicate_edges(
        frame("fingerprint bigint", zip(fingerprints)), max_distance, cell_size
    )
    assert reference_components(
        fingerprints, collect_tuples(edges_df)
    ) == reference_components(
        fingerprints, close_pairs(list(fingerprints), max_distance)
    )


@pytest.fixture(scope="module")
def corpus():
    """Return (row, fingerprint, rows in its near-duplicate group) for each document."""
    variants = [
        (100 * seed + edit, f"{generate_text(seed, 400)} {generate_text(edit, edit)}")
        for seed in range(4)
        for edit in range(12)
    ]
    rows = [
        *variants,
        (-5, generate_text(3, 400).upper().replace(" ", "\t\n")),
        (None, generate_text(2, 400)),
        *edge_case_documents(),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, close_pairs(fingerprints, 2))
    assert any(len(members) > 2 for members in components.values())
    hashed_rows = list(zip(rows, fingerprints))
    return [
        (
            row,
            fp,
            [other for other, other_fp in hashed_rows if other_fp in components[fp]],
        )
        for row, fp in hashed_rows
    ]


def smallest_id(rows):
    return min((doc_id for doc_id, _ in rows if doc_id is not None), default=None)


def test_groups_against_brute_force(spark, corpus):
    groups_df = simhash.near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, [row for row, _, _ in corpus]))
    )
    assert_rows(
        groups_df,
        [
            (row[0], fingerprint, smallest_id(group))
            for row, fingerprint, group in corpus
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    input_df = with_conflicting_columns(
        make_documents(spark, [row for row, _, _ in corpus])
    )
    deduped_df = simhash.drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        list({row for row, _, group in corpus if row[0] == smallest_id(group)}),
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_text_is_shuffled_only_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = executed_plan(
        simhash.drop_near_duplicates(make_documents(spark, [(1, "a"), (2, "b")]))
    )
    assert "Exchange" not in plan.partition("Window")[0]
