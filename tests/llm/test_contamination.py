from __future__ import annotations

import pytest

from starwright.llm import contamination
from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    plain_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def shingles(text):
    words = plain_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_overlaps(rows, items, threshold):
    item_sets = [
        (item_id, item_set) for item_id, text in items if (item_set := shingles(text))
    ]
    doc_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = {
        (d, i, len(doc_set & item_set) / len(item_set))
        for d, doc_set in doc_sets
        for i, item_set in item_sets
    }
    return [pair for pair in pairs if pair[2] >= threshold]


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_full_partial_and_split_overlaps_match_brute_force(spark, frame, threshold):
    items = [
        (length, generate_text(length, length))
        for length in (5, 6, 7, 9, 12, 13, 14, 20, 21, 24, 37, 54, 69, 300)
    ]
    excerpts = []
    for length, text in items:
        words = text.split()
        excerpts += [
            " ".join(words[: round(length * fraction)])
            for fraction in (0.4, 0.7, 0.8, 0.85, 0.9)
        ]
        excerpts += [
            ", ".join(words).upper(),
            " ".join(
                [*words[length // 2 :], generate_text(1, 900), *words[: length // 2]]
            ),
        ]
    rows = [
        (i, f"{generate_text(i + 500, 7 * i)} {text} {generate_text(i + 900, 50)}")
        for i, text in enumerate(excerpts)
    ]
    rows.append(
        (-1, " ".join([generate_text(2, 20_000), *(text for _, text in items)]))
    )
    expected = brute_force_overlaps(rows, items, threshold)
    assert any(containment == 0.8 for _, _, containment in expected)
    assert_rows(
        contamination.find_contamination(
            make_documents(spark, rows), frame(BENCHMARK_SCHEMA, items), threshold
        ),
        expected,
    )


def test_saturated_filter_does_not_affect_results(spark, frame, monkeypatch):
    monkeypatch.setattr(contamination, "_FILTER_BITS", range(1, 2))
    questions = [
        (seed, f"which of the following is true {generate_text(seed, 20)}")
        for seed in range(50)
    ]
    items = questions[:40]
    rows = [
        (seed, f"{generate_text(seed + 100, 99)} {text}")
        for seed, text in questions[30:]
    ]
    matches = contamination.find_contamination(
        make_documents(spark, rows), frame(BENCHMARK_SCHEMA, items)
    )
    assert_rows(matches, [(seed, seed, 1.0) for seed in range(30, 40)])


def test_detects_long_item_among_many_short_documents(spark, frame):
    # 32,770 shingles is just over half a window, and the matching excerpt contains exactly 80% of them.
    item_words = [f"w{i}" for i in range(32_774)]
    rows = [(doc_id, f"note {doc_id}") for doc_id in range(20_000)]
    rows += [(-1, " ".join(item_words[:26_220])), (-2, " ".join(item_words[:26_219]))]
    matches = contamination.find_contamination(
        make_documents(spark, rows),
        frame(BENCHMARK_SCHEMA, [(1, " ".join(item_words))]),
    )
    assert_rows(matches, [(-1, 1, 0.8)])


def test_edge_case_rows_are_checked_independently(spark, frame):
    items = [
        (1, None),
        (2, "..."),
        (3, "solo"),
        (4, "ka"),
        *[(5, generate_text(9008, 20))] * 2,
        (None, generate_text(9010, 20)),
    ]
    docs = with_conflicting_columns(make_documents(spark, edge_case_documents()))
    benchmark = with_conflicting_columns(frame(BENCHMARK_SCHEMA, items))
    expected_flags = [
        bool(brute_force_overlaps([row], items, 0.8)) for row in edge_case_documents()
    ]
    assert sum(expected_flags) == 4

    report = contamination.contamination_report(docs, benchmark)
    assert_rows(
        report,
        [
            (row[0], flag, int(flag), float(flag))
            for row, flag in zip(edge_case_documents(), expected_flags)
        ],
    )
    clean_docs = contamination.drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert_rows(
        clean_docs.select("doc_id", "text"),
        [row for row, flag in zip(edge_case_documents(), expected_flags) if not flag],
    )


def test_empty_tables(spark, frame):
    rows = [(1, generate_text(1, 20))]
    assert contamination.find_contamination(
        make_documents(spark, []), frame(BENCHMARK_SCHEMA, rows)
    ).isEmpty()
    assert_rows(
        contamination.drop_contaminated(
            make_documents(spark, rows), frame(BENCHMARK_SCHEMA)
        ),
        rows,
    )
