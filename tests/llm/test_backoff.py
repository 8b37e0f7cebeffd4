from __future__ import annotations

import math
from collections import Counter

import pytest

from starwright.llm import backoff
from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    plain_words,
    generate_text,
    with_conflicting_columns,
)


def ngram_counts(texts, order):
    """Count n-grams up to ``order``. The empty n-gram holds the total word count and is the context for unigrams."""
    counts = Counter()
    for words in map(plain_words, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def brute_force_score(doc_id, text, get_count, order):
    words = plain_words(text)
    n_backoffs = 0
    n_unknown = 0
    log10_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while len(ngram) > 1 and not get_count(ngram):
            ngram = ngram[1:]
            n_backoffs = n_backoffs + 1
            log10_score = log10_score + math.log10(0.4)
        n_unknown += not get_count(ngram)
        log10_score += math.log10(
            (get_count(ngram) or 0.5) / max(get_count(ngram[:-1]), 1)
        )
    return (
        doc_id,
        len(words),
        n_backoffs,
        n_unknown,
        log10_score,
        10 ** (-log10_score / len(words)) if words else None,
    )


def test_score_matches_hand_computed_example(spark):
    model = backoff.count_ngrams(
        make_documents(spark, [(1, "a b c"), (2, "A b, d. B c")]), passes=1
    )
    (row,) = backoff.score_documents(
        make_documents(spark, [(7, "a b c z")]), model, passes=1
    ).collect()
    # S(a) = 2/8; S(b | a) = 2/2; S(c | a b) = 1/2; z backs off twice, then gets a pseudocount of 0.5.
    assert row[:4] == (7, 4, 2, 1)
    assert row.log10_score == pytest.approx(
        math.log10(2 / 8 * 1 * 0.5 * 0.4**2 * 0.5 / 8)
    )


@pytest.mark.parametrize("order", [1, 3])
def test_leave_one_out_scores_match_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(backoff, "BLOCK_WORDS", 200)
    rows = [
        (seed, generate_text(seed, 3 * seed) + " the end" * seed) for seed in range(60)
    ] + edge_case_documents()
    corpus_counts = ngram_counts([text for _, text in rows], order)

    def expected_score(doc_id, text):
        doc_counts = ngram_counts([text], order)
        return brute_force_score(
            doc_id, text, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], order
        )

    scores = backoff.score_leave_one_out(
        with_conflicting_columns(make_documents(spark, rows)), order, passes=order
    )
    assert_rows(scores, [expected_score(*row) for row in rows])


def test_scores_shards_spanning_multiple_arrow_batches(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr(backoff, "BLOCK_WORDS", 100)
    corpus = [(seed, generate_text(seed % 25, 80)) for seed in range(40)]
    eval_rows = [
        (1, generate_text(3, 40)),
        (2, generate_text(99, 40)),
        (3, generate_text(99, 40, "bb")),
    ]
    model = backoff.count_ngrams(make_documents(spark, corpus), order=4, passes=1)
    scores = backoff.score_documents(make_documents(spark, eval_rows), model, passes=2)
    expected = [
        brute_force_score(
            *row, ngram_counts([text for _, text in corpus], 4).__getitem__, 4
        )
        for row in eval_rows
    ]
    assert_rows(scores, expected)
    assert expected[0][-1] < expected[1][-1] < expected[2][-1]


def test_empty_tables(spark):
    empty = make_documents(spark, [])
    assert backoff.score_leave_one_out(empty, passes=1).isEmpty()
    scores = backoff.score_documents(
        make_documents(spark, [(1, "a b")]),
        backoff.count_ngrams(empty, passes=1),
        passes=1,
    )
    assert_rows(scores, [brute_force_score(1, "a b", lambda ngram: 0, 3)])
