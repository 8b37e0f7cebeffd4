from __future__ import annotations

import numpy as np
import pytest

from starwright.llm import language
from tests.comparison import assert_rows, executed_plan, collect_tuples
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    invalid_rows = [
        (1, None, "aa"),
        (2, "12 34", "digits"),
        (3, generate_text(3, 500, "bb"), None),
    ]
    return language.train_language_model(
        with_conflicting_columns(
            make_documents(spark, labelled_rows + invalid_rows, lang="string")
        )
    )


def collect_predictions(spark, model, texts):
    predictions = language.identify_languages(
        make_documents(spark, list(enumerate(texts))), model
    )
    return sorted(predictions.collect())


def test_training_ignores_null_labels_and_texts_without_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_identifies_held_out_texts_of_any_length_and_case(spark, model):
    cases = [
        (lang, generate_text(100 + num_words, num_words, lang))
        for lang in SYLLABLES
        for num_words in (2, 5, 50, 5000)
    ]
    cases += [(lang, text.upper()) for lang, text in cases]
    predictions = collect_predictions(spark, model, [text for _, text in cases])
    assert [[entry.lang for entry in row.languages] for row in predictions] == [
        [lang] for lang, _ in cases
    ]
    assert all(
        row.lang_pred == row.languages[0].lang and 0.9 < row.score <= 1
        for row in predictions
    )


def test_language_shares_are_estimated_from_full_text(spark, model):
    text = " ".join(
        [
            generate_text(1, 1000, "aa"),
            generate_text(2, 3000, "cc"),
            generate_text(3, 6000, "bb"),
        ]
    )
    (row,) = collect_predictions(spark, model, [text])
    assert [entry.lang for entry in row.languages] == ["bb", "cc", "aa"]
    assert [entry.share for entry in row.languages] == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.01
    )
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.6, abs=0.01))


def test_a_few_foreign_words_do_not_add_a_language(spark, model):
    (row,) = collect_predictions(
        spark, model, [f"{generate_text(1, 1000)} {generate_text(2, 3, 'cc')}"]
    )
    assert [tuple(entry) for entry in row.languages] == [("aa", 1.0)]


def test_unknown_script_scores_zero(spark, model):
    (row,) = collect_predictions(spark, model, ["αυτό είναι ένα μικρό κείμενο"])
    assert (row.lang_pred in model.languages, row.score, row.languages) == (True, 0, [])


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 400)) ** 8 * [[3], [1]]
    shares, log_likelihoods = language.fit_mixture(
        likelihoods, np.array([400]), np.ones((2, 1), bool)
    )
    grid = np.arange(0, 1, 0.01)
    best_log_likelihood, best_share = max(
        (np.log([share, 1 - share] @ likelihoods).sum(), share) for share in grid
    )
    assert (shares[0, 0], log_likelihoods[0]) == (
        pytest.approx(best_share, abs=0.02),
        pytest.approx(best_log_likelihood, abs=0.4),
    )


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(make_documents(spark, edge_case_documents()))
    predictions = language.identify_languages(docs, model)
    assert predictions.columns == docs.columns and "Exchange" not in executed_plan(
        predictions
    )
    undetermined = predictions.filter("lang_pred = 'und'").select("doc_id", "score")
    assert_rows(
        undetermined, [(9001, 0.0), (9002, 0.0), (9003, 0.0), (9004, 0.0), (None, 0.0)]
    )
    assert predictions.count() == len(edge_case_documents())


def test_filter_relabels_retained_documents(spark, model):
    trilingual_text = " ".join(generate_text(1, 100, lang) for lang in SYLLABLES)
    texts = [
        generate_text(1, 30, "bb"),
        trilingual_text,
        "αυτό είναι κείμενο",
        "123",
        None,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(*row, "aa") for row in enumerate(texts)], lang="string")
    )
    filtered_docs = language.filter_identified_documents(docs, model)
    assert filtered_docs.columns == docs.columns
    assert collect_tuples(filtered_docs.select("doc_id", "lang", "score")) == [
        (0, "bb", "own")
    ]


def test_empty_tables(spark, model):
    empty = make_documents(spark, [], lang="string")
    empty_model = language.train_language_model(empty)
    assert language.identify_languages(empty, model).isEmpty()
    assert [
        row.lang_pred for row in collect_predictions(spark, empty_model, ["some words"])
    ] == ["und"]
    assert_rows(
        language.filter_identified_documents(
            make_documents(spark, [(1, "word"), (2, "2")]), empty_model
        ),
        [(1, "word")],
    )


def test_training_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1"):
        language.train_language_model(
            make_documents(spark, [(1, "a", "aa"), (2, "b", "bb")], lang="string")
        )
