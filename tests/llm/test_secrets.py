"""All credentials in this module are synthetic test data."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pytest

from starwright.llm import secrets
from tests.comparison import assert_rows, executed_plan, collect_tuples
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

FAKE_KEY = "q7Zp0XvB3nLk9TdW2yHc8RfM5sJg"
HEX_TOKEN = "0f3a9c71d2b84e65a1c07d93f8b2e614"


def rule_spans(text, whole_matches=False):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        {
            "start": match.start(0 if whole_matches else group),
            "kind": kind,
            "end": match.end(group),
        }
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


@pytest.fixture(scope="module")
def model(spark):
    corpus = make_documents(
        spark,
        [(seed, generate_text(seed, 100)) for seed in range(20)]
        + edge_case_documents(),
    )
    return secrets.train_markov(
        secrets.build_labelled_samples(with_conflicting_columns(corpus))
    )


def collect_secrets(spark, model, texts):
    scanned_df = secrets.find_secrets(
        make_documents(spark, list(enumerate(texts))), model
    )
    return [
        spans
        for _, spans in sorted(collect_tuples(scanned_df.select("doc_id", "secrets")))
    ]


def test_rules_against_brute_force(spark, model):
    parts = ["token", "API_key", "Passwd", "ſecret"]
    parts += [
        "=",
        " : ",
        '"',
        " ",
        "😀é",
        "\n",
        "AKIA",
        "AB12CD",
        HEX_TOKEN[:16],
        "x.y",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(1000)]
    texts += ["token=token = abcdefghij", HEX_TOKEN, f"😀 secret={HEX_TOKEN} " * 3000]
    actual = [
        [span for span in spans if span["kind"] != "random"]
        for spans in collect_secrets(spark, model, texts)
    ]
    assert actual == [rule_spans(text) for text in texts]


def test_whole_matches_against_brute_force(spark, model):
    parts = [
        "token=",
        'API_key" : "',
        "Passwd",
        "=",
        " ",
        "😀é",
        "\n",
        "AKIA",
        "AB12CD",
        HEX_TOKEN[:16],
        "x.y",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(300)] + [
        f"😀 token=x secret={HEX_TOKEN} " * 600
    ]
    scanned_df = secrets.find_secrets(
        make_documents(spark, list(enumerate(texts))), model, whole_matches=True
    )
    actual = [
        [span for span in row[-1] if span["kind"] != "random"]
        for row in sorted(collect_tuples(scanned_df))
    ]
    assert actual == [rule_spans(text, whole_matches=True) for text in texts]


def test_detects_held_out_keys_but_not_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    non_secrets = [
        generate_text(seed, 8).replace(" ", sep)
        for seed in range(1000, 1100)
        for sep in ("", "_", "/")
    ]
    non_secrets += [
        *(
            "AbstractSingletonProxyFactoryBean",
            "getElementsByClassName",
            "MAXIMUM_RETRY_INTERVAL_SECONDS",
        ),
        *(
            "internationalization",
            "usr/local/share/applications",
            "quarterly-report-2019-final",
            "-" * 40,
            "a" * 25,
        ),
        *(
            "12345678901234567890123",
            "Donaudampfschifffahrtsgesellschaft",
            "convertUtf8ToUtf16Buffer",
        ),
    ]
    detections = collect_secrets(spark, model, keys + non_secrets)
    assert sum(map(bool, detections[: len(keys)])) >= 0.97 * len(keys)
    assert [
        text for text, spans in zip(non_secrets, detections[len(keys) :]) if spans
    ] == []


def test_training_labels_determine_detections(spark, frame):
    samples = [
        ("xy" * 50, True),
        ("xxyy" * 50, False),
        (None, True),
        ("xxyy" * 500, None),
        ("x", False),
    ]
    custom_model = secrets.train_markov(
        frame("text string, is_secret boolean", samples)
    )
    scanned_df = secrets.find_secrets(
        make_documents(spark, [(1, "xy" * 20), (2, "xxyy" * 7)]),
        custom_model,
        nats_per_character=0.3,
    )
    assert [
        [span["kind"] for span in row[-1]] for row in sorted(collect_tuples(scanned_df))
    ] == [["random"], []]


def test_reports_both_model_and_rule_spans(spark, model):
    (spans,) = collect_secrets(spark, model, [f"é {FAKE_KEY} token={FAKE_KEY}"])
    assert [tuple(span.values()) for span in spans] == [
        (2, "random", 30),
        (37, "assign", 65),
        (37, "random", 65),
    ]


def test_redaction_merges_overlaps_and_preserves_clean_rows(spark, model):
    redactions = {
        f"😀 token = '{HEX_TOKEN}.x' and {FAKE_KEY}": "😀 token = '[SECRET]' and [SECRET]",
        HEX_TOKEN: "[SECRET]",
    }
    input_df = with_conflicting_columns(
        make_documents(spark, [*edge_case_documents(), *enumerate(redactions)])
    )
    redacted_df = secrets.redact_secrets(input_df, model)
    assert redacted_df.dtypes == input_df.dtypes
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [*edge_case_documents(), *enumerate(redactions.values())],
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", executed_plan(redacted_df))


def test_long_checksum_list_is_fully_redacted(spark, model):
    line = "{}\ufeff 😀 packages/é.tar\n"
    num_lines = 20_000
    ((_, redacted),) = collect_tuples(
        secrets.redact_secrets(
            make_documents(spark, [(1, line.format(HEX_TOKEN) * num_lines)]), model
        )
    )
    assert Counter(redacted.splitlines(keepends=True)) == {
        line.format(secrets.REDACTED): num_lines
    }


def test_empty_tables(spark, frame):
    empty_df = make_documents(spark, [])
    untrained_model = secrets.train_markov(frame("text string, is_secret boolean"))
    assert secrets.find_secrets(empty_df, untrained_model).isEmpty()
    assert collect_secrets(spark, untrained_model, [FAKE_KEY, None, ""]) == [[], [], []]
    assert collect_secrets(
        spark,
        secrets.train_markov(secrets.build_labelled_samples(empty_df)),
        [FAKE_KEY],
    ) != [[]]
