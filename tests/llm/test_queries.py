"""End-to-end tests for the corpus queries over a full raw zone."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from starwright.llm import expected_sql, queries
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    collect_tuples,
    fetch_sql_rows,
)
from tests.llm import test_contamination, test_secrets, test_simhash
from tests.llm.corpus import make_documents


@pytest.fixture(scope="module")
def zone(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(zone):
    return dict(fetch_sql_rows("SELECT doc_id, text FROM documents", zone))


def test_nearest_vectors(spark, zone):
    assert_matches_sql(
        queries.nearest_vectors(spark, zone), expected_sql.NEAREST_VECTORS, zone
    )


def test_url_verdicts(spark, data_root):
    zone = f"{data_root}/sf0.1"
    assert_matches_sql(
        queries.url_verdicts(spark, zone), expected_sql.URL_VERDICTS, zone
    )


def test_document_languages_accuracy_on_held_out_rows(spark, zone):
    labels = dict(fetch_sql_rows("SELECT doc_id, lang FROM documents", zone))
    held_out = queries.document_languages(spark, zone).filter("held_out").collect()
    assert len(held_out) > len(labels) / 4
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_token_counts(spark, zone, texts):
    rows = queries.token_counts(spark, zone).collect()
    assert {row.doc_id: row.n_bytes for row in rows} == {
        doc_id: len(text.encode()) for doc_id, text in texts.items()
    }
    assert all(row.over_limit == (row.n_tokens > 512) for row in rows)


def test_duplicate_documents_have_no_backoffs(spark, zone, texts):
    rows = queries.backoff_scores(spark, zone).collect()
    all_texts = list(texts.values())
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {
        row.n_backoffs for row in rows if all_texts.count(texts[row.doc_id]) > 1
    } == {0}


def test_surrogate_texts_contain_no_original_pii(spark, zone, texts):
    pii_pattern = re.compile(
        r"\w[\w.]*@[\w.]*\w|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    rows = queries.surrogate_texts(spark, zone).collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for doc_id, text, n_replaced in rows:
        original_pii = pii_pattern.findall(texts[doc_id])
        assert n_replaced == len(original_pii) and not any(
            value in text for value in original_pii
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", texts[doc_id])


def test_secret_spans(spark, data_root):
    zone = f"{data_root}/sf0.01"
    texts = dict(fetch_sql_rows("SELECT doc_id, text FROM documents", zone))
    rows = queries.secret_spans(spark, zone).collect()
    assert len(rows) == len(texts) and any(row.n_random for row in rows)
    for row in rows:
        matches = test_secrets.rule_spans(texts[row.doc_id], whole_matches=True)
        expected_spans = ["{kind}:{start}:{end}".format(**span) for span in matches]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans
        assert expected_spans or not row.n_random


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # Fake credentials for testing only.
    cases = [
        ("😀 Password = 'abcdefgh'", (1, 0, 0), "assign:2:22"),
        ("password=1234567 token:12345678", (1, 0, 0), "assign:17:31"),
        (f"token={test_secrets.HEX_TOKEN}", (1, 0, 1), "assign:0:38,hex:6:38"),
        ('{"api_key": "AKIAABCDEFGH1234"}', (1, 1, 0), "assign:2:29,access:13:29"),
        (None, (0, 0, 0), ""),
    ]
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    for row, (_, counts, spans) in zip(rows, cases, strict=True):
        assert (
            ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)) == spans
        )
        assert row[1:5] == (*counts, hashlib.sha256(spans.encode()).hexdigest())


def test_benchmark_contamination(spark, zone, texts):
    overlaps = test_contamination.brute_force_overlaps(
        texts.items(), fetch_sql_rows("SELECT item_id, text FROM benchmark", zone), 0.8
    )
    flags = queries.benchmark_contamination(spark, zone).select(
        "doc_id", "contaminated"
    )
    assert overlaps
    assert_rows(
        flags,
        [
            (doc_id, any(overlap[0] == doc_id for overlap in overlaps))
            for doc_id in texts
        ],
    )


def test_simhash_groups(spark, zone, texts):
    fingerprints = {
        doc_id: test_simhash.reference_fingerprint(text)
        for doc_id, text in texts.items()
    }
    components = test_simhash.reference_components(
        fingerprints.values(), test_simhash.close_pairs(list(fingerprints.values()), 2)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows(queries.simhash_groups(spark, zone), expected)


def test_source_mix_is_within_half_a_document_of_each_target(spark, zone):
    mix = queries.source_mix(spark, zone)
    aggregations = [F.sum("size"), F.sum("taken"), F.max("size"), F.max("copies")]
    source_stats = collect_tuples(
        mix.groupBy("source", "source_size", "target").agg(*aggregations)
    )
    assert sum(row[2] for row in source_stats) == pytest.approx(
        sum(row[1] for row in source_stats)
    )
    for (
        _,
        source_size,
        target,
        total_size,
        sampled_size,
        max_doc_size,
        max_copies,
    ) in source_stats:
        assert (
            source_size == total_size
            and abs(sampled_size - target) <= max_doc_size / 2
            and max_copies <= 3
        )
