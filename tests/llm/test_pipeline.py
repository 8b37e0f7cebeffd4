from __future__ import annotations

import pytest

import corpus_pipeline
from starwright import filesystem
from starwright.scratch import materialize, new_scratch_folder, scratch_scope
from starwright.sources.literals import literal_table
from tests.comparison import collect_tuples
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = {"lang": "string", "source": "string", "n_chars": "bigint"}
BENCHMARK_TEXT = generate_text(777, 30)
# Fake credential for testing only.
FAKE_SECRET = "password: n0t-a-real-one"


def write_raw_zone(spark, folder, rows, items):
    with_conflicting_columns(make_documents(spark, rows, **COLUMNS)).write.parquet(
        f"{folder}/documents.parquet"
    )
    literal_table(spark, {"item_id": "bigint", "text": "string"}, items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_handles_target_rows_and_preserves_clean_rows(spark, tmp_path):
    clean_rows = [
        (seed, generate_text(seed, 60, lang), lang, f"s{seed % 3}", 0)
        for seed, lang in enumerate(["aa", "bb"] * 30)
    ]
    dirty_rows = [
        (100, generate_text(0, 60)),
        (101, f"{generate_text(101, 200)} {BENCHMARK_TEXT}"),
        (102, f"{generate_text(102, 60)} {FAKE_SECRET}"),
    ]
    edge_case_rows = [
        (*row, None, None, None) for row in [*dirty_rows, *edge_case_documents()]
    ]
    zone = write_raw_zone(
        spark,
        tmp_path,
        clean_rows + edge_case_rows,
        [(1, BENCHMARK_TEXT), (None, None)],
    )

    docs = input_docs = spark.read.parquet(f"{zone}/documents.parquet")
    remaining_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, zone))
        assert docs.dtypes == input_docs.dtypes
        assert sorted(
            collect_tuples(docs.filter("doc_id < 100").select("doc_id", "text"))
        ) == [row[:2] for row in clean_rows]
        remaining_ids[name] = sorted(
            row[0]
            for row in collect_tuples(docs.filter("doc_id >= 100 AND doc_id <> 9005"))
        )
    assert remaining_ids == {
        "language_id": [100, 101, 102, 9007, 9008, 9008, 9008],
        "simhash_near_dedup": [101, 102, 9007, 9008, 9008],
        "decontamination": [102, 9007, 9008, 9008],
        "secret_scan": [102, 9007, 9008, 9008],
    }
    redacted = f"{generate_text(102, 60)} password: [SECRET]"
    assert collect_tuples(
        docs.filter("doc_id = 102").select("text", "lang", "n_chars")
    ) == [(redacted, "aa", len(redacted))]

    mix = corpus_pipeline.mix_sources(spark, docs.filter("source IS NOT NULL"), zone)
    words_per_source = dict(collect_tuples(mix.groupBy("source").agg({"size": "sum"})))
    assert words_per_source == pytest.approx(
        {"s0": 600, "s1": 1200, "s2": 1800}, abs=30
    )


def test_empty_input_returns_empty_mix_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    with scratch_scope(spark):
        scratch_root = new_scratch_folder(spark, "unused").rpartition("/")[0]
        assert corpus_pipeline.run(
            spark, write_raw_zone(spark, tmp_path, [], [])
        ).isEmpty()
        assert [
            name.rpartition("_")[0]
            for name in filesystem.list_subfolders(spark, scratch_root)
        ] == ["source_mix"]
