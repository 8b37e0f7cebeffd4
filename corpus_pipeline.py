"""From raw documents to a training mix, in five stages.

    spark-submit --py-files starwright.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py RAW_ZONE OUTPUT

Each stage takes the session, the previous stage's output, and the raw zone directory. Its result is materialized as
Parquet, so losing an executor never recomputes an earlier stage. Its intermediate tables and the previous stage's
output are then deleted, so the shared directory holds at most two copies of the corpus.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.datasets import read_raw
from starwright.llm import contamination, language, mixing, secrets, simhash
from starwright.llm.queries import weighted_copies
from starwright.scratch import drop_materialized, materialize_step, release_scratch
from starwright.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labels, then keep and label documents mainly in a known language."""
    return language.filter_identified_documents(
        docs, language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the raw zone's ``benchmark`` table."""
    return contamination.drop_contaminated(docs, read_raw(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted = secrets.redact_secrets(
        docs, secrets.train_markov(secrets.build_labelled_samples(docs))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``size`` in words and its ``copy`` number."""
    return mixing.mix_documents(docs, weighted_copies)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the raw zone's ``documents`` table and return the training mix."""
    docs = raw_docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir), name)
        if previous_docs is not raw_docs:
            drop_materialized(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "raw_zone", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    try:
        run(build_session(), args.raw_zone).write.parquet(args.output)
    finally:
        release_scratch()


if __name__ == "__main__":
    main()
