"""Queries that run each corpus operator with its production settings over a full raw-zone table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.datasets import read_raw
from starwright.llm import (
    backoff,
    contamination,
    language,
    mixing,
    search,
    secrets,
    simhash,
    surrogates,
    tokens,
    urls,
)
from starwright.operators.reshape import project
from starwright.scratch import materialize
from starwright.sources.literals import literal_table

VECTOR_SCALE = 1024
QUERY_ID_STEP = 100
VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)
SOURCE_WEIGHT_CYCLE = (1, 2, 3)

# Spark redacts config values whose name contains "secret". The default key is public, so use it only for trial runs.
SURROGATE_KEY_SETTING = "spark.starwright.surrogates.secret"
TRIAL_SURROGATE_KEY = "trial"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by quantized inner product for each vector whose id is divisible by 100."""
    vector = search.quantize(F.col("embedding"), VECTOR_SCALE)
    vectors = project(
        read_raw(spark, data_dir, "embeddings"), vec_id="vec_id", vector=vector
    )
    return search.top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, k=10
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages. A third of the documents are ``held_out`` from training as a test set."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_raw(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.train_language_model(documents.filter(~F.col("held_out")))
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed 512 tokens.

    ``tokenizer_dir`` defaults to the local directory in the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary_dir = (
        tokenizer_dir or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    vocabulary = tokens.read_vocabulary(spark, f"{vocabulary_dir}/{VOCABULARY_FILE}")
    counts = tokens.count_tokens(read_raw(spark, data_dir, "documents"), vocabulary)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity under a leave-one-out trigram model."""
    return backoff.score_leave_one_out(read_raw(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict, which defaults to allow."""
    rules = literal_table(
        spark, dict.fromkeys(("host", "path", "verdict"), "string"), URL_RULES
    )
    return urls.apply_url_rules(read_raw(spark, data_dir, "pages"), rules)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with surrogates, using the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
    return surrogates.replace_personal_data(
        read_raw(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with per-rule counts and a digest of the rule-based spans.

    Rule-based spans cover the whole match, so an assignment's span runs from the name to the end of the value.
    """
    documents = read_raw(spark, data_dir, "documents")
    model = secrets.train_markov(secrets.build_labelled_samples(documents))
    scanned = secrets.find_secrets(documents, model, whole_matches=True)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        formatted = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(formatted, ",")

    rule_kinds = [rule.kind for rule in secrets.RULES]
    return project(
        scanned,
        doc_id="doc_id",
        **{
            f"n_{kind}": F.size(filter_by_kind(kind)).cast("bigint")
            for kind in rule_kinds
        },
        base_sha256=F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256),
        spans=format_spans(F.col("secrets")),
        n_random=F.size(filter_by_kind(secrets.RANDOM)).cast("bigint"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least 80% of the five-word shingles of any benchmark item."""
    documents, benchmark = (
        read_raw(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return contamination.contamination_report(documents, benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its near-duplicate group at Hamming distance 2."""
    groups = simhash.near_duplicate_groups(
        read_raw(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the mix; see :func:`weighted_copies`."""
    documents = read_raw(spark, data_dir, "documents")
    sizes = materialize(
        project(documents, doc_id="doc_id", source="source", size=mixing.word_count()),
        "sizes",
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return weighted_copies(sizes).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def weighted_copies(sized: DataFrame) -> DataFrame:
    """Allocate a corpus-sized mix with source weights cycling through 1, 2, 3 and at most three copies per document.

    Sampling is weighted by the logarithm of ``size``, which slightly favours longer documents.
    """
    weights = mixing.assign_cyclic_weights(sized, SOURCE_WEIGHT_CYCLE)
    return mixing.allocate_copies(
        sized, weights, share=1.0, max_copies=3, preference=F.log1p("size")
    )
