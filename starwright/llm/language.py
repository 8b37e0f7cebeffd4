"""Language identification with support for multilingual documents.

A document is modelled as a bag of words drawn from a mixture of languages, each of which scores a word by its
character n-grams. Expectation-maximisation estimates the mixture weights, and a language is selected only if it
improves the log-likelihood by more than a penalty (following Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents", 2014). An additional component, uniform over all n-grams, accounts for
words that match none of the trained languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.frames import with_fields
from starwright.llm.segments import to_list_array, segment_sums
from starwright.llm.words import (
    CHUNK_BYTES,
    decode_texts,
    iter_text_chunks,
    tokenize_code_points,
    to_utf8_bytes,
)

UNDETERMINED = "und"
LONGEST_NGRAM = 4
# N-grams are hashed into a fixed number of buckets, so a model takes 0.5 MB per language for any training set size.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

_BUCKETS = 1 << BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Probability mass reserved for unseen n-grams in each language.
_UNSEEN_SMOOTHING = 0.05
# Maximum penalty, in nats, that a single word (such as a name) can contribute against a language.
_WORD_EVIDENCE = 10.0
# Expectation-maximisation stops once an iteration gains less than this many nats per word.
_TOLERANCE = 1e-3

_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log-likelihood ratios against the uniform component, per language and n-gram bucket."""

    languages: tuple[str, ...]
    log_odds: np.ndarray


def train_language_model(training_df: DataFrame) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    N-gram counts are pre-aggregated map-side, so each task contributes at most one row per language and bucket to
    the shuffle. Labels whose texts contain no letters are skipped, and empty input gives a model with no languages.
    """
    examples = training_df.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), to_utf8_bytes()
    )
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    partial_counts = examples.toDF("lang", "text").mapInArrow(
        _count_ngrams, "lang string, bucket int, count bigint"
    )
    table = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(pc.unique(table["lang"]).to_pylist())
    counts = np.zeros((len(languages), _BUCKETS))
    lang_indices = pc.index_in(table["lang"], pa.array(languages, table["lang"].type))
    counts[np.asarray(lang_indices), np.asarray(table["bucket"])] = np.asarray(
        table["count"]
    )
    odds = (1 - _UNSEEN_SMOOTHING) * _BUCKETS * counts / counts.sum(
        axis=1, keepdims=True
    ) + _UNSEEN_SMOOTHING
    return LanguageModel(tuple(languages), np.log(odds).astype(np.float32))


def identify_languages(
    documents: DataFrame, model: LanguageModel, word_penalty: float = 0.05
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, computed per row from the full ``text`` without a shuffle.

    ``languages`` lists the selected ``(lang, share)`` pairs by descending share of words, and ``lang_pred`` is the
    top language. ``score`` (0 to 1) is its share, discounted by the fraction of words that fit no selected language.
    Each additional language must improve the log-likelihood by ``word_penalty`` nats per word, plus a term
    logarithmic in the document length.

    Text that matches no trained language gets the closest one, a score of 0 and an empty list. Ties are broken by
    language sort order. If the text is null or has no letters, or the model has no languages, the result is ``und``,
    0 and an empty list. Each input row produces one output row.
    """
    languages = model.languages
    log_odds = documents.sparkSession.sparkContext.broadcast(model.log_odds)
    chunk_bytes = CHUNK_BYTES // (1 + len(languages) // 16)

    @F.arrow_udf(
        "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    )
    def predict_languages(texts: pa.Array) -> pa.Array:
        chunks = (
            decode_texts(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)
        )
        return pa.concat_arrays(
            [
                _predict(chunk, languages, log_odds.value, word_penalty)
                for chunk in chunks
            ]
        )

    return with_fields(documents, predict_languages(to_utf8_bytes()))


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents written mainly in one trained language, and set ``lang`` to that language.

    A model with no languages can't classify text, so in that case only documents without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    identified = predictions.filter(
        (F.size("languages") > 0) & (F.col("score") >= min_score)
    )
    return identified.select(
        F.col("row").withField("lang", F.col("lang_pred")).alias("row")
    ).select("row.*")


def _ngram_buckets(symbols: np.ndarray) -> list[np.ndarray]:
    """Return the bucket of the n-gram ending at each symbol, per n-gram length. N-grams don't cross word boundaries."""
    continues_word = np.roll(symbols, 1) != 0
    grams = np.zeros_like(symbols)
    buckets = []
    for length in range(1, LONGEST_NGRAM + 1):
        grams = (
            np.roll(grams, 1) * continues_word + symbols + np.uint32(length << 24)
        ) * _HASH_MULTIPLIER
        buckets.append((grams >> np.uint32(32 - BUCKET_BITS)).astype(np.intp))
    return buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_label: dict[str, np.ndarray] = {}
    for labels, texts in (batch.columns for batch in batches):
        for label in pc.unique(labels):
            counts = counts_by_label.setdefault(
                label.as_py(), np.zeros(_BUCKETS, np.int64)
            )
            for _, chunk in iter_text_chunks(texts.filter(pc.equal(labels, label))):
                for buckets in _ngram_buckets(
                    tokenize_code_points(decode_texts(chunk), "LM")[0]
                ):
                    counts += np.bincount(buckets, minlength=_BUCKETS)
    for label, counts in counts_by_label.items():
        buckets = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(label, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )


def _predict(
    texts: Sequence[str],
    languages: Sequence[str],
    log_odds: np.ndarray,
    word_penalty: float,
) -> pa.Array:
    """Return one prediction per text. The last row of the likelihood and weight matrices is the uniform component."""
    valid_rows = [
        row
        for row, text in enumerate(texts)
        if languages and any(map(str.isalpha, text))
    ]
    full_weights, weights = np.zeros((2, len(languages) + 1, len(texts)))
    top_lang = np.full(len(texts), len(languages))
    if valid_rows:
        likelihoods, sizes = _word_likelihoods(
            [texts[row] for row in valid_rows], log_odds
        )
        full_weights[:, valid_rows], weights[:, valid_rows] = select_mixture(
            likelihoods, sizes, word_penalty
        )
        top_lang[valid_rows] = np.where(
            weights[:-1].any(axis=0), weights[:-1], full_weights[:-1]
        ).argmax(axis=0)[valid_rows]
    scores = weights[top_lang, np.arange(len(texts))] * (
        full_weights * (weights > 0)
    ).sum(axis=0)

    labels = pa.array([*languages, UNDETERMINED], pa.string())
    lang_indices, doc_indices = np.nonzero(weights[:-1])
    sort_indices = np.lexsort(
        (lang_indices, -weights[lang_indices, doc_indices], doc_indices)
    )
    lang_indices = lang_indices[sort_indices]
    doc_indices = doc_indices[sort_indices]
    shares = pa.StructArray.from_arrays(
        [labels.take(lang_indices), weights[lang_indices, doc_indices]],
        type=_LANGUAGE_SHARE_TYPE,
    )
    shares_by_doc = to_list_array(
        shares, np.bincount(doc_indices, minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [labels.take(top_lang), scores.clip(0, 1).round(6), shares_by_doc],
        type=_PREDICTION_TYPE,
    )


def _word_likelihoods(
    texts: Sequence[str], log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return likelihoods per component and word, normalised by each word's maximum, and the word count per text."""
    symbols, lengths, sizes = tokenize_code_points(texts, "LM")
    buckets = _ngram_buckets(symbols)
    scores = np.zeros((len(log_odds) + 1, len(lengths)), np.float32)
    for row, odds in enumerate(log_odds):
        # Each n-gram length covers the whole word, so average their log-odds rather than summing them.
        scores[row] = (
            segment_sums(sum(odds.take(bucket) for bucket in buckets), lengths)
            / LONGEST_NGRAM
        )
    return np.exp(np.maximum(scores - scores.max(axis=0), -_WORD_EVIDENCE)), sizes


def select_mixture(
    likelihoods: np.ndarray, sizes: np.ndarray, word_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights of the full mixture and of the selected mixture, per component and document.

    Uses greedy forward selection: components are tried in descending order of full-mixture weight, and kept if
    refitting improves the log-likelihood by more than the penalty. Selection stops for a document once even the
    full mixture would not improve it by that much.
    """
    doc_indices = np.arange(len(sizes))
    full_weights, full_loglik = fit_mixture(
        likelihoods, sizes, np.ones((len(likelihoods), len(sizes)), bool)
    )
    top_component, *candidates = np.argsort(-full_weights, axis=0, kind="stable")
    weights = np.zeros_like(full_weights)
    loglik = segment_sums(np.log(likelihoods), sizes)[top_component, doc_indices]
    weights[top_component, doc_indices] = 1
    penalty = word_penalty * sizes + 2 * np.log(sizes + 1)

    for candidate in candidates:
        if not (is_active := full_loglik - loglik > penalty).any():
            break
        component_mask = weights > 0
        component_mask[candidate, doc_indices] = True
        word_mask = np.repeat(is_active, sizes)
        trial_weights, trial_loglik = fit_mixture(
            likelihoods[:, word_mask], sizes[is_active], component_mask[:, is_active]
        )
        is_improved = trial_loglik - loglik[is_active] > penalty[is_active]
        improved_docs = doc_indices[is_active][is_improved]
        weights[:, improved_docs], loglik[improved_docs] = (
            trial_weights[:, is_improved],
            trial_loglik[is_improved],
        )
    return full_weights, weights


def fit_mixture(
    likelihoods: np.ndarray, sizes: np.ndarray, component_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each document's mixture over the components in ``component_mask`` by expectation-maximisation.

    Returns the mixture weights and log-likelihoods. Convergence is checked per document, so results don't depend on
    the other documents in the batch.
    """
    weights = (component_mask / component_mask.sum(axis=0)).astype(likelihoods.dtype)
    loglik = np.full(len(sizes), -np.inf)
    active_docs = np.arange(len(sizes))
    while len(active_docs):
        weighted_likelihoods = likelihoods * np.repeat(
            weights[:, active_docs], sizes, axis=1
        )
        marginals = weighted_likelihoods.sum(axis=0)
        weights[:, active_docs] = (
            segment_sums(weighted_likelihoods / marginals, sizes) / sizes
        )
        new_loglik = segment_sums(np.log(marginals), sizes)
        is_improving = new_loglik - loglik[active_docs] > _TOLERANCE * sizes
        loglik[active_docs] = new_loglik
        if not is_improving.all():
            likelihoods = likelihoods.compress(np.repeat(is_improving, sizes), axis=1)
            sizes = sizes[is_improving]
            active_docs = active_docs[is_improving]
    return weights, loglik
