"""Vectorised word tokenisation and n-gram hashing for batches of texts, using NumPy.

A word is a lowercased run of Unicode letters, marks and digits. All other characters are treated as separators.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.llm.segments import segment_positions, chunk_slices, segment_sums

# Process texts in chunks of this many bytes to bound memory usage and keep the arrays in the CPU cache.
CHUNK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to binary so that the kernels can accept invalid UTF-8. Nulls become empty bytes."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and texts for each chunk of a :func:`to_utf8_bytes` column. Texts are never split."""
    for row_slice in chunk_slices(
        np.asarray(pc.binary_length(texts), np.int64), chunk_bytes
    ):
        yield row_slice, texts[row_slice].to_pylist()


def decode_texts(texts: Sequence[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values + _GOLDEN
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def tokenize_code_points(
    texts: Sequence[str], categories: str = "LMN"
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all words as zero-terminated code points, their lengths including the terminator, and word counts per text.

    ``categories`` lists the initials of the Unicode general categories that count as word characters.
    """
    code_points = np.frombuffer(
        (" ".join(texts) + " ").encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalization_table = np.zeros(unique_code_points[-1] + 1, np.uint32)
    normalization_table[unique_code_points] = [
        _normalize_character(chr(code_point), categories)
        for code_point in unique_code_points
    ]
    normalized = normalization_table[code_points]

    keep_mask = normalized != 0
    word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    keep_mask[word_ends] = True
    normalized = normalized[keep_mask]
    cumulative_word_counts = np.searchsorted(
        word_ends, np.cumsum([len(text) + 1 for text in texts])
    )
    return (
        normalized,
        np.diff(np.flatnonzero(normalized == 0), prepend=-1),
        np.diff(cumulative_word_counts, prepend=0),
    )


def _normalize_character(character: str, categories: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in categories
        else 0
    )


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and the word count of each text."""
    code_points, lengths, word_counts = tokenize_code_points(decode_texts(texts))
    weights = mix64(np.arange(lengths.max(initial=0), dtype=np.uint64))
    return (
        mix64(segment_sums(weights[segment_positions(lengths)] * code_points, lengths)),
        word_counts,
    )


def ngram_hashes(
    unigrams: np.ndarray, positions: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each word, for n from 1 to ``order``.

    ``positions`` holds each word's index within its text. N-grams never cross text boundaries, so they are
    truncated near the start of a text.
    """
    ngrams = unigrams
    text_starts = np.flatnonzero(positions == 0)
    yield ngrams
    for _ in range(1, order):
        prefix_hashes = np.roll(ngrams, 1)
        prefix_hashes[text_starts] = 0
        ngrams = prefix_hashes * _FIRST_MIX + unigrams
        yield ngrams
