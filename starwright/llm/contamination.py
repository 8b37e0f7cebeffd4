"""Benchmark contamination detection, using MinHash containment search to find items in much longer documents.

An item's containment is the fraction of its word shingles that appear in a document. Jaccard similarity is a poor
proxy for containment unless the two sizes are similar, so items are partitioned by size (following Zhu et al., "LSH
Ensemble", 2016). For each partition, documents are split into windows of its maximum item size, and the number of
hash functions is derived from its size range. An item and a window that share a MinHash value form a candidate pair,
which is verified by counting the shingles that the item shares with the whole document.

The index is joined as a table, so the benchmark can be of any size. Only a bounded-size Bloom filter is broadcast,
to discard MinHash values and shingles that can't match before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.frames import KEY_TYPE, document_key, to_keyed_rows
from starwright.llm.segments import (
    from_list_array,
    segment_ids,
    segment_positions,
    start_offsets,
    to_list_array,
    segment_sums,
)
from starwright.llm.words import (
    iter_text_chunks,
    ngram_hashes,
    mix64,
    to_utf8_bytes,
    word_hashes,
)
from starwright.operators.joins import skew_join
from starwright.operators.reshape import project, with_computed
from starwright.scratch import materialize

# False negative rate for an item exactly at the containment threshold, wherever its shingles occur in the document.
MISS_RATE = 1e-9

# The Bloom filter has between 2**18 and 2**22 64-bit words (2 to 32 MB).
_FILTER_BITS = range(18, 23)
_PROBE_SHIFTS = (0, 6, 12)
_HIT_COLUMNS = ["key", "minima", "shingles"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the distinct ``(doc_id, item_id, containment)`` rows with containment of at least ``threshold``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are compared ignoring case and punctuation, and
    shingles by a 64-bit hash. Text shorter than ``shingle_words`` is treated as a single shingle, so such an item
    only matches documents with exactly the same words. Text that is null or has no words never matches. Ids may be
    null or duplicated; each text is evaluated independently. The result is empty if either input is empty.
    """
    matches = _find_matches(documents, benchmark, threshold, shingle_words)
    return matches.select("key.doc_id", "item_id", "containment").distinct()


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, containment)`` for each input row.

    ``containment`` is the maximum over the row's :func:`find_contamination` matches, or 0 if there are none.
    """
    match_stats = _find_matches(documents, benchmark, threshold, shingle_words).groupBy(
        "key"
    )
    match_stats = match_stats.agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return project(
        skew_join(project(documents, key=document_key()), match_stats, ["key"], "left"),
        doc_id="key.doc_id",
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        containment=F.coalesce("containment", F.lit(0.0)),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination`, preserving all columns."""
    keys = materialize(
        _find_matches(documents, benchmark, threshold, shingle_words)
        .select("key")
        .distinct(),
        "leaks",
    )
    return skew_join(to_keyed_rows(documents), keys, ["key"], "left_anti").select(
        "row.*"
    )


def hash_function_count(min_size: int, window: int, threshold: float) -> int:
    """Return the number of hash functions needed for a partition of items with ``min_size`` to ``window`` shingles.

    A shared shingle has the minimum hash in both the item and its window with probability at least 1 / (size of
    their union). Only one shingle can be the item's minimum, so these events are disjoint and their probabilities sum.
    """
    collision_prob = threshold * min_size / (min_size + window - 1)
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(MISS_RATE) / math.log(1 - collision_prob))
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return ``(key, item_id, containment)`` for each distinct matching document-item pair."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = _prepare_benchmark_items(benchmark, shingle_words)
    # Safe to collect: there is at most one size partition per power of two.
    size_stats = (
        items.groupBy("window")
        .agg(F.min("size"), F.sum("size"), F.count("*"))
        .collect()
    )
    hashes_per_window = {
        window: hash_function_count(min_size, window, threshold)
        for window, min_size, _, _ in size_stats
    }
    index = _build_minhash_index(items, hashes_per_window)
    num_entries = sum(
        num_shingles + num_items * hashes_per_window[window]
        for window, _, num_shingles, num_items in size_stats
    )
    bloom_filter = _build_bloom_filter(
        index.select("minimum").union(items.select(F.explode("shingles"))), num_entries
    )

    sketch = partial(
        _sketch_documents, shingle_words, threshold, hashes_per_window, bloom_filter
    )
    hits = project(documents, key=document_key(), text=to_utf8_bytes()).mapInArrow(
        sketch, f"key {KEY_TYPE}, minima array<bigint>, shingles array<bigint>"
    )
    hits = materialize(hits.withColumn("overlap", F.xxhash64("shingles")), "hits")
    verified = _verify_candidates(hits, index, items, threshold)
    matches = skew_join(hits.select("key", "overlap").distinct(), verified, ["overlap"])
    return matches.select("key", "item_id", "containment")


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return distinct items with their ``shingles``, ``size`` and ``window`` (size rounded up to a power of two)."""

    @F.arrow_udf("array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        hashed_chunks = (
            _hash_shingles(chunk, shingle_words) for _, chunk in iter_text_chunks(texts)
        )
        return pa.concat_arrays(
            [
                to_list_array(hashes.view(np.int64), sizes)
                for hashes, sizes in hashed_chunks
            ]
        )

    items = with_computed(
        benchmark.select("item_id", "text"),
        shingles=F.array_distinct(compute_shingles(to_utf8_bytes())),
    )
    items = (
        items.drop("text")
        .withColumn("size", F.size("shingles"))
        .filter(F.col("size") > 0)
        .distinct()
    )
    window = F.pow(2, F.length(F.bin(2 * F.col("size") - 1)) - 1).cast("bigint")
    return materialize(
        items.withColumns(
            {"item": F.xxhash64("item_id", "shingles"), "window": window}
        ),
        "items",
    )


def _build_minhash_index(items: DataFrame, functions: Mapping[int, int]) -> DataFrame:
    """Build a ``(minimum, item, size)`` index with one row per item and hash function of its partition."""

    @F.arrow_udf("array<bigint>")
    def compute_signatures(shingles: pa.Array, windows: pa.Array) -> pa.Array:
        windows = np.asarray(windows)
        sizes = np.array([functions[window] for window in windows])
        minhashes = np.empty(sizes.sum(), np.uint64)
        for window in set(windows.tolist()):
            hashes, counts = from_list_array(shingles.filter(windows == window))
            window_counts = np.ones_like(counts)
            by_function = _window_minhashes(
                hashes.view(np.uint64), counts, window_counts, window, functions[window]
            )
            minhashes[np.repeat(windows == window, sizes)] = np.stack(
                list(by_function), axis=1
            ).ravel()
        return to_list_array(minhashes.view(np.int64), sizes)

    index = project(
        items,
        minimum=F.explode(compute_signatures("shingles", "window")),
        item="item",
        size="size",
    )
    return materialize(index, "index")


def _verify_candidates(
    hits: DataFrame, index: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(overlap, item_id, containment)`` for candidates whose exact containment meets ``threshold``.

    Documents with the same benchmark shingles are deduplicated and verified once.
    """
    deduplicated = hits.groupBy("overlap").agg(
        F.min_by(F.struct("minima", "shingles"), "key").alias("first")
    )
    overlaps = materialize(deduplicated.select("overlap", "first.*"), "overlaps")
    probes = project(
        overlaps,
        overlap="overlap",
        available=F.size("shingles"),
        minimum=F.explode("minima"),
    )
    candidates = skew_join(probes, index, ["minimum"]).filter(
        F.col("available") / F.col("size") >= threshold
    )
    candidates = candidates.select("overlap", "item").distinct()

    item_shingles = skew_join(candidates, items, ["item"]).withColumn(
        "shingle", F.explode("shingles")
    )
    doc_shingles = project(overlaps, overlap="overlap", shingle=F.explode("shingles"))
    shared_shingles = skew_join(
        item_shingles, doc_shingles, ["overlap", "shingle"], "left_semi"
    )
    shared_counts = shared_shingles.groupBy(
        "overlap", "item", "item_id", "size"
    ).count()
    scores = project(
        shared_counts,
        overlap="overlap",
        item_id="item_id",
        containment=F.col("count") / F.col("size"),
    )
    return scores.filter(F.col("containment") >= threshold)


def _build_bloom_filter(hashes: DataFrame, num_entries: int) -> Broadcast:
    """Build and broadcast a Bloom filter from a single column of hashes.

    The high bits of each hash select a 64-bit word, and the low bits select three bit positions within it.
    """
    index_bits = min(max(num_entries.bit_length(), _FILTER_BITS[0]), _FILTER_BITS[-1])
    (hash_col,) = hashes.columns
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        hashes.groupBy(F.shiftrightunsigned(hash_col, 64 - index_bits))
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    words = np.zeros(1 << index_bits, np.int64)
    words[np.asarray(nonzero_words[0])] = np.asarray(nonzero_words[1])
    return hashes.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def _might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word = words.take(
        (hashes >> np.uint64(65 - len(words).bit_length())).view(np.int64)
    )
    all_bits_set = np.uint64(1)
    for shift in _PROBE_SHIFTS:
        all_bits_set = all_bits_set & (
            word >> ((hashes >> np.uint64(shift)) & np.uint64(63))
        )
    return all_bits_set.astype(bool)


def _hash_shingles(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the number of shingles per text."""
    words, sizes = word_hashes(texts)
    positions = segment_positions(sizes)
    *_, shingle_hashes = ngram_hashes(words, positions, shingle_words)
    is_shingle_end = positions >= np.repeat(np.minimum(sizes, shingle_words) - 1, sizes)
    return mix64(shingle_hashes[is_shingle_end]), segment_sums(
        is_shingle_end.astype(np.int64), sizes
    )


def _window_counts(sizes: np.ndarray, window: int, threshold: float) -> np.ndarray:
    """Return each text's window count for a partition, or 0 if the text is too short to contain any of its items.

    Every item is longer than half a window, so the cost per text is bounded by its length regardless of item size.
    """
    return np.where(sizes / (window // 2 + 1) >= threshold, -(-sizes // window), 0)


def _window_minhashes(
    shingles: np.ndarray,
    sizes: np.ndarray,
    window_counts: np.ndarray,
    window: int,
    functions: int,
) -> Iterator[np.ndarray]:
    """Yield the MinHash values of all text windows, as one array per hash function of the partition."""
    starts = (
        np.repeat(start_offsets(sizes), window_counts)
        + segment_positions(window_counts) * window
    )
    # Pad each text's last window with its last shingle, which doesn't affect the minimum.
    window_shingles = shingles[
        np.minimum(
            starts + np.arange(window)[:, None],
            np.repeat(np.cumsum(sizes) - 1, window_counts),
        )
    ]
    for multiplier in mix64(
        np.arange(functions, dtype=np.uint64) + np.uint64(window << 32)
    ) | np.uint64(1):
        yield mix64((window_shingles * multiplier).min(axis=0))


def _sketch_documents(
    shingle_words: int,
    threshold: float,
    functions: Mapping[int, int],
    known: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the MinHash values and shingles that pass the Bloom filter, for each document with a MinHash hit."""
    for keys, texts in (batch.columns for batch in batches if functions):
        for rows, chunk in iter_text_chunks(texts):
            shingles, sizes = _hash_shingles(chunk, shingle_words)
            hits = []
            for window, num_hashes in functions.items():
                window_counts = _window_counts(sizes, window, threshold)
                minhashes = np.stack(
                    list(
                        _window_minhashes(
                            shingles, sizes, window_counts, window, num_hashes
                        )
                    )
                )
                is_hit = _might_contain(known.value, minhashes)
                hits.append(
                    (
                        np.broadcast_to(segment_ids(window_counts), is_hit.shape)[
                            is_hit
                        ],
                        minhashes[is_hit],
                    )
                )
            doc_indices, minhashes = map(np.concatenate, zip(*hits))
            if len(hit_docs := np.unique(doc_indices)):
                is_hit = _might_contain(known.value, shingles) & np.isin(
                    segment_ids(sizes), hit_docs
                )
                shingle_sets = _collect_hash_sets(
                    hit_docs, segment_ids(sizes)[is_hit], shingles[is_hit]
                )
                yield pa.record_batch(
                    [
                        keys[rows].take(hit_docs),
                        _collect_hash_sets(hit_docs, doc_indices, minhashes),
                        shingle_sets,
                    ],
                    _HIT_COLUMNS,
                )


def _collect_hash_sets(
    unique_docs: np.ndarray, doc_indices: np.ndarray, hashes: np.ndarray
) -> pa.ListArray:
    """Collect the sorted, distinct hashes of each document. ``unique_docs`` must be in ascending order."""
    doc_indices, hashes = np.unique(
        np.stack([doc_indices, hashes.view(np.int64)]), axis=1
    )
    return to_list_array(
        hashes,
        np.bincount(
            np.searchsorted(unique_docs, doc_indices), minlength=len(unique_docs)
        ),
    )
