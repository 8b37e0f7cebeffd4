"""Near-duplicate detection with SimHash: cluster documents by the Hamming distance between their fingerprints.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. An inverted index from
(position, byte) to fingerprints counts the matching bytes of each pair; pairs with at least 8 - d matches are
candidates, and are verified against their exact distance.

In a global index, each posting list would hold 1/256 of the corpus. The index is therefore built per *cell*: a bucket
of fingerprints that match on a set of byte positions, chosen so that every near-duplicate pair shares a cell. These
key bytes count as matches, and the cell's index covers the remaining bytes. Oversized cells are split on an additional
byte without losing any pairs. Exact duplicates collapse into one fingerprint, and each task returns a spanning forest
instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.frames import document_key, to_keyed_rows
from starwright.llm.segments import (
    from_list_array,
    segment_ids,
    segment_positions,
    chunk_slices,
    find_runs,
    segment_sums,
)
from starwright.llm.words import iter_text_chunks, to_utf8_bytes
from starwright.operators.dedup import top_per_group
from starwright.operators.graph import connected_components
from starwright.operators.joins import skew_join
from starwright.operators.reshape import project, union_all
from starwright.scratch import materialize

HASH_SEED = 42

# Bit mask for each byte position, as signed 64-bit integers.
_BYTE_MASKS = (
    (np.uint64(0xFF) << np.arange(0, 64, 8, dtype=np.uint64)).view(np.int64).tolist()
)
# Chunk sizes that bound per-task memory usage.
_MEMBERS_PER_CHUNK = 1 << 16
_PAIRS_AT_ONCE = 1 << 20


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` with each row's signed 64-bit SimHash and its group's smallest id.

    Groups are the connected components of the graph linking fingerprints that differ in at most ``max_distance`` bits.
    Null texts and texts without words get fingerprint 0, which is matched like any other. Each input row produces one
    output row based on its own text, even if its id is duplicated. ``component_id`` is null only if every id in the
    group is null.
    """
    fingerprints, components, representatives = _build_components(
        documents, shingle_words, max_distance
    )
    component_ids = project(
        skew_join(components, representatives, ["root"]),
        fingerprint="fingerprint",
        component_id="key.doc_id",
    )
    return skew_join(fingerprints, component_ids, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept (nulls last), with ties broken by row content.
    """
    _, _, representatives = _build_components(documents, shingle_words, max_distance)
    content = F.to_json(F.col("row").dropFields("text"))
    deduplicated = top_per_group(
        to_keyed_rows(documents).withColumn("content", content), ["key"], ["content"], 1
    )
    return deduplicated.join(representatives, "key", "left_semi").select("row.*")


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Shingles are space-joined and weighted by
    frequency. A text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(chunk, shingle_words)
                    for _, chunk in iter_text_chunks(texts)
                ]
            )
        )

    return simhash(to_utf8_bytes())


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = 256
) -> DataFrame:
    """Return edges ``(fingerprint, other)`` with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct. Cells larger than ``cell_size`` are split until their key covers
    ``8 - max_distance`` bytes. At that point only ``max_distance`` bytes can vary, which bounds the cell size
    regardless of the data.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must be from 0 to 7")
    # Split the fingerprint into four 2-byte blocks; each differing bit affects at most one block.
    block_masks = [low | high for low, high in zip(_BYTE_MASKS[::2], _BYTE_MASKS[1::2])]
    min_matching_blocks = max(4 - max_distance, 0)
    members = _assign_cells(
        fingerprints,
        F.lit(
            [sum(blocks) for blocks in combinations(block_masks, min_matching_blocks)]
        ),
    )

    finalized, cell_keys = [], ["mask", "cell"]
    for _ in range(2 * min_matching_blocks, 8 - max_distance):
        oversized = materialize(
            members.groupBy(cell_keys)
            .count()
            .filter(F.col("count") > cell_size)
            .select(cell_keys),
            "crowded",
        )
        if oversized.isEmpty():
            break
        finalized.append(skew_join(members, oversized, cell_keys, "left_anti"))
        # A near-duplicate pair matches on at least one of any max_distance + 1 byte positions.
        unused_bytes = F.filter(
            F.lit(_BYTE_MASKS), lambda byte: F.col("mask").bitwiseAND(byte) == 0
        )
        refined_masks = F.transform(
            F.slice(unused_bytes, 1, max_distance + 1),
            lambda byte: F.col("mask").bitwiseOR(byte),
        )
        members = materialize(
            _assign_cells(
                skew_join(members, oversized, cell_keys, "left_semi"), refined_masks
            ).distinct(),
            "cells",
        )

    cells = (
        union_all([*finalized, members])
        .groupBy(cell_keys)
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    )
    candidate_cells = cells.filter(F.size("members") > 1).select("mask", "members")
    return candidate_cells.mapInArrow(
        partial(_link_cells, max_distance), "fingerprint bigint, other bigint"
    )


def _build_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``(key, fingerprint)`` per row, ``(fingerprint, root)`` per fingerprint, and each root's first ``key``."""
    fingerprints = materialize(
        project(documents, key=document_key(), fingerprint=fingerprint(shingle_words)),
        "prints",
    )
    first_key = F.min(
        F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    ).alias("first")
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(first_key), "prints")
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = skew_join(distinct, roots, ["fingerprint"], "left")
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = components.groupBy("root").agg(F.min("first")["key"].alias("key"))
    return fingerprints, components.select("fingerprint", "root"), representatives


def _assign_cells(rows: DataFrame, masks: Column) -> DataFrame:
    members = project(
        rows, fingerprint="fingerprint", mask=F.explode(masks.cast("array<bigint>"))
    )
    return members.withColumn("cell", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    tokenized = [text.lower().split() for text in texts]
    shingles = (
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
        for words in tokenized
    )
    shingle_counts = np.array(
        [max(len(words) - shingle_words + 1, bool(words)) for words in tokenized],
        np.int64,
    )
    joined = map(b" ".join, chain.from_iterable(shingles))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, joined, repeat(HASH_SEED)), np.uint64
    ).view(np.int64)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * segment_sums((hashes >> bit) & 1, shingle_counts) > shingle_counts
        ).astype(np.int64) << bit
    return fingerprints


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the smallest in its component within the cell, so task retries are deterministic."""
    for masks, members in (batch.columns for batch in batches):
        for cell_slice in chunk_slices(from_list_array(members)[1], _MEMBERS_PER_CHUNK):
            fingerprints, sizes = from_list_array(members[cell_slice])
            roots = np.arange(len(fingerprints))
            for left, right in _generate_candidate_pairs(
                fingerprints, sizes, np.asarray(masks[cell_slice]), 8 - max_distance
            ):
                is_match = (
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                    )
                    <= max_distance
                )
                roots = _union_components(roots, left[is_match], right[is_match])
            is_non_root = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints[is_non_root],
                    "other": fingerprints[roots[is_non_root]],
                }
            )


def _generate_candidate_pairs(
    fingerprints: np.ndarray,
    sizes: np.ndarray,
    masks: np.ndarray,
    min_shared_bytes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for fingerprints sharing a cell and at least ``min_shared_bytes`` bytes."""
    cell_ids = segment_ids(sizes)
    is_indexed = masks.view(np.uint8).reshape(-1, 8) == 0
    # If a cell's key bytes already meet the threshold, index one of them too so that every pair shares a posting list.
    cells_at_threshold = np.flatnonzero((~is_indexed).sum(axis=1) >= min_shared_bytes)
    is_indexed[cells_at_threshold, is_indexed[cells_at_threshold].argmin(axis=1)] = True
    posting_counts = is_indexed.sum(axis=1)[cell_ids]

    member_idx, byte_idx = np.nonzero(is_indexed[cell_ids])
    posting_keys = (cell_ids[member_idx] * 8 + byte_idx) * 256 + fingerprints.view(
        np.uint8
    ).reshape(-1, 8)[member_idx, byte_idx]
    sort_order = np.argsort(posting_keys, kind="stable")
    inverted_index = member_idx[sort_order]
    posting_offsets = np.argsort(sort_order)
    _, list_sizes = find_runs(posting_keys[sort_order])
    successor_counts = (
        np.repeat(list_sizes, list_sizes) - segment_positions(list_sizes) - 1
    )[posting_offsets]

    for probe_slice in chunk_slices(
        segment_sums(successor_counts, posting_counts), _PAIRS_AT_ONCE
    ):
        postings = slice(
            *np.searchsorted(member_idx, [probe_slice.start, probe_slice.stop])
        )
        pair_counts = successor_counts[postings]
        candidates = inverted_index[
            np.repeat(posting_offsets[postings] + 1, pair_counts)
            + segment_positions(pair_counts)
        ]
        pairs, match_counts = np.unique(
            np.repeat(member_idx[postings], pair_counts) * len(fingerprints)
            + candidates,
            return_counts=True,
        )
        left, right = np.divmod(pairs, len(fingerprints))
        meets_threshold = 8 - posting_counts[left] + match_counts >= min_shared_bytes
        yield left[meets_threshold], right[meets_threshold]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add the edges from ``left`` to ``right`` and return the smallest node in each node's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
