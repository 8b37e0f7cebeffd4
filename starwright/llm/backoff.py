"""Join-based Stupid Backoff scoring (Brants et al., "Large Language Models in Machine Translation", 2007).

The model is a hash-partitioned table of n-gram counts. It grows with the corpus and is never broadcast. Documents
are exploded into n-grams and joined to the table shard by shard, and the matched counts are then shuffled back and
aggregated per document.

Two optimisations limit the cost. N-grams are deduplicated within each block of documents, so frequent words don't
become hot keys. Each block's n-grams are also packed into one row of arrays per shard, so the shuffle costs 8 bytes
per n-gram rather than a full row. N-grams are identified by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.segments import (
    from_list_array,
    segment_ids,
    segment_positions,
    find_runs,
    to_list_array,
    segment_sums,
)
from starwright.llm.words import (
    iter_text_chunks,
    ngram_hashes,
    to_utf8_bytes,
    word_hashes,
)
from starwright.operators.reshape import project, union_all
from starwright.scratch import materialize
from starwright.session import get_parallelism, with_settings

# Per-task memory targets: words per block, and n-grams per shard before aggregation.
BLOCK_WORDS = 1 << 19
NGRAMS_PER_SHARD = 1 << 21

# Makes Spark delete each pass's shuffle files as soon as its result is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COUNTS_SCHEMA = "shard bigint, grams array<bigint>, counts array<bigint>"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log10_score double"


@dataclass(frozen=True)
class NgramCounts:
    """Counts of all n-grams of length 1 to ``order`` in a corpus whose total word count is ``words``.

    The hash space is split into ``shards`` equal ranges. ``table`` has one ``(shard, grams, counts)`` row per
    non-empty shard.
    """

    table: DataFrame
    order: int
    shards: int
    words: int


def count_ngrams(corpus: DataFrame, order: int = 3, passes: int = 4) -> NgramCounts:
    """Count n-grams over each row's full ``text``. More ``passes`` over the hash range reduce peak disk usage."""
    return _count(
        _tokenize_into_blocks(project(corpus, doc_id=F.lit(None), text="text")),
        order,
        passes,
        min_count=1,
    )


def score_documents(
    documents: DataFrame, model: NgramCounts, backoff: float = 0.4, passes: int = 4
) -> DataFrame:
    """Score documents against a model built from another corpus.

    Returns ``(doc_id, n_words, n_backoffs, n_unknown, log10_score, perplexity)``.

    A word's score is the count of the longest known n-gram ending in it divided by the count of that n-gram's
    context, multiplied by ``backoff`` for each context word dropped. ``n_backoffs`` is the total number of backoff
    steps. The first words of a text are not penalised for their shorter context. An out-of-vocabulary word gets a
    count of 0.5. ``log10_score`` is the sum of the per-word log scores.

    Text that is null or has no words scores 0 and has a null perplexity. Each input row produces one output row,
    even if its id is null or duplicated.
    """
    return _score_blocks(
        _tokenize_into_blocks(documents), model, backoff, passes, leave_out=False
    )


def score_leave_one_out(
    documents: DataFrame, order: int = 3, backoff: float = 0.4, passes: int = 4
) -> DataFrame:
    """Score each row like :func:`score_documents`, using the n-gram counts of all other rows.

    A row's own n-grams are subtracted, since otherwise backoff would never occur. Duplicate rows still contribute
    to each other's counts.
    """
    blocks = _tokenize_into_blocks(documents)
    # Pruning singleton n-grams is safe: their leave-one-out count is 0 in the only document that contains them.
    return _score_blocks(
        blocks,
        _count(blocks, order, passes, min_count=2),
        backoff,
        passes,
        leave_out=True,
    )


def _tokenize_into_blocks(documents: DataFrame) -> DataFrame:
    """Tokenise documents once and materialise them, unsplit, in numbered blocks of about ``BLOCK_WORDS`` words."""
    encoded = project(
        documents, doc_id=F.col("doc_id").cast("bigint"), text=to_utf8_bytes()
    ).mapInArrow(
        partial(_encode_blocks, BLOCK_WORDS),
        "words bigint, doc_ids array<bigint>, sizes array<bigint>, vocabulary binary, codes binary",
    )
    return materialize(
        encoded.withColumn("block", F.monotonically_increasing_id()),
        "blocks",
        wide_rows=True,
    )


def _count(blocks: DataFrame, order: int, passes: int, min_count: int) -> NgramCounts:
    if order < 1 or passes < 1:
        raise ValueError("order and passes must be at least 1")
    total_words = blocks.agg(F.sum("words")).first()[0] or 0
    shards = max(
        math.ceil(total_words * order / NGRAMS_PER_SHARD),
        passes * get_parallelism(blocks.sparkSession),
    )
    pass_counts = []
    for shard_range in _shard_ranges(shards, passes):
        grams = _repartition_by_shard(
            _explode_ngrams(blocks, order, shards, shard_range).drop("block")
        )
        pass_counts.append(
            _materialize_counts(
                grams.mapInArrow(partial(_aggregate_shards, min_count), _COUNTS_SCHEMA)
            )
        )
    return NgramCounts(union_all(pass_counts), order, shards, total_words)


def _score_blocks(
    blocks: DataFrame, model: NgramCounts, backoff: float, passes: int, leave_out: bool
) -> DataFrame:
    pass_counts = []
    for shard_range in _shard_ranges(model.shards, passes):
        grams = _explode_ngrams(blocks, model.order, model.shards, shard_range).drop(
            "counts"
        )
        model_counts = model.table.filter(
            F.col("shard").between(shard_range.start, shard_range.stop - 1)
        )
        join_input = _repartition_by_shard(
            model_counts.unionByName(grams, allowMissingColumns=True),
            F.asc_nulls_first("block"),
        )
        pass_counts.append(
            _materialize_counts(
                join_input.mapInArrow(
                    _join_shards, "block bigint, shard bigint, counts array<bigint>"
                )
            )
        )

    num_partitions = get_parallelism(blocks.sparkSession)
    grouped_blocks, grouped_counts = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, union_all(pass_counts))
    )
    score_block = partial(
        _sum_per_document, model.order, model.words, backoff, leave_out
    )
    scores = grouped_blocks.cogroup(grouped_counts).applyInArrow(
        score_block, _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, F.try_divide(-F.col("log10_score"), F.col("n_words")))
    )


def _shard_ranges(shards: int, passes: int) -> list[range]:
    step = math.ceil(shards / passes)
    return [range(start, min(start + step, shards)) for start in range(0, shards, step)]


def _explode_ngrams(
    blocks: DataFrame, order: int, shards: int, wanted: range
) -> DataFrame:
    """Return each block's sorted, distinct n-grams in the ``wanted`` shards as ``(block, shard, grams, counts)``."""
    return blocks.drop("doc_ids").mapInArrow(
        partial(_explode_blocks, order, shards, wanted),
        f"block bigint, {_COUNTS_SCHEMA}",
    )


def _repartition_by_shard(rows: DataFrame, *order: Column) -> DataFrame:
    return rows.repartition(
        get_parallelism(rows.sparkSession), "shard"
    ).sortWithinPartitions("shard", *order)


def _materialize_counts(rows: DataFrame) -> DataFrame:
    with with_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, "counts", wide_rows=True)


def _encode_blocks(
    block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for doc_ids, texts in (batch.columns for batch in batches):
        for rows, chunk in iter_text_chunks(texts, block_words // 2):
            words, sizes = word_hashes(chunk)
            buffer.append((doc_ids[rows], words, sizes))
            buffer_size += len(words) + len(sizes)
            if buffer_size >= block_words:
                yield _encode_block(*zip(*buffer))
                buffer, buffer_size = [], 0
    if buffer:
        yield _encode_block(*zip(*buffer))


def _encode_block(
    doc_ids: Sequence[pa.Array],
    words: Sequence[np.ndarray],
    sizes: Sequence[np.ndarray],
) -> pa.RecordBatch:
    encoded = pa.array(np.concatenate(words)).dictionary_encode()
    sizes = np.concatenate(sizes)
    # Byte-stream splitting (all first bytes, then all second bytes, etc.) lets the codes compress to half their size.
    byte_planes = np.asarray(encoded.indices, "<i4").view(np.uint8).reshape(-1, 4).T
    return pa.record_batch(
        {
            "words": [len(encoded)],
            "doc_ids": to_list_array(pa.concat_arrays(doc_ids), [len(sizes)]),
            "sizes": to_list_array(sizes, [len(sizes)]),
            "vocabulary": [np.asarray(encoded.dictionary, "<u8").tobytes()],
            "codes": [byte_planes.tobytes()],
        }
    )


def _extract_block_ngrams(
    block: pa.RecordBatch | pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's n-grams (lowest order first), a mask of their end positions per order, and words per text."""
    codes = (
        np.frombuffer(block["codes"][0].as_py(), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<i4")
        .ravel()
    )
    words = np.frombuffer(block["vocabulary"][0].as_py(), "<u8").take(codes)
    sizes, _ = from_list_array(block["sizes"])
    positions = segment_positions(sizes)
    is_ngram_end = positions >= np.arange(order)[:, None]
    grams = np.concatenate(
        [
            hashes[mask]
            for hashes, mask in zip(ngram_hashes(words, positions, order), is_ngram_end)
        ]
    )
    return grams.view(np.int64), is_ngram_end, sizes


def _explode_blocks(
    order: int, shards: int, wanted: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        grams = _extract_block_ngrams(block, order)[0]
        shard_ids = _assign_shards(grams, shards)
        grams, counts = np.unique(
            grams.compress((shard_ids >= wanted.start) & (shard_ids < wanted.stop)),
            return_counts=True,
        )
        shard_ids = _assign_shards(grams, shards)
        run_starts, run_lengths = find_runs(shard_ids)
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(run_lengths)),
                "shard": shard_ids[run_starts],
                "grams": to_list_array(grams, run_lengths),
                "counts": to_list_array(counts, run_lengths),
            }
        )


def _assign_shards(grams: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition n-gram hashes into shards, so concatenating sorted shards in order gives a sorted result."""
    return (((grams >> 32) + (1 << 31)) * shards) >> 32


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shard_ids = np.asarray(batch["shard"])
        for start, length in zip(*find_runs(shard_ids)):
            yield int(shard_ids[start]), batch.slice(start, length)


def _merge_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(grams, counts)`` pairs into sorted, distinct n-grams and their total counts."""
    grams, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(grams)
    grams = grams[sort_indices]
    run_starts, run_lengths = find_runs(grams)
    return grams[run_starts], segment_sums(counts[sort_indices], run_lengths)


def _aggregate_shards(
    min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate n-gram counts into one model row per shard.

    The buffer is merged whenever it doubles in size. This keeps memory proportional to the number of distinct
    n-grams, and the sort cost independent of the number of batches, which can be hundreds per shard in a large corpus.
    """
    for shard, shard_batches in groupby(
        _split_batches_by_shard(batches), itemgetter(0)
    ):
        buffer = []
        for _, batch in shard_batches:
            if buffer and sum(len(grams) for grams, _ in buffer) >= 2 * len(
                buffer[0][0]
            ):
                buffer = [_merge_counts(buffer)]
            buffer.append(
                (
                    from_list_array(batch["grams"])[0],
                    from_list_array(batch["counts"])[0],
                )
            )
        grams, counts = _merge_counts(buffer)
        is_frequent = counts >= min_count
        sizes = [is_frequent.sum()]
        yield pa.record_batch(
            {
                "shard": [shard],
                "grams": to_list_array(grams[is_frequent], sizes),
                "counts": to_list_array(counts[is_frequent], sizes),
            }
        )


def _join_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Left merge join block n-grams to the model counts, using 0 for unmatched n-grams.

    Each shard's model row must precede its block rows, which are streamed.
    """
    for _, shard_batches in groupby(_split_batches_by_shard(batches), itemgetter(0)):
        model_grams = model_counts = np.empty(0, np.int64)
        for _, batch in shard_batches:
            if batch["block"].null_count:
                model_grams = from_list_array(batch["grams"][:1])[0]
                model_counts = from_list_array(batch["counts"][:1])[0]
                batch = batch.slice(1)
            grams, sizes = from_list_array(batch["grams"])
            counts = np.zeros(len(grams), np.int64)
            if len(model_grams):
                indices = np.searchsorted(model_grams, grams).clip(
                    max=len(model_grams) - 1
                )
                counts = model_counts[indices] * (model_grams[indices] == grams)
            yield pa.record_batch(
                {
                    "block": batch["block"],
                    "shard": batch["shard"],
                    "counts": to_list_array(counts, sizes),
                }
            )


def _sum_per_document(
    order: int,
    words: int,
    backoff: float,
    leave_out: bool,
    block: pa.Table,
    found: pa.Table,
) -> pa.Table:
    grams, is_ngram_end, sizes = _extract_block_ngrams(block, order)
    doc_indices = segment_ids(sizes)
    sort_indices = np.argsort(grams, kind="stable")
    grams = grams[sort_indices]
    corpus_counts = np.repeat(
        from_list_array(found.sort_by("shard")["counts"])[0], find_runs(grams)[1]
    )
    if leave_out:
        _, in_doc_counts = find_runs(
            grams,
            np.broadcast_to(doc_indices, is_ngram_end.shape)[is_ngram_end][
                sort_indices
            ],
        )
        corpus_counts = np.maximum(
            corpus_counts - np.repeat(in_doc_counts, in_doc_counts), 0
        )
    counts = np.zeros(is_ngram_end.size)
    counts[np.flatnonzero(is_ngram_end)[sort_indices]] = corpus_counts
    counts = counts.reshape(is_ngram_end.shape)

    corpus_words = np.maximum(words - leave_out * sizes, 1)
    relative_freqs = np.maximum(counts[0], 0.5) / corpus_words[doc_indices]
    for ngram_counts, lower_order_counts in zip(counts[1:], counts):
        np.divide(
            ngram_counts,
            np.roll(lower_order_counts, 1),
            out=relative_freqs,
            where=ngram_counts > 0,
        )
    backoffs = segment_sums((is_ngram_end[1:] & (counts[1:] == 0)).sum(axis=0), sizes)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": sizes,
            "n_backoffs": backoffs,
            "n_unknown": segment_sums((counts[0] == 0).astype(np.int64), sizes),
            "log10_score": segment_sums(np.log10(relative_freqs), sizes)
            + backoffs * math.log10(backoff),
        }
    )
