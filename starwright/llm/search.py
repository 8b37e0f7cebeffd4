"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Each task multiplies one block by one shard (a tile),
processing the queries in chunks. A partial selection keeps k candidates per query from each tile, and these partial
results are merged by tree aggregation. Nothing is broadcast, so both sides can be arbitrarily large.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starwright.llm.segments import from_list_array, segment_ids, to_list_array
from starwright.scratch import materialize
from starwright.session import get_parallelism

# Number of scores a task holds in memory at once (8 MB).
_MAX_SCORES_PER_CHUNK = 1 << 20
_MAX_SCORE = 2**63 - 1


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` for exact scores. Return null unless all are finite."""
    return F.when(
        _is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    tile_components: int = 1 << 22,
    fan_in: int = 32,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates.

    Both inputs need ``vec_id`` and ``vector`` columns. Ties are broken by the smaller ``vec_id``, and candidates with
    the query's own id are excluded. Integer vectors produce exact integer scores, clamped to the 64-bit range; other
    vectors produce doubles. Each side of a tile holds about ``tile_components`` values, and each merge combines up to
    ``fan_in`` partial results.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are
    zero-padded. Duplicate candidate rows appear once per occurrence. Duplicate query rows are deduplicated, but
    distinct vectors with the same query id each get their own results. If either input is empty, so is the result.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    input_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "bigint"
        if all(isinstance(input_type, IntegralType) for input_type in input_types)
        else "double"
    )
    queries, num_blocks = _deduplicate_vectors(queries, element_type, tile_components)
    candidates, num_shards = _deduplicate_vectors(
        candidates, element_type, tile_components
    )
    num_partitions = get_parallelism(queries.sparkSession)
    num_shards = max(num_shards, math.ceil(num_partitions / num_blocks))

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        """Hash each row to a bucket (block or shard), then replicate it to every tile of that bucket."""
        bucketed = df.withColumn(
            bucket_col, F.pmod("digest", F.lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    top_hits = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(candidates, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            partial(_tile_top_k, k),
            f"query_id bigint, digest bigint, shard int, hits array<struct<loss: {element_type}, vec_id: bigint>>",
        )
    )
    while True:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
            "hits"
        )
        top_hits = top_hits.groupBy(
            "query_id", "digest", F.floor(F.col("shard") / fan_in).alias("shard")
        ).agg(merged)
        if (num_shards := math.ceil(num_shards / fan_in)) == 1:
            break
    return top_hits.select(
        "query_id", F.posexplode("hits").alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0 - F.col("hit.loss")).alias("score"),
    )


def _is_finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _deduplicate_vectors(
    df: DataFrame, element_type: str, tile_components: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with an occurrence ``count``, and the number of blocks or shards they need."""
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast(f"array<{element_type}>")
    )
    valid = typed.filter(F.col("vec_id").isNotNull() & _is_finite(F.col("vector")))
    deduplicated = materialize(valid.groupBy("vec_id", "vector").count(), "vectors")
    num_components = deduplicated.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    return deduplicated.withColumn("digest", F.xxhash64("vec_id", "vector")), math.ceil(
        num_components / tile_components
    )


def _tile_top_k(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    """Return each query's top ``k`` in one shard, unsorted. ``loss`` is the negated score, so hits sort best first."""
    shard = shard.sort_by("vec_id")
    shard = shard.take(segment_ids(np.minimum(np.asarray(shard["count"]), k)))
    query_ids = np.asarray(queries["vec_id"])
    candidate_ids = np.asarray(shard["vec_id"])
    left = _to_matrix(queries["vector"])
    right = _to_matrix(shard["vector"])
    dim = min(left.shape[1], right.shape[1])
    score_dtype = left.dtype
    compute_dtype = _select_exact_dtype(left, right, dim)
    left = left[:, :dim].astype(compute_dtype)
    right = right[:, :dim].astype(compute_dtype).T

    losses = [np.empty(0, score_dtype)]
    hit_ids = [candidate_ids[:0]]
    hit_counts = np.zeros(len(left), np.int64)
    chunk_size = max(1, _MAX_SCORES_PER_CHUNK // max(1, len(candidate_ids)))
    for start in range(0, len(left) if len(candidate_ids) else 0, chunk_size):
        rows = slice(start, start + chunk_size)
        scores = left[rows] @ right
        if compute_dtype is object:
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        hit_mask = _top_k_mask(scores, query_ids[rows, None] != candidate_ids, k)
        losses.append(-scores[hit_mask].astype(score_dtype))
        hit_ids.append(candidate_ids[np.flatnonzero(hit_mask) % len(candidate_ids)])
        hit_counts[rows] = hit_mask.sum(axis=1)

    hits = pa.StructArray.from_arrays(
        [np.concatenate(losses), np.concatenate(hit_ids)], ["loss", "vec_id"]
    )
    return pa.table(
        {
            "query_id": query_ids,
            "digest": queries["digest"],
            "shard": queries["shard"],
            "hits": to_list_array(hits, hit_counts),
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    components, sizes = from_list_array(vectors)
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = components
    return matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray, dim: int) -> type:
    """Use float64, which multiplies fastest, unless an integer score could be too large to represent exactly."""
    if left.dtype.kind == "f":
        return np.float64
    left_max_abs, right_max_abs = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    )
    return np.float64 if dim * left_max_abs * right_max_abs < 2**53 else object


def _top_k_mask(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest allowed scores, without sorting. Ties go to the lowest index."""
    scores[~allowed] = -np.inf if scores.dtype.kind == "f" else -_MAX_SCORE - 1
    kth_index = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    has_excess_ties = tied.sum(axis=1) > remaining_slots[:, 0]
    tied[has_excess_ties] &= (
        tied[has_excess_ties].cumsum(axis=1) <= remaining_slots[has_excess_ties]
    )
    return (above | tied) & allowed
