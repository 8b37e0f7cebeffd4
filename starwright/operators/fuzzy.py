"""Fuzzy string joins that avoid an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import skew_join


def edit_distance_join(
    queries: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Join two ``(scope, text)`` DataFrames on equal scope and a Levenshtein distance of at most ``max_distance``.

    Each candidate is split into ``max_distance + 1`` segments. In any match, at least one segment is unedited and
    its shift is bounded, so an equi-join on segments finds every match (Li et al., "Pass-Join", 2011).
    The full distance is computed only for strings that share a segment.

    Returns ``(scope, query, candidate, distance)``.
    """
    segment_count = max_distance + 1
    candidate_segments = (
        candidates.toDF("scope", "candidate")
        .distinct()
        .select(
            "*",
            F.length("candidate").alias("length"),
            F.explode(F.lit(list(range(segment_count)))).alias("segment"),
        )
        .select(
            "scope",
            "candidate",
            _hash_segment(F.col("candidate"), F.lit(0), segment_count),
        )
    )
    probes = F.array(
        [
            F.struct(
                F.lit(length_diff).alias("longer"),
                F.lit(segment).alias("segment"),
                F.lit(shift).alias("shift"),
            )
            for length_diff in range(-max_distance, max_distance + 1)
            for segment in range(segment_count)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_distance - segment
        ]
    )
    query_segments = (
        queries.toDF("scope", "query")
        .distinct()
        .select("*", F.inline(probes))
        .withColumn("length", F.length("query") - F.col("longer"))
        .filter(F.col("length") >= 0)
        .select(
            "scope",
            "query",
            _hash_segment(F.col("query"), F.col("shift"), segment_count),
        )
    )
    distance = F.levenshtein("query", "candidate", max_distance)
    pairs = skew_join(query_segments, candidate_segments, ["scope", "key"]).withColumn(
        "distance", distance
    )
    return (
        pairs.filter(F.col("distance") >= 0)
        .select("scope", "query", "candidate", "distance")
        .distinct()
    )


def _hash_segment(text: Column, shift: Column, segment_count: int) -> Column:
    """Hash a substring of ``text``, using the bounds of ``segment`` in a string of ``length``, offset by ``shift``."""
    start, end = (
        F.floor((F.col("segment") + step) * F.col("length") / segment_count).cast("int")
        for step in (0, 1)
    )
    return F.xxhash64(
        "length", "segment", F.substring(text, start + shift + 1, end - start)
    ).alias("key")
