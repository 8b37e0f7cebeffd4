"""Exact top-N item co-occurrence counts for skewed data, where some groups contain a large share of all items."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.dedup import top_per_group
from starwright.operators.joins import skew_join, fan_out_join
from starwright.operators.numbering import number_rows
from starwright.operators.reshape import project
from starwright.scratch import materialize
from starwright.session import get_parallelism
from starwright.sources.literals import literal_table

_WORD_BITS = 63
MASKED_GROUPS = 16 * _WORD_BITS


def top_cooccurring_items(
    memberships: DataFrame, size: int, min_shared: int = 1, large_group: int = 512
) -> DataFrame:
    """Return the top ``size`` co-occurring items for each item in ``(group, item)`` rows, breaking ties by name.

    Returns ``item``, ``position``, ``companion``, ``shared`` and ``jaccard``. No group is dropped or truncated:

    * Items in fewer than ``min_shared`` groups can't qualify and are filtered out before pair generation.
    * Among groups with more than ``large_group`` items, the ``MASKED_GROUPS`` largest are never expanded into pairs.
      Each is encoded as one bit in a per-item bitmask, and the overlap of two bitmasks is added to the pair's count.
      Items that co-occur only in these groups are found by comparing distinct bitmasks.
    * All other groups are paired in tiles of about ``large_group`` by ``large_group`` items, emitting each pair once.
    """
    memberships = materialize(
        memberships.toDF("group", "item").distinct(), "memberships"
    )
    large = materialize(
        memberships.groupBy("group").count().filter(F.col("count") > large_group),
        "large_groups",
    )
    group_bits, bit_count = _assign_group_bits(large)
    words = range(math.ceil(bit_count / _WORD_BITS))
    with_bits = memberships.join(F.broadcast(group_bits), "group", "left")
    mask = F.array(
        [
            F.bit_or(F.when(F.col("word") == word, F.col("bit")).otherwise(0))
            for word in words
        ]
    )
    items = with_bits.groupBy("item").agg(
        F.count("*").alias("groups"), mask.cast("array<bigint>").alias("mask")
    )
    items = materialize(
        number_rows(items.filter(F.col("groups") >= min_shared), "id", order=["item"]),
        "items",
    )

    members = skew_join(
        with_bits.filter(F.col("bit").isNull()), items, ["item"]
    ).select("group", "id", "mask")
    counts = _count_cooccurrences(
        _generate_tiled_pairs(members, large, large_group), words, min_shared
    )
    if bit_count >= min_shared:
        counts = counts.unionByName(
            _top_pairs_by_mask_overlap(items, words, size, min_shared, large_group)
        )
        counts = counts.groupBy("id", "other_id").agg(F.max("shared").alias("shared"))

    top_pairs = _top_by_shared_count(counts, "id", size).join(items, "id")
    enriched = skew_join(
        top_pairs,
        project(items, other_id="id", companion="item", other_groups="groups"),
        ["other_id"],
    )
    union_size = F.col("groups") + F.col("other_groups") - F.col("shared")
    return enriched.select(
        "item",
        "position",
        "companion",
        "shared",
        (F.col("shared") / union_size).alias("jaccard"),
    )


def _assign_group_bits(large: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(group, word, bit)`` for up to ``MASKED_GROUPS`` of the largest groups, and the number of bits used."""
    largest = large.orderBy(F.desc("count"), "group").take(MASKED_GROUPS)
    schema = {"group": dict(large.dtypes)["group"], "word": "int", "bit": "bigint"}
    group_bits = [
        (row["group"], index // _WORD_BITS, 1 << index % _WORD_BITS)
        for index, row in enumerate(largest)
    ]
    return literal_table(large.sparkSession, schema, group_bits), len(group_bits)


def _intersect_masks(
    words: range, mask: str = "mask", other_mask: str = "other_mask"
) -> list[Column]:
    return [F.col(mask)[word].bitwiseAND(F.col(other_mask)[word]) for word in words]


def _bit_count(mask_words: list[Column]) -> Column:
    return sum(map(F.bit_count, mask_words), F.lit(0).cast("bigint"))


def _top_by_shared_count(counts: DataFrame, group_col: str, size: int) -> DataFrame:
    """Return the top ``size`` pairs per ``group_col``. IDs are assigned in name order, so they break ties by name."""
    return top_per_group(counts, [group_col], [F.desc("shared"), "other_id"], size)


def _generate_tiled_pairs(members: DataFrame, large: DataFrame, tile: int) -> DataFrame:
    """Generate ``(id, mask, other_id, other_mask)`` for each unordered pair within each group.

    Each group is hashed into bands (usually just one), and only tiles on or above the diagonal are generated.
    """
    band_count = F.coalesce(F.ceil(F.col("count") / tile), F.lit(1))
    banded = skew_join(members, large, ["group"], "left").withColumn(
        "bands", band_count
    )
    band = F.pmod(F.xxhash64("id"), "bands")
    other_band = F.col("other_band")
    replicated = banded.withColumn(
        "other_band", F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
    ).select(
        "group",
        F.array(F.least(band, other_band), F.greatest(band, other_band)).alias("tile"),
        F.when(band <= other_band, F.struct("id", "mask")).alias("host"),
        F.when(band > other_band, F.struct("id", "mask")).alias("guest"),
    )
    # Pair generation multiplies the row count, so pin the partition count to stop AQE coalescing by input size.
    tiles = replicated.repartition(
        get_parallelism(members.sparkSession), "group", "tile"
    ).groupBy("group", "tile")
    tiles = tiles.agg(
        F.collect_list("host").alias("hosts"), F.collect_list("guest").alias("guests")
    )
    remaining_items = F.slice("hosts", F.col("place") + 2, F.size("hosts"))
    other_items = F.when(
        F.col("tile")[0] == F.col("tile")[1], remaining_items
    ).otherwise(F.col("guests"))
    exploded = tiles.select("*", F.posexplode("hosts").alias("place", "host"))
    return exploded.select(
        "host.*", F.inline(other_items).alias("other_id", "other_mask")
    )


def _count_cooccurrences(pairs: DataFrame, words: range, min_shared: int) -> DataFrame:
    """Return ``(id, other_id, shared)``, in both directions, for items that co-occur in an unmasked group."""
    by_pair = pairs.groupBy(
        F.least("id", "other_id").alias("id"),
        F.greatest("id", "other_id").alias("other_id"),
    )
    counts = by_pair.agg(
        (F.count("*") + F.max(_bit_count(_intersect_masks(words)))).alias("shared")
    )
    forward = F.struct("id", "other_id")
    backward = F.struct(F.col("other_id").alias("id"), F.col("id").alias("other_id"))
    return counts.filter(F.col("shared") >= min_shared).select(
        F.inline(F.array(forward, backward)), "shared"
    )


def _top_pairs_by_mask_overlap(
    items: DataFrame, words: range, size: int, min_shared: int, tile: int
) -> DataFrame:
    """Return each item's top co-occurring items by bitmask overlap alone.

    Items with identical bitmasks are interchangeable here and ties are broken by ID, so only the first
    ``size + 1`` items per bitmask are candidates. The extra one allows for dropping the self-pair.
    """
    items = items.filter(
        _bit_count(_intersect_masks(words, "mask", "mask")) >= min_shared
    ).select("id", "mask")
    top_items = top_per_group(items, ["mask"], ["id"], size + 1).select(
        "*", F.posexplode("mask").alias("word", "bits")
    )
    top_items = top_items.withColumn(
        "bit", F.explode(F.lit([1 << index for index in range(_WORD_BITS)]))
    )
    top_items = materialize(
        top_items.filter(F.col("bits").bitwiseAND(F.col("bit")) != 0), "leaders"
    )
    distinct_masks = top_items.filter(F.col("position") == 1).select(
        "word", "bit", "mask"
    )
    candidates = project(
        top_items, word="word", bit="bit", other_id="id", other_mask="mask"
    )
    joined = fan_out_join(distinct_masks, candidates, ["word", "bit"], tile)

    # The join matches two bitmasks once per shared group. Deduplicate by keeping only the lowest common bit.
    overlap = _intersect_masks(words)
    is_lowest_bit = [
        F.when(
            bits != 0,
            (F.col("word") == word) & (F.col("bit") == bits.bitwiseAND(-bits)),
        )
        for word, bits in enumerate(overlap)
    ]
    scored = joined.filter(F.coalesce(*is_lowest_bit)).select(
        "mask", "other_id", _bit_count(overlap).alias("shared")
    )
    top_matches = _top_by_shared_count(
        scored.filter(F.col("shared") >= min_shared), "mask", size + 1
    )
    pairs = skew_join(items, top_matches, ["mask"]).select("id", "other_id", "shared")
    return pairs.filter(F.col("id") != F.col("other_id"))
