"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.dedup import first_per_key
from starwright.operators.reshape import all_of, project, filter_not_null
from starwright.scratch import materialize
from starwright.session import get_parallelism

# Maps each hot key's hash to its number of salt buckets. A key is hot if it would fill more than half a task,
# so the number of hot keys is less than twice the number of tasks.
Salts = Mapping[int, int]

_SALTS_PER_TASK = 8
_SAMPLE_ONE_IN = 256
_UNSAMPLED_ROWS_PER_TASK = 4096


def hot_key_salts(keys: DataFrame) -> Salts:
    """Compute salt counts for all hot keys in one scan of ``keys``, the larger side's join columns in join order.

    Each task counts its first rows exactly and samples the rest to keep the shuffle small.
    """
    hashed_keys = project(
        keys, digest=F.xxhash64(*keys.columns), row=F.monotonically_increasing_id()
    )
    is_leading_row = F.col("row") % (1 << 33) < _UNSAMPLED_ROWS_PER_TASK
    weight = F.when(is_leading_row, 1).when(
        F.hash("row") % _SAMPLE_ONE_IN == 0, _SAMPLE_ONE_IN
    )
    return _compute_salts(hashed_keys.withColumn("weight", weight))


def sample_key_digest(key_cols: Sequence[str], row_id: Column) -> Column:
    """Return the key's hash for a sample of rows selected by the unique ``row_id``, and null for the rest.

    Storing this column takes negligible space and lets a later join skip the scan in :func:`hot_key_salts`.
    """
    return F.when(F.hash(row_id) % _SAMPLE_ONE_IN == 0, F.xxhash64(*key_cols))


def estimate_key_salts(digests: DataFrame) -> Salts:
    """Estimate salt counts for all hot keys from a single column of sampled key hashes."""
    return _compute_salts(digests.toDF("digest").withColumn("weight", F.lit(1)))


def _compute_salts(sample: DataFrame) -> Salts:
    task_count = get_parallelism(sample.sparkSession)
    counts = (
        filter_not_null(sample, "digest", "weight")
        .rollup("digest")
        .agg(F.sum("weight").alias("count"))
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(2 * task_count + 1))
    rows_per_task = top_counts.pop(None, 0) / task_count
    return {
        digest: min(math.ceil(_SALTS_PER_TASK * count / rows_per_task), count)
        for digest, count in top_counts.items()
        if count > max(rows_per_task / 2, 1)
    }


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: Salts | None = None,
    salted_by: Sequence[str] | None = None,
) -> DataFrame:
    """Perform an inner or left join on identically named columns, splitting hot keys across tasks.

    No join hints are used: Spark broadcasts a side only if its measured size is small. For the keys in ``salts``,
    left rows are salted by a hash of their contents and right rows are replicated to every salt bucket.
    ``salted_by`` names the columns that the salts were computed for, if they are a subset of ``on``.

    Other keys rely on adaptive query execution (AQE). It splits skewed partitions, but only if both sides come
    directly from a shuffle and no downstream step relies on the join's partitioning; an aggregation on the key,
    before or after the join, silently disables it. Adding a hash of the key to the join columns gives the join
    its own partitioning, which prevents this.
    """
    if how != "inner" and not how.startswith("left"):
        raise ValueError(f"a hot key can't be split in a {how} join")
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_cols := [
        name for name in on if left_types[name] != right_types[name]
    ]:
        raise TypeError(
            f"the two sides differ in the type of {', '.join(mismatched_cols)}"
        )

    left, right = (df.withColumn("_digest", F.xxhash64(*on)) for df in (left, right))
    if not salts:
        return left.join(right, ["_digest", *on], how).drop("_digest")
    salt_count = _salt_count(salts, salted_by or on)
    # Include the partition ID so that even exact duplicate rows are spread across salt buckets.
    left = left.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *left.columns), salt_count)
    )
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return left.join(right, ["_digest", "_salt", *on], how).drop("_digest", "_salt")


def _salt_count(salts: Salts, key_cols: Sequence[str]) -> Column:
    """Return each row's salt count, rounded up to a power of two so that a few set lookups cover any number of keys."""
    tiers = defaultdict(list)
    for digest, count in salts.items():
        tiers[1 << (count - 1).bit_length()].append(f"{digest}L")
    digest_sql = f"xxhash64({', '.join(f'`{name}`' for name in key_cols)})"
    cases = (
        f"WHEN {digest_sql} IN ({', '.join(digests)}) THEN {count}"
        for count, digests in tiers.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def first_match_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Left join each row to its first match by ``order``, producing exactly one output row per input row."""
    return skew_join(df, first_per_key(lookup_df, on, order), on, "left")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile: int = 1024,
    salts: Salts | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join. ``right`` should be the smaller side.

    Spark sizes tasks by their input, so a single task would write the entire output of a high-fan-out key. To avoid
    this, if any key has over ``tile`` rows on the right, each key is split into tiles of about ``tile`` by ``tile``.
    """
    if (
        filter_not_null(right, *on)
        .groupBy(*on)
        .count()
        .filter(F.col("count") > tile)
        .isEmpty()
    ):
        return skew_join(left, right, on, salts=salts)

    bands = F.ceil(F.count("*") / tile)
    grids = (
        left.groupBy(*on)
        .agg(bands.alias("_row"))
        .join(right.groupBy(*on).agg(bands.alias("_column")), list(on))
    )
    grids = materialize(grids, "grids")

    def replicate_to_tiles(
        df: DataFrame, band_col: str, other_band_col: str
    ) -> DataFrame:
        """Hash each row to one band on its side of the grid and replicate it to every tile in that band."""
        banded = skew_join(df, grids, on).withColumn(
            band_col, F.pmod(F.xxhash64(*df.columns), band_col)
        )
        return banded.withColumn(
            other_band_col, F.explode(F.sequence(F.lit(0), F.col(other_band_col) - 1))
        )

    tile_key = [*on, "_row", "_column"]
    left_tiles = replicate_to_tiles(left, "_row", "_column").repartition(
        get_parallelism(left.sparkSession), *tile_key
    )
    return left_tiles.join(replicate_to_tiles(right, "_column", "_row"), tile_key).drop(
        "_row", "_column"
    )


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``on`` values have no match in ``existing_df``, treating nulls as equal."""
    existing_keys = existing_df.select(
        [F.col(name).alias(f"_stored_{name}") for name in on]
    )
    return df.join(
        existing_keys,
        all_of(F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in on),
        "left_anti",
    )
