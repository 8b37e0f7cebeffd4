"""Partitioning, bucketing and sorting before a write, to avoid both small files and single-task writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.reshape import all_of
from starwright.specs import TableSpec

KEY_PART = "key_part"
MAX_KEY_PARTS = 256


def partition_columns(spec: TableSpec) -> list[str]:
    """Return the table's physical partition columns, outermost first."""
    return [*spec.partition_by, KEY_PART] if spec.hash_by else list(spec.partition_by)


def bucket_id(spec: TableSpec, column: str, num_buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to each value of a column."""
    return F.pmod(F.hash(F.col(column).cast(spec.columns[column])), F.lit(num_buckets))


def with_key_part(df: DataFrame, spec: TableSpec, num_buckets: int) -> DataFrame:
    """Add the ``key_part`` column if the table is hash-partitioned. Each bucket maps to one hash partition."""
    return (
        df.withColumn(
            KEY_PART, bucket_id(spec, spec.hash_by, num_buckets) % MAX_KEY_PARTS
        )
        if spec.hash_by
        else df
    )


def apply_layout(df: DataFrame, spec: TableSpec, num_buckets: int = 1) -> DataFrame:
    """Select the table's columns, cluster rows by partition or bucket, and sort them if the spec requires it.

    Rebalancing coalesces small partitions into one task and splits skewed ones across many. Missing generated
    IDs are assigned after the shuffle, in the task that writes the file, so a task retry cannot produce
    duplicates. These IDs are unique within one write, but are neither consecutive nor stable across runs.
    """
    missing_id_columns = [name for name in spec.generated if name not in df.columns]
    df = with_key_part(
        df.select([name for name in spec.names if name not in missing_id_columns]),
        spec,
        num_buckets,
    )
    if spec.bucket_by:
        df = df.withColumn("_bucket", bucket_id(spec, spec.bucket_by, num_buckets))
        df = df.hint("rebalance", *spec.partition_by, "_bucket")
    elif spec.sort_by:
        df = df.orderBy(*partition_columns(spec), *spec.sort_by)
    elif spec.gather and spec.gather_by_day:
        # Spark splits partitions by compressed size, but the writer's sort can need over ten times that much space.
        df = df.withColumn("_day", F.col(spec.gather_by_day).cast("date"))
        df = df.hint("rebalance", *partition_columns(spec), "_day")
    elif partition_columns(spec) and spec.gather:
        df = df.hint("rebalance", *partition_columns(spec))
    names = dict.fromkeys([*spec.names, *partition_columns(spec)])
    return df.select(
        [
            (
                F.monotonically_increasing_id().alias(name)
                if name in missing_id_columns
                else name
            )
            for name in names
        ]
    )


def merge_by_key(
    target_df: DataFrame,
    keys_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    spec: TableSpec,
    num_buckets: int,
) -> DataFrame:
    """Apply ``transform`` and the table layout to rows matching ``keys_df``, then union with the unmatched rows.

    Unmatched rows already have the layout. If the keys are small enough to broadcast, those rows aren't shuffled.
    """
    source_keys = keys_df.toDF(*[f"_offered_{name}" for name in keys_df.columns])
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_offered_{name}")) for name in keys_df.columns
    )
    matched_df, unmatched_df = (
        target_df.join(source_keys, join_condition, how)
        for how in ("left_semi", "left_anti")
    )
    return apply_layout(transform(matched_df), spec, num_buckets).unionByName(
        with_key_part(unmatched_df, spec, num_buckets)
    )


def partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column. There is one per partition folder, so the result is small."""
    return [row[0] for row in df.select(column).distinct().collect()]


def partition_filter(column: str, values: Sequence) -> Column:
    """Build a predicate that prunes a scan to the given partitions; ``None`` matches the null partition."""
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.col(column).isNull() if None in values else in_values
