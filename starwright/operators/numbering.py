"""Consecutive row numbering that avoids moving a whole DataFrame or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.numbers import floor_div
from starwright.scratch import materialize

# monotonically_increasing_id() stores the row offset in these low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame,
    output_col: str,
    first: int = 1,
    order: Sequence[str] = (),
    only: Column | None = None,
) -> DataFrame:
    """Add consecutive IDs starting at ``first``, in ascending ``order`` or in arbitrary order if none is given.

    Rows are materialized to a scratch table with their offset within the partition. Each ID is derived from that
    offset plus the row count of all preceding partitions, so IDs are stable across task retries. The input is not
    shuffled unless ``order`` is set. Rows for which ``only`` is false are kept with a null ID.
    """
    if order:
        # Use the source partition as the last sort key to spread tied rows across range partitions and avoid skew.
        df = (
            df.withColumn("_source", F.spark_partition_id())
            .orderBy(*order, "_source")
            .drop("_source")
        )
    if only is not None:
        df = df.sortWithinPartitions(only.desc(), *order)
    is_numbered = F.lit(True) if only is None else only
    indexed_df = materialize(
        df.withColumn("_place", F.monotonically_increasing_id()), "numbering"
    )
    indexed_df = indexed_df.withColumn(
        "_task", F.shiftright("_place", _ROW_OFFSET_BITS)
    )

    # There is only one row per partition, so the global window and the broadcast stay small.
    partition_counts = indexed_df.filter(is_numbered).groupBy("_task").count()
    offsets = partition_counts.select(
        "_task",
        (F.sum("count").over(Window.orderBy("_task")) - F.col("count")).alias(
            "_before"
        ),
    )
    row_id = F.when(
        is_numbered,
        first + F.col("_before") + F.col("_place") % (1 << _ROW_OFFSET_BITS),
    )
    return indexed_df.join(F.broadcast(offsets), "_task", "left").select(
        row_id.alias(output_col), *df.columns
    )


def number_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str,
    span: int = 4096,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by an integer column that is unique within the group.

    Rows are ranked within buckets of ``span`` consecutive values, so the group-level window only has to
    sum the bucket counts.
    """
    bucket_keys = [*group_cols, "_stretch"]
    df = df.withColumn("_stretch", floor_div(F.col(order_col), span))
    bucket_counts = df.groupBy(*bucket_keys).agg(F.count("*").alias("_size"))
    bucket_offset = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_stretch")
    ) - F.col("_size")
    joined_df = df.join(
        bucket_counts.select(*bucket_keys, bucket_offset.alias("_before")), bucket_keys
    )
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(order_col)
    )
    return joined_df.withColumn(output_col, row_number).drop("_stretch", "_before")
