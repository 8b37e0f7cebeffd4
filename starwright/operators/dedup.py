"""Deduplication and top-N selection per key. Rows are reduced map-side, so hot keys shuffle little data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order`` with nulls first.

    Ties are broken by the remaining columns, so the result is deterministic regardless of partitioning.
    """
    return _extreme_per_key(df, key_cols, order, F.min)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order``; see :func:`first_per_key`."""
    return _extreme_per_key(df, key_cols, order, F.max)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the first ``size`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit within each task before the shuffle, so groups can be arbitrarily large.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= size)


def _extreme_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = [
        name for name in dict.fromkeys([*order, *df.columns]) if name not in key_cols
    ]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_fn(F.struct(*sort_cols)).alias("_chosen")
    )
    return deduplicated.select(*key_cols, "_chosen.*").select(df.columns)
