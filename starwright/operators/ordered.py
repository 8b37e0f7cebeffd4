"""Order-dependent operators for groups that may be too large for a single task.

A window over a whole group would sort all its rows in one partition. These operators split each group into
range buckets, process each bucket separately, and merge the results using one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.numbers import floor_div
from starwright.operators.joins import skew_join
from starwright.operators.reshape import project, union_all
from starwright.scratch import materialize

MAX_BROADCAST_KEYS = 100_000


def find_value_runs(
    df: DataFrame,
    key_col: str,
    value_col: str,
    time_col: str,
    tiebreak_cols: Sequence[str],
    span: int,
) -> DataFrame:
    """Find the maximal runs of consecutive rows with the same value for each key (gaps and islands).

    Rows are ordered by the integer ``time_col``, then ``tiebreak_cols``. Each bucket covers ``span`` time units.
    Returns the key, ``run`` (1-based), the value, ``start``, ``next_start`` (null for the last run) and ``length``.
    """
    bucketed_df = df.withColumn("_stretch", floor_div(F.col(time_col), span))
    partial_runs = materialize(
        _find_partial_runs(bucketed_df, key_col, value_col, [time_col, *tiebreak_cols]),
        "runs",
    )
    next_start = F.when(
        F.col("_piece") == F.col("_pieces"), F.col("_next_stretch")
    ).otherwise(F.col("_next"))
    return (
        partial_runs.join(
            _compute_bucket_boundaries(partial_runs, key_col, value_col),
            [key_col, "_stretch"],
        )
        .groupBy(
            key_col, (F.col("_runs_before") + F.col("_piece")).alias("run"), value_col
        )
        .agg(
            F.min("start").alias("start"),
            F.max_by(next_start, "_stretch").alias("next_start"),
            F.sum("length").alias("length"),
        )
    )


def _find_partial_runs(
    df: DataFrame, key_col: str, value_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Find the runs within each bucket, numbered by ``_piece``, along with the start time of the next run."""
    time_col = order_cols[0]
    bucket_window = Window.partitionBy(key_col, "_stretch").orderBy(
        *order_cols, value_col
    )
    is_run_start = (F.row_number().over(bucket_window) == 1) | ~F.lag(value_col).over(
        bucket_window
    ).eqNullSafe(F.col(value_col))
    return (
        df.withColumns(
            {"_changes": is_run_start, "_next": F.lead(time_col).over(bucket_window)}
        )
        .withColumn(
            "_piece",
            F.count_if("_changes").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(key_col, "_stretch", "_piece", value_col)
        .agg(
            F.min(time_col).alias("start"),
            F.max("_next").alias("_next"),
            F.count("*").alias("length"),
        )
    )


def _compute_bucket_boundaries(
    partial_runs: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Compute each bucket's run offset (runs ended before its first partial run) and the next bucket's start time."""
    summaries = partial_runs.groupBy(key_col, "_stretch").agg(
        F.max("_piece").alias("_pieces"),
        F.min_by(value_col, "_piece").alias("_opening"),
        F.max_by(value_col, "_piece").alias("_closing"),
        F.min("start").alias("_from"),
    )
    key_window = Window.partitionBy(key_col).orderBy("_stretch")
    continues_run = (F.row_number().over(key_window) > 1) & F.lag("_closing").over(
        key_window
    ).eqNullSafe(F.col("_opening"))
    return summaries.withColumn(
        "_new_runs", F.col("_pieces") - continues_run.cast("int")
    ).select(
        key_col,
        "_stretch",
        "_pieces",
        (F.sum("_new_runs").over(key_window) - F.col("_pieces")).alias("_runs_before"),
        F.lead("_from").over(key_window).alias("_next_stretch"),
    )


def find_value_changes(
    df: DataFrame,
    key_col: str,
    position_col: str,
    value_col: str,
    hot_key_threshold: int = 100_000,
    span: int = 4096,
) -> DataFrame:
    """Return ``(earlier, later)`` for each change in a key's non-null values, ordered by position and then value.

    Keys with up to ``hot_key_threshold`` rows use a single window. Only larger keys incur the bucketing overhead.
    """
    df = df.select(key_col, position_col, value_col)
    hot_keys = materialize(
        df.groupBy(key_col)
        .count()
        .filter(F.col("count") > hot_key_threshold)
        .select(key_col),
        "long_keys",
    )
    hot_key_count = hot_keys.count()
    if hot_key_count <= MAX_BROADCAST_KEYS:
        hot_keys = F.broadcast(hot_keys)
    regular_df, skewed_df = (
        skew_join(df, hot_keys, [key_col], how) for how in ("left_anti", "left_semi")
    )

    previous_value = F.lag(value_col).over(
        Window.partitionBy(key_col).orderBy(position_col, value_col)
    )
    pairs = [project(regular_df, earlier=previous_value, later=value_col)]
    if hot_key_count:
        pairs += _iter_adjacent_pairs(
            skewed_df.distinct(), key_col, position_col, value_col, span
        )
    return union_all(pairs).filter(F.col("earlier") != F.col("later"))


def _iter_adjacent_pairs(
    df: DataFrame, key_col: str, position_col: str, value_col: str, span: int
) -> Iterator[DataFrame]:
    """Yield adjacent value pairs within a position, then between positions in a bucket, then between buckets."""
    boundaries = df.select(
        key_col,
        floor_div(F.col(position_col), span).alias("_stretch"),
        position_col,
        F.col(value_col).alias("_first"),
        F.col(value_col).alias("_last"),
    )
    hierarchy_cols = [key_col, "_stretch", position_col, "_first"]
    for depth in (3, 2, 1):
        group_cols = hierarchy_cols[:depth]
        order_col = hierarchy_cols[depth]
        boundaries = boundaries.repartition(*group_cols)
        previous_value = F.lag("_last").over(
            Window.partitionBy(*group_cols).orderBy(order_col)
        )
        yield project(boundaries, earlier=previous_value, later="_first")
        boundaries = boundaries.groupBy(*group_cols).agg(
            F.min_by("_first", order_col).alias("_first"),
            F.max_by("_last", order_col).alias("_last"),
        )


def build_partial_intervals(
    df: DataFrame, key_col: str, time_col: str, gap: int
) -> DataFrame:
    """Return ``(key, start, end, size)`` per time bucket of width ``gap``, whose rows always share one interval."""
    return (
        df.groupBy(key_col, floor_div(F.col(time_col), gap).alias("_stretch"))
        .agg(
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            F.count("*").alias("size"),
        )
        .drop("_stretch")
    )


def merge_intervals(intervals: DataFrame, key_col: str, gap: int) -> DataFrame:
    """Merge ``(key, start, end, size)`` intervals that are at most ``gap`` apart, summing their sizes.

    When the input is previously merged intervals plus the output of :func:`build_partial_intervals`, each key has
    at most about one row per ``gap`` time units, regardless of its event count.
    """
    key_window = Window.partitionBy(key_col).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_after_gap", F.col("start") - previous_max_end > gap)
        .withColumn("_spell", F.count_if("_after_gap").over(key_window))
        .groupBy(key_col, "_spell")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("size").alias("size"),
        )
        .drop("_spell")
    )


def with_median_bounds(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add a ``middle`` column with the row's value if it is the group's lower or upper median, otherwise null.

    The mean of ``middle`` is the exact median. ``histogram`` has one row per group and value, so the
    window covers distinct values rather than raw rows. Null values are ignored.
    """
    non_null_weight = F.when(F.col(value_col).isNotNull(), F.col(weight_col))
    cumulative = F.sum(non_null_weight).over(
        Window.partitionBy(*group_cols).orderBy(value_col)
    )
    total = F.sum(non_null_weight).over(Window.partitionBy(*group_cols))
    return histogram.withColumn(
        "middle",
        F.when(
            total.between(2 * (cumulative - non_null_weight), 2 * cumulative),
            F.col(value_col),
        ),
    )
