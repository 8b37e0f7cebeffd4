"""Approximate reports built on fixed-size sketches, for when exact results would require shuffling every row."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.analytics.visitors import stay_days
from starwright.datasets import read_raw
from starwright.functions.text import is_non_empty
from starwright.functions.times import month_start, utc_date
from starwright.operators.reshape import project, filter_not_null
from starwright.plans.star.events import filter_artist_plays, filter_valid_users
from starwright.sinks.folders import write_table
from starwright.specs import TableSpec

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MERGE_TASKS = 256

LISTENER_SUMMARIES = TableSpec(
    "listener_summaries",
    {"artist": "string", "month": "date", "plays": "bigint", "listeners": "binary"},
    key=("artist", "month"),
    partition_by=("month",),
)


def build_listener_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of listeners per artist and month."""
    return (
        filter_valid_users(filter_artist_plays(events))
        .groupBy("artist", month_start(utc_date(F.col("ts"))).alias("month"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("user_id", HLL_PRECISION).alias("listeners"),
        )
    )


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist from the sketches. Filter them by ``month`` for a shorter period."""
    return sketches.groupBy("artist").agg(
        F.sum("plays").alias("plays"),
        F.count("*").cast("int").alias("months"),
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners_estimate"),
    )


def approx_artist_listeners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each artist's exact play count and estimated listeners, storing monthly sketches under ``output``."""
    sketches = build_listener_sketches(read_raw(spark, data_dir, "activity_log"))
    return estimate_listeners(write_table(LISTENER_SUMMARIES, sketches, output))


def approx_heavy_songs(
    spark: SparkSession, data_dir: str, share: float = 1 / 500
) -> DataFrame:
    """Find heavy hitters in one pass: every song with at least ``share`` of all plays and none below half of that.

    Each task keeps one frequent-items sketch of ``20 / share`` songs, with a count error below ``share / 5``
    of the plays. Sketches are merged in two stages, so no single task receives a sketch from every other task.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    plays = filter_artist_plays(read_raw(spark, data_dir, "activity_log")).filter(
        is_non_empty(F.col("song"))
    )
    # The sketch counts scalar values, so prefix the key with the artist name's length to split it again later.
    song_key = F.concat_ws(":", F.length("artist"), F.concat("artist", "song"))
    sketch = F.call_function(
        "approx_top_k_accumulate", song_key, F.lit(max_items_tracked)
    )
    buckets = plays.withColumn("lane", F.spark_partition_id() % _MERGE_TASKS).groupBy(
        "lane"
    )
    sketches = buckets.agg(sketch.alias("sketch"), F.count("*").alias("plays"))
    # Spark fails when merging zero sketches. Grouping by a constant key skips the merge in tasks with no input.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("plays").alias("plays"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    heavy_hitters = merged.select("plays", F.inline(top_items)).filter(
        F.col("count") >= 0.75 * share * F.col("plays")
    )
    parts = F.split("item", ":", 2)
    artist_length = parts[0].cast("int")
    artist_and_title = parts[1]
    return project(
        heavy_hitters,
        artist=F.left(artist_and_title, artist_length),
        song=F.substr(artist_and_title, artist_length + 1),
        plays_estimate="count",
    )


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 length of stay per port of entry, within a relative rank error of 1/10,000."""
    stays = project(
        filter_not_null(read_raw(spark, data_dir, "arrivals"), "i94port"),
        port_code="i94port",
        stay=stay_days(),
    )
    percentiles = F.percentile_approx(
        "stay", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        stays.filter(F.col("stay") >= 0)
        .groupBy("port_code")
        .agg(
            F.count("*").alias("stays"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
