"""Diagnostics for plays that match no catalog song, or more than one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.datasets import read_raw, read_raw_tables
from starwright.functions.numbers import sum_or_zero
from starwright.functions.text import normalize_text, is_non_empty
from starwright.operators.dedup import first_per_key
from starwright.operators.fuzzy import edit_distance_join
from starwright.operators.graph import connected_components
from starwright.operators.joins import skew_join, first_match_join
from starwright.operators.reshape import all_of, project, union_all, filter_not_null
from starwright.plans.star.events import filter_artist_plays, filter_plays
from starwright.plans.star.facts import (
    TITLE_JOIN_KEY,
    TITLE_LENGTH_JOIN_KEY,
    build_song_lookup,
)
from starwright.scratch import materialize


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays with zero, one or multiple song matches, and the resulting join rows, for each matching rule.

    Both tables are pre-aggregated once by title, artist and length; each rule only re-aggregates those counts.
    """
    events, catalog = read_raw_tables(
        spark, data_dir, "activity_log", "song_catalog"
    ).values()
    tagged_keys = union_all(
        df.select(*TITLE_LENGTH_JOIN_KEY, F.lit(is_play).alias("is_play"))
        for df, is_play in (
            (filter_plays(events), True),
            (build_song_lookup(catalog), False),
        )
    )
    counts = tagged_keys.groupBy(*TITLE_LENGTH_JOIN_KEY).agg(
        F.count_if("is_play").alias("plays"),
        F.count_if(~F.col("is_play")).alias("songs"),
    )

    def summarize_rule(
        rule: str, key_counts: DataFrame, join_key: tuple[str, ...]
    ) -> DataFrame:
        per_key = key_counts.groupBy(*join_key).agg(
            F.sum("plays").alias("plays"), F.sum("songs").alias("songs")
        )
        matches = F.when(
            all_of(F.col(name).isNotNull() for name in join_key), F.col("songs")
        ).otherwise(0)
        return project(
            per_key,
            rule=F.lit(rule),
            plays=sum_or_zero("plays"),
            unmatched=sum_or_zero(F.when(matches == 0, F.col("plays"))),
            matched_once=sum_or_zero(F.when(matches == 1, F.col("plays"))),
            matched_many=sum_or_zero(F.when(matches > 1, F.col("plays"))),
            joined_rows=sum_or_zero(matches * F.col("plays")),
        )

    return union_all(
        [
            summarize_rule("title_artist", counts, TITLE_JOIN_KEY),
            summarize_rule("exact_duration", counts, TITLE_LENGTH_JOIN_KEY),
            summarize_rule(
                "rounded_duration",
                counts.withColumn("length", F.round("length")),
                TITLE_LENGTH_JOIN_KEY,
            ),
        ]
    )


def unmatched_play_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """List played titles missing from the catalog, with the closest fuzzy match by the same artist, if any.

    Suggestions are at most ``max_distance`` edits away. Case and surrounding spaces are ignored, so a title that
    differs only in those has distance 0.
    """
    events, catalog = read_raw_tables(
        spark, data_dir, "activity_log", "song_catalog"
    ).values()
    play_counts = (
        filter_artist_plays(events)
        .filter(is_non_empty(F.col("song")))
        .groupBy("artist", "song")
        .agg(F.count("*").alias("plays"))
    )
    unmatched = play_counts.join(
        build_song_lookup(catalog), ["artist", "song"], "left_anti"
    )
    unmatched = materialize(
        unmatched.withColumns(
            {
                "scope": normalize_text(F.col("artist")),
                "query": normalize_text(F.col("song")),
            }
        ),
        "missed",
    )

    titles = project(
        filter_not_null(catalog, "song_id", "title"),
        scope=normalize_text(F.col("artist_name")),
        candidate=normalize_text(F.col("title")),
        suggested_song_id="song_id",
        suggested_title="title",
    )
    suggestion_cols = ["suggested_song_id", "suggested_title"]
    matches = edit_distance_join(
        unmatched.select("scope", "query"),
        titles.select("scope", "candidate"),
        max_distance,
    )
    candidates = skew_join(
        matches,
        first_per_key(titles, ["scope", "candidate"], suggestion_cols),
        ["scope", "candidate"],
    )
    suggestions = first_match_join(
        unmatched, candidates, ["scope", "query"], ["distance", *suggestion_cols]
    )
    return suggestions.select("artist", "song", "plays", *suggestion_cols, "distance")


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs into connected components linked by shared names.

    Plays identify an artist only by name, so they cannot distinguish IDs that share one.
    """
    catalog = read_raw(spark, data_dir, "song_catalog").filter(
        is_non_empty(F.trim("artist_id"))
    )
    artist_names = project(
        catalog, artist_id="artist_id", name=normalize_text(F.col("artist_name"))
    ).filter(is_non_empty(F.col("name")))
    # Linking each ID to the minimum ID for its name gives the same components as linking every pair.
    min_ids = artist_names.groupBy("name").agg(F.min("artist_id").alias("first_id"))
    roots = connected_components(
        skew_join(artist_names, min_ids, ["name"]).drop("name")
    ).toDF("artist_id", "root")

    group_sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = catalog.select("artist_id").distinct().join(roots, "artist_id", "left")
    grouped = skew_join(
        members.withColumn("group_id", F.coalesce("root", "artist_id")),
        group_sizes,
        ["group_id"],
        "left",
    )
    return grouped.select("artist_id", "group_id", "group_size").fillna(
        {"group_size": 1}
    )
