"""Listening activity reports by song, artist, time and session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.datasets import read_raw, read_raw_tables
from starwright.functions.numbers import parse_id, sum_or_zero
from starwright.functions.times import month_start, utc_date, utc_time, week_start
from starwright.operators.dedup import top_per_group
from starwright.operators.joins import skew_join
from starwright.operators.reshape import project, filter_not_null
from starwright.operators.sql import run_sql
from starwright.plans.star.events import filter_artist_plays, is_play, filter_plays

PLAYS_BY_DECADE = """
    WITH releases AS (
        SELECT title, artist_name, min(year) AS year
        FROM songs
        WHERE year > 0
        GROUP BY title, artist_name
    )
    SELECT year - year % 10 AS decade, count(*) AS plays, count(DISTINCT session_id) AS sessions
    FROM events
    -- The hash adds no condition; it gives the join its own shuffle, in which Spark can split a hit song.
    JOIN releases ON song = title AND artist = artist_name AND xxhash64(song) = xxhash64(title)
    WHERE page = 'NextSong' AND level = :level
    GROUP BY decade
"""


def sql_report_over_views(
    spark: SparkSession, data_dir: str, level: str = "paid"
) -> DataFrame:
    """Count plays and sessions for one subscription level by the song's first release decade, using Spark SQL."""
    events, songs = read_raw_tables(
        spark, data_dir, "activity_log", "song_catalog"
    ).values()
    return run_sql(
        spark, PLAYS_BY_DECADE, {"events": events, "songs": songs}, {"level": level}
    )


def top_songs_by_month(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return each month's most played catalog songs. Duplicate events are counted once."""
    events, catalog = read_raw_tables(
        spark, data_dir, "activity_log", "song_catalog"
    ).values()
    song_key = ["title", "artist_name"]
    plays = project(
        filter_plays(events)
        .select("session_id", "item_in_session", "ts", "user_id", "artist", "song")
        .distinct(),
        month=month_start(utc_date(F.col("ts"))),
        title="song",
        artist_name="artist",
        listener=parse_id(F.col("user_id")),
    )
    counts = plays.groupBy("month", *song_key).agg(
        F.count("*").alias("plays"), F.count_distinct("listener").alias("listeners")
    )
    song_ids = (
        filter_not_null(catalog, "song_id")
        .groupBy(*song_key)
        .agg(F.min("song_id").alias("song_id"))
    )
    top_songs = top_per_group(
        counts.join(song_ids, song_key), ["month"], [F.desc("plays"), *song_key], size
    )
    return top_songs.select(
        "month", "position", "song_id", *song_key, "plays", "listeners"
    )


def artist_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's weekly plays with the previous week's plays, running total and share of the weekly total."""
    plays = filter_artist_plays(read_raw(spark, data_dir, "activity_log")).select(
        "session_id", "item_in_session", "ts", "artist"
    )
    week = week_start(utc_date(F.col("ts"))).alias("week_start")
    counts = plays.distinct().groupBy("artist", week).agg(F.count("*").alias("plays"))
    week_totals = counts.groupBy("week_start").agg(F.sum("plays").alias("week_plays"))
    artist_window = Window.partitionBy("artist").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(artist_window)) == 7
    )
    return project(
        skew_join(counts, week_totals, ["week_start"]),
        artist="artist",
        week_start="week_start",
        plays="plays",
        previous_plays=F.when(
            is_consecutive_week, F.lag("plays").over(artist_window)
        ).otherwise(0),
        running_plays=F.sum("plays").over(artist_window),
        week_share=F.col("plays") / F.col("week_plays"),
    )


def listening_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, listeners and seconds by weekday (Monday is 0), hour and level, with all subtotals.

    ``totalled`` is the grouping ID bitmask: 4, 2 and 1 mark totals over weekday, hour and level. Plays are
    pre-aggregated to one row per listener and cell, so the cube's eightfold expansion applies to fewer rows.
    """
    dimensions = ["weekday", "hour", "level"]
    plays = project(
        filter_plays(read_raw(spark, data_dir, "activity_log")),
        weekday=F.weekday(utc_date(F.col("ts"))),
        hour=F.hour(utc_time(F.col("ts"))),
        level="level",
        user_id="user_id",
        length="length",
    )
    per_listener = plays.groupBy(*dimensions, "user_id").agg(
        F.count("*").alias("plays"), F.sum("length").alias("seconds")
    )
    cube = per_listener.withColumn("user_id", parse_id(F.col("user_id"))).cube(
        *dimensions
    )
    return cube.agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.sum("plays").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum("seconds").alias("seconds"),
    ).select("totalled", *dimensions, "plays", "listeners", "seconds")


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each app session: user, start and end times, event and play totals, and entry and exit pages."""
    dedup_cols = ["session_id", "item_in_session", "ts", "page", "user_id", "length"]
    sort_key = F.struct("item_in_session", "ts", "page")
    return (
        read_raw(spark, data_dir, "activity_log")
        .select(dedup_cols)
        .distinct()
        .groupBy("session_id")
        .agg(
            F.min(parse_id(F.col("user_id"))).alias("user_id"),
            utc_time(F.min("ts")).alias("started"),
            utc_time(F.max("ts")).alias("ended"),
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            sum_or_zero(F.when(is_play(), F.col("length"))).alias("play_seconds"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )
