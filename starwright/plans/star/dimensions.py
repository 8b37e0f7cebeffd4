"""Extract dimension rows from the source data. Each load decides how to resolve duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.times import (
    HOUR,
    WeekdayStyle,
    calendar_parts,
    utc_time,
    weekday,
)
from starwright.operators.ordered import find_value_runs
from starwright.operators.reshape import project, filter_not_null
from starwright.plans.star.events import filter_listener_plays, filter_plays
from starwright.plans.star.tables import ARTISTS, SONGS, USERS


def rename_artist_columns(catalog: DataFrame) -> DataFrame:
    """Rename the catalogue's artist columns to match the artists table."""
    return catalog.withColumnsRenamed(
        {f"artist_{name}": name for name in ARTISTS.names[1:]}
    )


def distinct_songs(catalog: DataFrame) -> DataFrame:
    """Return distinct song rows. A ``song_id`` repeats if its source files have conflicting values."""
    return catalog.select(SONGS.names).distinct()


def distinct_artists(catalog: DataFrame) -> DataFrame:
    """Return distinct artist rows. An ``artist_id`` repeats if it has multiple names or locations."""
    return rename_artist_columns(catalog).select(ARTISTS.names).distinct()


def distinct_users(events: DataFrame) -> DataFrame:
    """Return distinct user rows from play events. A ``user_id`` repeats if it has multiple names or levels."""
    return filter_listener_plays(events).select(USERS.names).distinct()


def extract_play_times(events: DataFrame) -> DataFrame:
    """Return the ``start_time`` of every play, including plays without a valid user."""
    return project(filter_plays(events), start_time=utc_time(F.col("ts")))


def build_time_dimension(times: DataFrame, style: WeekdayStyle) -> DataFrame:
    """Return each distinct ``start_time`` with its calendar attributes."""
    time = F.col("start_time")
    return (
        times.select("start_time")
        .distinct()
        .withColumns({**calendar_parts(time), "weekday": weekday(time, style)})
    )


def build_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user levels, with one version per run of consecutive plays at the same level."""
    tiebreak_cols = ["session_id", "item_in_session"]
    levels = (
        filter_not_null(filter_listener_plays(events), "level")
        .select("user_id", "ts", *tiebreak_cols, "level")
        .distinct()
    )
    return project(
        find_value_runs(levels, "user_id", "level", "ts", tiebreak_cols, span=HOUR),
        user_id="user_id",
        version="run",
        level="level",
        valid_from=utc_time(F.col("start")),
        valid_to=utc_time(F.col("next_start")),
        is_current=F.col("next_start").isNull(),
        plays="length",
    )


def summarize_artists(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return song count, year range and total duration per artist. Tables bucketed by artist avoid a shuffle."""
    known_year = F.when(F.col("year") > 0, F.col("year"))
    artist_stats = songs.groupBy("artist_id").agg(
        F.count("*").alias("songs"),
        F.min(known_year).alias("first_year"),
        F.max(known_year).alias("last_year"),
        F.sum("duration").alias("total_seconds"),
    )
    return (
        artists.select("artist_id", "name")
        .join(artist_stats, "artist_id", "left")
        .fillna({"songs": 0})
    )
