"""Filters for play events and valid users, shared by every job that reads the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.numbers import is_id
from starwright.functions.text import is_non_empty

PLAY_PAGE = "NextSong"

# Deterministic sort order for a user's plays: timestamp first, with the remaining columns as tiebreakers.
PLAY_ORDER = (
    "ts",
    "session_id",
    "item_in_session",
    "first_name",
    "last_name",
    "gender",
    "level",
)


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def filter_plays(events: DataFrame) -> DataFrame:
    return events.filter(is_play())


def filter_valid_users(events: DataFrame) -> DataFrame:
    """Keep events with a valid ``user_id`` and cast it to bigint."""
    return events.filter(is_id(F.col("user_id"))).withColumn(
        "user_id", F.col("user_id").try_cast("bigint")
    )


def filter_listener_plays(events: DataFrame) -> DataFrame:
    """Keep plays with a valid ``user_id`` and cast it to bigint."""
    return filter_valid_users(filter_plays(events))


def filter_artist_plays(events: DataFrame) -> DataFrame:
    """Keep plays with a non-empty artist."""
    return filter_plays(events).filter(is_non_empty(F.col("artist")))
