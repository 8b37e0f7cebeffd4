"""Four strategies for building songplay fact rows from play events.

Each accepts ``hits``, the salts for hot keys (heavily played titles). If omitted, a scan of the plays computes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.codes import hash_key
from starwright.functions.numbers import parse_id
from starwright.functions.times import SECOND, utc_time
from starwright.operators.dedup import first_per_key
from starwright.operators.joins import Salts, skew_join, hot_key_salts
from starwright.operators.reshape import project, filter_not_null
from starwright.plans.star.events import filter_plays
from starwright.plans.star.tables import SONGPLAYS

TITLE_JOIN_KEY = ("song", "artist")
TITLE_LENGTH_JOIN_KEY = (*TITLE_JOIN_KEY, "length")

_FACT_COLUMNS = SONGPLAYS.names[1:]
_COPIED_COLUMNS = ("level", "session_id", "item_in_session", "location", "user_agent")
EVENT_COLUMNS = ("page", "ts", "user_id", *_COPIED_COLUMNS, *TITLE_LENGTH_JOIN_KEY)


def build_song_lookup(catalog: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the catalogue's join key (renamed to match the event log), its ids and any ``extra_columns``."""
    renamed = catalog.withColumnsRenamed(
        {"title": "song", "artist_name": "artist", "duration": "length"}
    )
    return renamed.select(
        *TITLE_LENGTH_JOIN_KEY, "song_id", "artist_id", *extra_columns
    )


def build_best_match_plays(
    events: DataFrame, songs: DataFrame, artists: DataFrame, hits: Salts | None = None
) -> DataFrame:
    """Return exactly one row per play, with the lowest song id matching on title, artist name and length, if any."""
    catalog = skew_join(
        songs,
        project(artists, artist_id="artist_id", artist_name="name"),
        ["artist_id"],
    )
    deduped_songs = first_per_key(
        build_song_lookup(catalog), TITLE_LENGTH_JOIN_KEY, ["song_id"]
    )
    return join_songs(
        _project_plays(events), deduped_songs, TITLE_LENGTH_JOIN_KEY, "left", hits
    ).select(_FACT_COLUMNS)


def build_matched_plays(
    events: DataFrame, catalog: DataFrame, hits: Salts | None = None
) -> DataFrame:
    """Join plays to the catalogue on title and artist, returning one row per match. Unmatched plays are dropped."""
    songs = build_song_lookup(catalog).drop("length")
    return join_songs(_project_plays(events), songs, TITLE_JOIN_KEY, hits=hits).select(
        _FACT_COLUMNS
    )


def build_distinct_matched_plays(
    events: DataFrame, catalog: DataFrame, hits: Salts | None = None
) -> DataFrame:
    """Like :func:`build_matched_plays`, but with timestamps at second precision and duplicates removed.

    Songs are deduplicated before the join to avoid fan-out.
    """
    songs = build_song_lookup(catalog).drop("length").distinct()
    return (
        join_songs(_project_plays(events, SECOND), songs, TITLE_JOIN_KEY, hits=hits)
        .select(_FACT_COLUMNS)
        .distinct()
    )


def build_hashed_plays(
    events: DataFrame, catalog: DataFrame, hits: Salts | None = None
) -> DataFrame:
    """Left join plays that have a user id to songs on title, artist and length rounded to whole seconds.

    The surrogate key is a hash of the play's content, so it is stable across runs.
    """
    rounded_length = {"length": F.round("length")}
    plays = filter_not_null(_project_plays(events, SECOND), "user_id").withColumns(
        rounded_length
    )
    facts = join_songs(
        plays,
        build_song_lookup(catalog).withColumns(rounded_length),
        TITLE_LENGTH_JOIN_KEY,
        "left",
        hits,
    )
    songplay_id = hash_key(
        *map(F.col, ("session_id", "start_time", "item_in_session", "song_id"))
    )
    return facts.select(songplay_id.alias("songplay_id"), *_FACT_COLUMNS)


def join_songs(
    plays: DataFrame,
    songs: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hits: Salts | None = None,
) -> DataFrame:
    """Join plays to songs, salting hot keys to spread their rows across tasks."""
    hits = (
        hot_key_salts(filter_not_null(plays, *TITLE_JOIN_KEY).select(*TITLE_JOIN_KEY))
        if hits is None
        else hits
    )
    return skew_join(plays, songs, on, how, hits, salted_by=TITLE_JOIN_KEY)


def with_partition_columns(facts: DataFrame) -> DataFrame:
    """Add the ``month`` and ``year`` partition columns."""
    day = F.col("start_time").cast("date")
    return facts.withColumns({"month": F.month(day), "year": F.year(day)})


def _project_plays(events: DataFrame, precision: int = 1) -> DataFrame:
    """Filter events to plays and select their fact columns and the song join key."""
    return filter_plays(events).select(
        utc_time(F.col("ts"), precision).alias("start_time"),
        parse_id(F.col("user_id")).alias("user_id"),
        *_COPIED_COLUMNS,
        *TITLE_LENGTH_JOIN_KEY,
    )
