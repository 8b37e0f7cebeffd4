"""Load the star schema from bulk-loaded staging tables, keeping only plays with user, song and artist ids."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.concurrency import run_concurrently
from starwright.functions.times import WeekdayStyle
from starwright.operators.conform import with_reason
from starwright.operators.loads import LoadMode, insert_new, load_dimension, next_id
from starwright.operators.numbering import number_rows
from starwright.operators.reshape import split_by, filter_not_null
from starwright.plans.star import dimensions, facts, tables
from starwright.plans.star.inputs import (
    STAGING_EVENTS,
    STAGING_SONGS,
    Delivery,
    JsonPaths,
    stage_inputs,
)
from starwright.sinks import Namespace
from starwright.sinks.quarantine import set_aside

SONGPLAYS = replace(tables.SONGPLAYS, required=("user_id", "song_id", "artist_id"))
TIME = replace(tables.TEXT_WEEKDAY_TIME, sort_by=("start_time",))
STAR = (SONGPLAYS, tables.USERS, tables.SONGS_BY_ARTIST, tables.ARTISTS_BY_ID, TIME)
TABLES = (STAGING_EVENTS, STAGING_SONGS, *STAR)


def reset(spark: SparkSession, output: str, database: str = "star_warehouse") -> None:
    """Drop and recreate the two staging tables and the five star schema tables."""
    Namespace(spark, database, output).reset(TABLES)


def load(
    spark: SparkSession,
    song_data: str,
    log_data: str,
    output: str,
    database: str = "star_warehouse",
    paths: JsonPaths = JsonPaths(),
) -> dict[str, DataFrame]:
    """Stage the song and log JSON folders using ``paths``, load them into the star schema and return its tables.

    Unreadable lines and files, and matched plays missing a user, song or artist id, are quarantined with a
    rejection reason under ``output/rejected``.
    """
    namespace = Namespace(spark, database, output)
    namespace.create(TABLES)
    songplays, users, songs, artists, time = map(namespace.table, STAR)
    inputs = stage_inputs(
        namespace, Delivery.at(spark, song_data), Delivery.at(spark, log_data), paths
    )
    catalog = inputs.songs.accepted
    events = inputs.events.accepted

    def load_facts_then_time() -> None:
        first_id = next_id(songplays, first_id=0)
        is_valid = F.col("reason").isNull()
        matched = with_reason(
            facts.build_distinct_matched_plays(events, catalog, inputs.hits()),
            SONGPLAYS,
        )
        accepted, rejected = split_by(
            number_rows(matched, "songplay_id", first_id, only=is_valid), is_valid
        )
        write_rejected = partial(
            set_aside, rejected.drop("songplay_id"), f"{output}/rejected/songplays"
        )
        run_concurrently(spark, [write_rejected, partial(songplays.append, accepted)])
        appended = songplays.read().filter(F.col("songplay_id") >= first_id)
        insert_new(
            time, dimensions.build_time_dimension(appended, WeekdayStyle.SUNDAY_ZERO)
        )

    append_new_rows = partial(load_dimension, mode=LoadMode.APPEND_NEW)
    run_concurrently(
        spark,
        [
            load_facts_then_time,
            lambda: append_new_rows(users, dimensions.distinct_users(events)),
            lambda: append_new_rows(
                songs, dimensions.distinct_songs(filter_not_null(catalog, "song_id"))
            ),
            lambda: append_new_rows(
                artists,
                dimensions.distinct_artists(filter_not_null(catalog, "artist_id")),
            ),
            partial(inputs.keep_rejects, output),
        ],
    )
    return namespace.read(STAR)
