"""Standalone queries for individual star schema tables and load strategies, run on the raw zone in ``data_dir``.

Each function writes its table under ``output`` (a new scratch folder by default) and returns the written rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.concurrency import run_concurrently
from starwright.datasets import read_raw
from starwright.functions.times import WeekdayStyle, epoch_millis, utc_time, weekday
from starwright.operators import loads
from starwright.operators.joins import hot_key_salts
from starwright.operators.loads import LoadMode
from starwright.operators.lookup import preview
from starwright.operators.reshape import (
    split_by,
    repartition_small_scan,
    union_all,
    filter_not_null,
)
from starwright.plans.star import dimensions, lake, repairs, stored, tables
from starwright.plans.star.events import PLAY_ORDER, filter_listener_plays, filter_plays
from starwright.plans.star.facts import TITLE_LENGTH_JOIN_KEY
from starwright.scratch import resolve_output_folder, materialize
from starwright.sinks import FolderTable, Namespace, VersionedTable
from starwright.sinks.folders import write_table
from starwright.sources.files import split_into_lines
from starwright.specs import TableSpec

SECOND_BATCH_FROM = dt.date(2018, 12, 1)
TIME_IN_ALL_STYLES = replace(
    tables.TIME,
    columns={**tables.TIME.columns, "weekday_sunday": "int", "weekday_name": "string"},
    partition_by=lake.MONTH_PARTITION_COLUMNS,
    gather_by_day="start_time",
)
NUMBERED_PLAYS = TableSpec(
    "numbered_plays",
    {
        "songplay_id": "bigint",
        "batch": "int",
        "start_time": "timestamp_ntz",
        "session_id": "bigint",
        "item_in_session": "bigint",
    },
    generated=("songplay_id",),
)
CONSTRAINED_SONGS = TableSpec(
    "constrained_songs",
    {
        "songid": "string",
        "title": "string",
        "artistid": "string",
        "year": "int",
        "duration": "decimal(18,0)",
    },
    required=("songid",),
    widths={"songid": 256, "title": 256, "artistid": 256},
)
LEVEL_HISTORY = TableSpec(
    "user_levels",
    {
        "user_id": "bigint",
        "version": "bigint",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
        "plays": "bigint",
    },
    key=("user_id", "version"),
)


def star_songs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    by_artist: bool = False,
) -> DataFrame:
    """Build the songs dimension from distinct catalogue entries, partitioned by year."""
    catalog = read_raw(spark, data_dir, "song_catalog")
    return write_table(
        lake.songs_spec(by_artist), dimensions.distinct_songs(catalog), output
    )


def star_users_distinct(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the users dimension with one row per distinct name and level in each user's plays."""
    return write_table(
        tables.USERS,
        dimensions.distinct_users(read_raw(spark, data_dir, "activity_log")),
        output,
    )


def star_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the time dimension from all plays, with the weekday in all three styles."""
    events = read_raw(spark, data_dir, "activity_log")
    times = dimensions.build_time_dimension(
        dimensions.extract_play_times(events), WeekdayStyle.MONDAY_ZERO
    )
    other_styles = {
        "weekday_sunday": WeekdayStyle.SUNDAY_ZERO,
        "weekday_name": WeekdayStyle.SHORT_NAME,
    }
    time_dim = times.withColumns(
        {
            name: weekday(F.col("start_time"), style)
            for name, style in other_styles.items()
        }
    )
    return write_table(TIME_IN_ALL_STYLES, time_dim, output)


def user_level_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each user's level (free or paid), with a play count per version."""
    return write_table(
        LEVEL_HISTORY,
        dimensions.build_level_history(read_raw(spark, data_dir, "activity_log")),
        output,
    )


def artists_insert_ignore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert one row per artist id, skipping existing keys. Songs with a release year load first and take priority."""
    table = VersionedTable.under(
        spark, replace(tables.ARTISTS, name="unique_artists"), output
    )
    for batch in split_by(
        dimensions.rename_artist_columns(read_raw(spark, data_dir, "song_catalog")),
        _has_release_year(),
    ):
        loads.insert_ignore(table, batch, order=["file_path"])
    return table.read()


def users_upsert_level(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_batch_from: dt.date = SECOND_BATCH_FROM,
) -> DataFrame:
    """Upsert one row per user in two batches, taking names from the first play and the level from the latest."""
    table = VersionedTable.under(
        spark, replace(tables.USERS, name="unique_users", hash_by="user_id"), output
    )
    for batch in split_by(
        filter_listener_plays(read_raw(spark, data_dir, "activity_log")),
        _is_before(second_batch_from),
    ):
        loads.upsert_columns(table, batch, update=["level"], order=PLAY_ORDER)
    return table.read()


def fact_append_sequence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_id: int = 1,
    first_folder: str = "log_data/2018/",
) -> DataFrame:
    """Append plays in two batches, ``first_folder`` and then the rest, assigning gapless ids in time order."""
    table = VersionedTable.under(spark, NUMBERED_PLAYS, output)
    order = ["start_time", "session_id", "item_in_session"]
    plays = filter_plays(read_raw(spark, data_dir, "activity_log")).withColumn(
        "start_time", utc_time(F.col("ts"))
    )
    for batch_id, batch in enumerate(
        split_by(plays, F.col("file_path").startswith(first_folder)), start=1
    ):
        loads.append_with_ids(
            table, batch.select(F.lit(batch_id).alias("batch"), *order), first_id, order
        )
    return table.read()


def dimension_load_modes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_batch_from: dt.date = SECOND_BATCH_FROM,
) -> DataFrame:
    """Load two batches of the users dimension in both append and truncate-insert modes, and union the results."""
    periods = split_by(
        read_raw(spark, data_dir, "activity_log"), _is_before(second_batch_from)
    )
    batches = run_concurrently(
        spark,
        [partial(materialize, dimensions.distinct_users(events)) for events in periods],
    )

    def load_users(mode: LoadMode) -> DataFrame:
        table = VersionedTable.under(
            spark, replace(tables.USERS, name=f"users_by_{mode.value}"), output
        )
        for batch in batches:
            loads.load_dimension(table, batch, mode)
        return table.read().select(F.lit(mode.value).alias("load_mode"), "*")

    return union_all(
        run_concurrently(
            spark,
            [
                lambda: load_users(LoadMode.APPEND),
                lambda: load_users(LoadMode.TRUNCATE),
            ],
        )
    )


def conform_insert(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert the catalogue by column position into a table with declared types, length limits and a non-null id."""
    table = FolderTable.under(spark, CONSTRAINED_SONGS, output)
    songs = read_raw(spark, data_dir, "song_catalog").select(tables.SONGS.names)
    loads.insert_by_position(
        table,
        songs,
        rejects=(
            None if strict else resolve_output_folder(spark, output, "rejected/songs")
        ),
    )
    return table.read()


def colocated_artist_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each artist's catalogue from songs and artists tables that are bucketed and sorted by artist.

    Bucketing avoids a shuffle. Songs are pre-aggregated per file only if an artist has too many for a single task.
    """
    specs = (tables.SONGS_BY_ARTIST, tables.ARTISTS_BY_ID)
    songs, artists = map(
        Namespace.under(spark, "by_artist", specs, output).table, specs
    )
    catalog = dimensions.rename_artist_columns(
        read_raw(spark, data_dir, "song_catalog")
    )
    run_concurrently(
        spark,
        [
            partial(loads.insert_ignore, table, catalog, ["file_path"])
            for table in (songs, artists)
        ],
    )
    has_hot_key = bool(hot_key_salts(songs.read_files().select("artist_id")))
    return dimensions.summarize_artists(
        songs.read_files() if has_hot_key else songs.read(), artists.read()
    )


def late_catalog_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append plays resolved against songs with a release year, then repair unmatched plays with the other songs."""
    table = VersionedTable.under(spark, repairs.RESOLVED_PLAYS, output)
    songs_with_year, songs_without_year = split_by(
        read_raw(spark, data_dir, "song_catalog"), _has_release_year()
    )
    repairs.append_resolved(
        table, read_raw(spark, data_dir, "activity_log"), songs_with_year, delivery=1
    )
    repairs.repair_unresolved(table, songs_without_year, delivery=2)
    return table.read().drop(*TITLE_LENGTH_JOIN_KEY)


def preview_rows(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return a few catalogue rows as a quick check that the data is loaded."""
    return preview(
        read_raw(spark, data_dir, "song_catalog").select(
            "file_path", *tables.SONGS.names
        ),
        size,
    )


def _read_song_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_into_lines(
        repartition_small_scan(read_raw(spark, data_dir, "song_files"))
    )


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_raw(spark, data_dir, "log_lines"))


def _has_release_year() -> Column:
    return F.col("year") > 0


def _is_before(day: dt.date) -> Column:
    return F.col("ts") < epoch_millis(day)
