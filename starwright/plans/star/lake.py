"""Write the star schema as partitioned Parquet folders, with a full refresh on every run."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.concurrency import run_concurrently
from starwright.functions.times import WeekdayStyle
from starwright.operators.joins import Salts
from starwright.plans.star import dimensions, facts, tables
from starwright.plans.star.inputs import read_inputs
from starwright.sinks.folders import write_tables
from starwright.specs import TableSpec

MONTH_PARTITION_COLUMNS = ("year", "month")
SONGPLAYS = replace(
    tables.SONGPLAYS,
    columns={**tables.SONGPLAYS.columns, "month": "int", "year": "int"},
    partition_by=MONTH_PARTITION_COLUMNS,
)
TIME = replace(
    tables.TEXT_WEEKDAY_TIME,
    partition_by=MONTH_PARTITION_COLUMNS,
    gather_by_day="start_time",
)


def songs_spec(by_artist: bool = False) -> TableSpec:
    """Return the songs spec, partitioned by year. Also partitioning by artist only suits a small catalogue."""
    return replace(
        tables.SONGS, partition_by=("year", "artist_id") if by_artist else ("year",)
    )


def run(
    spark: SparkSession,
    song_data: str,
    log_data: str,
    output: str,
    songs_by_artist: bool = False,
) -> dict[str, DataFrame]:
    """Load the song and log JSON folders into the five tables under ``output`` and return the written tables.

    Unreadable lines and files are quarantined under ``output/rejected``.
    """
    inputs = read_inputs(spark, song_data, log_data)
    write = partial(
        write_star,
        inputs.songs.accepted,
        inputs.events.accepted,
        output,
        songs_by_artist,
        inputs.hits(),
    )
    return run_concurrently(spark, [write, partial(inputs.keep_rejects, output)])[0]


def write_star(
    catalog: DataFrame,
    events: DataFrame,
    output: str,
    songs_by_artist: bool = False,
    hits: Salts | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the five tables under ``output`` from parsed songs and events, and return the written tables."""
    return write_tables(
        output,
        [
            (
                SONGPLAYS,
                facts.with_partition_columns(
                    facts.build_matched_plays(events, catalog, hits)
                ),
            ),
            (
                TIME,
                dimensions.build_time_dimension(
                    dimensions.extract_play_times(events), WeekdayStyle.SHORT_NAME
                ),
            ),
            (songs_spec(songs_by_artist), dimensions.distinct_songs(catalog)),
            (tables.ARTISTS, dimensions.distinct_artists(catalog)),
            (tables.USERS, dimensions.distinct_users(events)),
        ],
    )
