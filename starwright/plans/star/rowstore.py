"""Load the star schema with upserts on unique keys: one row per user, song, artist, timestamp and play."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.concurrency import run_concurrently
from starwright.functions.times import WeekdayStyle
from starwright.operators.joins import Salts
from starwright.operators.loads import (
    append_with_ids,
    insert_ignore,
    insert_new,
    upsert_columns,
)
from starwright.plans.star import dimensions, facts, tables
from starwright.plans.star.events import PLAY_ORDER, filter_listener_plays
from starwright.plans.star.inputs import read_inputs
from starwright.sinks import Namespace
from starwright.sources.staging import SCANNED

USERS = replace(tables.USERS, hash_by="user_id")
STAR = (tables.SONGPLAYS, USERS, tables.SONGS, tables.ARTISTS, tables.TIME)


def run(
    spark: SparkSession,
    song_data: str,
    log_data: str,
    output: str,
    database: str = "star_rowstore",
    reset: bool = True,
) -> dict[str, DataFrame]:
    """Load the song and log JSON folders into ``database``, stored under ``output``, and return its tables.

    With ``reset``, the database is dropped and recreated first. Otherwise the load is incremental:
    existing songs, artists and times are kept, user levels are updated, and plays are appended.
    Unreadable lines and files are quarantined under ``output/rejected``.
    """
    namespace = Namespace(spark, database, output)
    inputs = read_inputs(spark, song_data, log_data)
    if reset:
        namespace.drop(STAR)
    load_star = partial(
        load, namespace, inputs.songs.accepted, inputs.events.accepted, inputs.hits()
    )
    return run_concurrently(spark, [load_star, partial(inputs.keep_rejects, output)])[0]


def load(
    namespace: Namespace,
    catalog: DataFrame,
    events: DataFrame,
    hits: Salts | None = None,
) -> dict[str, DataFrame]:
    """Upsert parsed songs and events, keeping the first record in file order for each song and artist."""
    namespace.create(STAR)
    songplays, users, songs, artists, time = map(namespace.table, STAR)
    file_order = [name for name in SCANNED if name in catalog.columns]

    def load_catalog_then_facts() -> None:
        run_concurrently(
            namespace.spark,
            [
                lambda: insert_ignore(songs, catalog, file_order),
                lambda: insert_ignore(
                    artists, dimensions.rename_artist_columns(catalog), file_order
                ),
            ],
        )
        append_with_ids(
            songplays,
            facts.build_best_match_plays(events, songs.read(), artists.read(), hits),
            first_id=1,
        )

    run_concurrently(
        namespace.spark,
        [
            load_catalog_then_facts,
            lambda: upsert_columns(
                users, filter_listener_plays(events), update=["level"], order=PLAY_ORDER
            ),
            lambda: insert_new(
                time,
                dimensions.build_time_dimension(
                    dimensions.extract_play_times(events), WeekdayStyle.MONDAY_ZERO
                ),
            ),
        ],
    )
    return namespace.read(STAR)
