"""Denormalized analytics table of song plays with their user, song, artist and time attributes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.concurrency import run_concurrently
from starwright.operators.dedup import first_per_key
from starwright.operators.joins import skew_join, hot_key_salts
from starwright.operators.reshape import project
from starwright.plans.star.stored import read_star
from starwright.plans.star.tables import SONGPLAYS
from starwright.sinks.folders import write_table
from starwright.specs import TableSpec

TABLE_NAME = "songplay_analysis"

_FACT_COLUMNS = (
    "songplay_id",
    "start_time",
    "session_id",
    "user_id",
    "level",
    "song_id",
    "artist_id",
)
# Maps each foreign key of the fact table to {output column: dimension column}.
_ATTRIBUTES = {
    "user_id": {
        "first_name": "first_name",
        "last_name": "last_name",
        "gender": "gender",
        "current_level": "level",
    },
    "song_id": {"title": "title", "release_year": "year", "duration": "duration"},
    "artist_id": {"artist_name": "name", "artist_location": "location"},
    "start_time": {"hour": "hour", "week": "week", "weekday": "weekday"},
}


def denormalize_plays(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join plays to each dimension, returning exactly one row per play with nulls for unmatched keys.

    Dimensions loaded as distinct rows may have duplicate keys, in which case the row that sorts first is used.
    Hot keys are salted, including the null key shared by all unmatched plays.
    """
    plays = tables[SONGPLAYS.name].select(*_FACT_COLUMNS)
    salts = run_concurrently(
        plays.sparkSession,
        [partial(hot_key_salts, plays.select(key)) for key in _ATTRIBUTES],
    )
    for (key, attributes), key_salts in zip(_ATTRIBUTES.items(), salts):
        dimension = project(
            tables[SONGPLAYS.references[key]], **{key: key}, **attributes
        )
        plays = skew_join(
            plays, first_per_key(dimension, [key], []), [key], "left", key_salts
        )
    return plays.select(
        *_FACT_COLUMNS,
        *[name for attributes in _ATTRIBUTES.values() for name in attributes],
    )


def run(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite and return ``output/songplay_analysis`` from the star schema in database or directory ``source``."""
    plays = denormalize_plays(read_star(spark, source))
    # The play ID and weekday types vary between the star schema jobs, so take the column types from the source.
    return write_table(TableSpec(TABLE_NAME, dict(plays.dtypes)), plays, output)
