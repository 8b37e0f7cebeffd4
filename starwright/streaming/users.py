"""Maintain one current record per user, even when plays arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.times import utc_time
from starwright.operators.reshape import project
from starwright.plans.star.events import PLAY_ORDER, filter_listener_plays
from starwright.plans.star.inputs import EVENT_COLUMNS
from starwright.plans.star.tables import USERS
from starwright.sinks import VersionedTable
from starwright.specs import TableSpec
from starwright.streaming.batches import process_available_events

_PLAY_SCHEMA = (
    f"struct<{','.join(f'{name}:{EVENT_COLUMNS[name]}' for name in PLAY_ORDER)}>"
)
_FIRST_LAST_PLAY_COLUMNS = ("first_play", "last_play")

# Store the first and last plays as full structs so that late-arriving plays can be compared with them.
CURRENT_USERS = TableSpec(
    "current_users",
    {
        **USERS.columns,
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        **dict.fromkeys(_FIRST_LAST_PLAY_COLUMNS, _PLAY_SCHEMA),
    },
    key=("user_id",),
    hash_by="user_id",
)


def upsert_users(log: DataFrame, output: str) -> DataFrame:
    """Upsert users with the name from their earliest play and the level from their latest, and return the table."""
    table = VersionedTable(log.sparkSession, CURRENT_USERS, output)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        updates = project(
            filter_listener_plays(events),
            user_id="user_id",
            **dict.fromkeys(_FIRST_LAST_PLAY_COLUMNS, F.struct(*PLAY_ORDER)),
        )
        user_ids = updates.select("user_id").distinct()
        table.rewrite(
            user_ids,
            lambda existing: _build_current_users(
                existing.select(updates.columns).union(updates)
            ),
            batch_id,
        )

    return process_available_events(
        table, log, ("page", "user_id", *PLAY_ORDER), process_batch
    ).drop(*_FIRST_LAST_PLAY_COLUMNS)


def _build_current_users(plays: DataFrame) -> DataFrame:
    first_last_plays = plays.groupBy("user_id").agg(
        F.min("first_play").alias("first_play"), F.max("last_play").alias("last_play")
    )
    return first_last_plays.withColumns(
        {
            **{
                name: F.col(f"first_play.{name}")
                for name in ("first_name", "last_name", "gender")
            },
            "level": F.col("last_play.level"),
            "first_seen": utc_time(F.col("first_play.ts")),
            "last_seen": utc_time(F.col("last_play.ts")),
        }
    )
