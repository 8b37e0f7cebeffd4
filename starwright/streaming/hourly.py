"""Hourly activity aggregates, updated incrementally to include late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.times import HOUR, utc_time
from starwright.operators.loads import add_to_totals
from starwright.operators.reshape import project
from starwright.plans.star.events import is_play
from starwright.sinks import VersionedTable
from starwright.specs import TableSpec
from starwright.streaming.batches import process_available_events

FIRST_ERROR_STATUS = 400

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "events": "bigint",
        "plays": "bigint",
        "play_seconds": "double",
        "errors": "bigint",
    },
    key=("hour_start", "level"),
)


def count_hourly_activity(log: DataFrame, output: str) -> DataFrame:
    """Incrementally aggregate events, plays and errors by event-time hour and level, and return the table."""
    table = VersionedTable(log.sparkSession, HOURLY_ACTIVITY, output)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        increments = project(
            events,
            hour_start=utc_time(F.col("ts"), HOUR),
            level="level",
            events=F.lit(1),
            plays=F.when(is_play(), 1),
            play_seconds=F.when(is_play(), F.col("length")),
            errors=F.when(F.col("status") >= FIRST_ERROR_STATUS, 1),
        )
        add_to_totals(table, increments, batch_id)

    return process_available_events(
        table, log, ("ts", "level", "page", "length", "status"), process_batch
    )
