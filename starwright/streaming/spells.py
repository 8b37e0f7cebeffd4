"""Sessionize each user's plays by inactivity gap. A listening session can span multiple app sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.times import MINUTE, utc_date, utc_time, week_start
from starwright.operators.ordered import merge_intervals, build_partial_intervals
from starwright.operators.reshape import project
from starwright.plans.star.events import filter_listener_plays
from starwright.scratch import materialize
from starwright.sinks import VersionedTable
from starwright.specs import TableSpec
from starwright.streaming.batches import process_available_events

SESSION_GAP = 30 * MINUTE

LISTENING_SESSIONS = TableSpec(
    "listening_spells",
    {
        "user_id": "bigint",
        "start": "bigint",
        "end": "bigint",
        "size": "bigint",
        "end_week": "date",
    },
    key=("user_id", "start"),
    partition_by=("end_week",),
    hash_by="user_id",
)


def track_spells(log: DataFrame, output: str, gap: int = SESSION_GAP) -> DataFrame:
    """Update and return each user's listening sessions. Inactivity of over ``gap`` milliseconds ends a session.

    A late-arriving play may extend an existing session or merge two. Sessions are partitioned by end week and a hash
    of ``user_id``. A batch updates only its own users' sessions, from the week of its earliest play minus ``gap``.
    """
    table = VersionedTable(log.sparkSession, LISTENING_SESSIONS, output)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        intervals = materialize(
            build_partial_intervals(
                filter_listener_plays(events), "user_id", "ts", gap
            ),
            "batch",
        )

        def merge_sessions(existing: DataFrame) -> DataFrame:
            sessions = merge_intervals(
                existing.drop("end_week").unionByName(intervals), "user_id", gap
            )
            return sessions.withColumn(
                "end_week", _week_start_from_millis(F.col("end"))
            )

        first_week = intervals.select(
            _week_start_from_millis(F.min("start") - gap)
        ).first()[0]
        table.rewrite(
            intervals.select("user_id").distinct(),
            merge_sessions,
            batch_id,
            F.col("end_week") >= F.lit(first_week),
        )

    return project(
        process_available_events(table, log, ("page", "user_id", "ts"), process_batch),
        user_id="user_id",
        spell_start=utc_time(F.col("start")),
        spell_end=utc_time(F.col("end")),
        plays="size",
    )


def _week_start_from_millis(millis: Column) -> Column:
    return week_start(utc_date(millis))
