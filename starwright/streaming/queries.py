"""Entry points that run each incremental load to completion over the raw zone in ``data_dir``.

A load resumes from the state stored under ``output``. If ``output`` is omitted, it starts in a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.datasets import stream_raw
from starwright.scratch import resolve_output_folder
from starwright.streaming import dedup, hourly, intake, spells, users


def stream_users_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current record for each user, with first-seen and last-seen timestamps."""
    events = stream_raw(spark, data_dir, "activity_log")
    return users.upsert_users(
        events, resolve_output_folder(spark, output, users.CURRENT_USERS.name)
    )


def stream_event_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the deduplicated log events."""
    events = stream_raw(spark, data_dir, "activity_log")
    return dedup.store_unique_events(
        events, resolve_output_folder(spark, output, dedup.UNIQUE_EVENTS.name)
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return event, play and error counts per hour and level."""
    events = stream_raw(spark, data_dir, "activity_log")
    return hourly.count_hourly_activity(
        events, resolve_output_folder(spark, output, hourly.HOURLY_ACTIVITY.name)
    )


def stream_listening_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each user's listening sessions, split on inactivity gaps of more than 30 minutes."""
    events = stream_raw(spark, data_dir, "activity_log")
    return spells.track_spells(
        events, resolve_output_folder(spark, output, spells.LISTENING_SESSIONS.name)
    )


def stream_log_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ingestion report: counts of blank, malformed, incomplete and accepted log lines per file."""
    return intake.take_in_lines(
        stream_raw(spark, data_dir, "log_lines"),
        resolve_output_folder(spark, output, "intake"),
    )
