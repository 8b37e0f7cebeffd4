"""Repair stored plays by backfilling a month or resolving late-arriving songs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright import filesystem
from starwright.functions.times import utc_time
from starwright.operators.dedup import first_per_key
from starwright.operators.reshape import filter_not_null
from starwright.plans.star.events import filter_plays
from starwright.plans.star.facts import (
    TITLE_LENGTH_JOIN_KEY,
    build_song_lookup,
    join_songs,
)
from starwright.plans.star.inputs import period_of, read_plays
from starwright.sinks import VersionedTable
from starwright.sinks.quarantine import set_aside
from starwright.specs import TableSpec

PLAYS_BY_PERIOD = TableSpec(
    "plays_by_period",
    {
        "period": "string",
        "load_run": "int",
        "start_time": "timestamp_ntz",
        "session_id": "bigint",
        "item_in_session": "bigint",
        "artist": "string",
        "song": "string",
        "level": "string",
    },
    partition_by=("period",),
    gather=False,
)

# Plays retain their song join key and are partitioned by the catalogue delivery that resolved them.
RESOLVED_PLAYS = TableSpec(
    "resolved_plays",
    {
        "session_id": "bigint",
        "item_in_session": "bigint",
        "start_time": "timestamp_ntz",
        "song_id": "string",
        "artist_id": "string",
        "resolved_by": "int",
        "song": "string",
        "artist": "string",
        "length": "double",
    },
    partition_by=("resolved_by",),
    gather=False,
)


def load_all_periods(table: VersionedTable, events: DataFrame, load_run: int) -> None:
    """Overwrite the table with the plays in ``events``, whose ``file_path`` is relative to the log root.

    A play's period comes from its ``YYYY/MM`` source folder, regardless of its event time.
    """
    with_period = events.withColumn(
        "period", F.regexp_extract("file_path", r"\A[0-9]{4}/[0-9]{2}", 0)
    )
    table.replace(
        _plays_with_start_time(with_period.filter(F.col("period") != "")).withColumn(
            "load_run", F.lit(load_run)
        )
    )


def backfill_month(
    table: VersionedTable,
    log_data: str,
    execution_date: dt.date,
    load_run: int,
    rejects_dir: str,
) -> None:
    """Reload the partition for the month of ``execution_date``. No other month is read or rewritten.

    Raises ``FileNotFoundError`` and leaves the partition unchanged if the month has no source folder.
    """
    period = period_of(execution_date)
    if not filesystem.path_exists(table.spark, f"{log_data}/{period}"):
        raise FileNotFoundError(
            f"{log_data} has no folder {period} to reload; the stored month is unchanged"
        )
    plays, rejected = read_plays(table.spark, f"{log_data}/{period}")
    set_aside(
        rejected.withColumn("file_path", F.concat(F.lit(f"{period}/"), "file_path")),
        f"{rejects_dir}/log_lines",
    )
    reloaded = _plays_with_start_time(plays)
    table.replace(
        reloaded.withColumns({"period": F.lit(period), "load_run": F.lit(load_run)}),
        partitions=[period],
    )


def append_resolved(
    table: VersionedTable, events: DataFrame, catalog: DataFrame, delivery: int
) -> None:
    """Append one row per play, resolving song and artist ids against the catalogue received so far."""
    table.append(_resolve_songs(_plays_with_start_time(events), catalog, delivery))


def repair_unresolved(table: VersionedTable, catalog: DataFrame, delivery: int) -> None:
    """Match unresolved plays against a later catalogue delivery. Only their partition is read and rewritten."""
    unresolved = table.read().filter(F.col("resolved_by").isNull())
    table.replace(_resolve_songs(unresolved, catalog, delivery), partitions=[None])


def _plays_with_start_time(events: DataFrame) -> DataFrame:
    return filter_plays(events).withColumn("start_time", utc_time(F.col("ts")))


def _resolve_songs(plays: DataFrame, catalog: DataFrame, delivery: int) -> DataFrame:
    songs = build_song_lookup(filter_not_null(catalog, "song_id"), "file_path")
    plays = plays.select(
        "session_id", "item_in_session", "start_time", *TITLE_LENGTH_JOIN_KEY
    )
    deduped_songs = first_per_key(
        songs, TITLE_LENGTH_JOIN_KEY, ["song_id", "file_path"]
    )
    joined = join_songs(plays, deduped_songs, TITLE_LENGTH_JOIN_KEY, "left")
    return joined.withColumn(
        "resolved_by", F.when(F.col("song_id").isNotNull(), delivery)
    )
