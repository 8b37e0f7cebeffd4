"""Queries that load each keyed table from ``data_dir`` into ``output`` or scratch storage and return all its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.datasets import read_raw
from starwright.operators.reshape import repartition_small_scan, union_all
from starwright.plans.history import keyed, records
from starwright.scratch import materialize
from starwright.sinks import Namespace
from starwright.specs import TableSpec


def songs_by_session_item(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the song played at each item of each session."""
    return _load_keyed_table(spark, data_dir, output, keyed.SESSION_SONGS)


def playlists_by_user_session(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the songs played per user and session, numbered in item order."""
    return keyed.with_positions(
        _load_keyed_table(spark, data_dir, output, keyed.PLAYLISTS)
    )


def listeners_by_song(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the users who played each song title."""
    return _load_keyed_table(spark, data_dir, output, keyed.SONG_LISTENERS)


def keyed_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped, stored and overwritten records per keyed table to check whether its key is specific enough."""
    history = materialize(
        _read_history(spark, data_dir).drop(*records.LINEAGE_COLUMNS), "history"
    )
    return union_all(keyed.audit_overwrites(spec, history) for spec in keyed.TABLES)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.extract_listens(
        records.parse_lines(
            repartition_small_scan(read_raw(spark, data_dir, "event_csv_lines"))
        )
    )


def _load_keyed_table(
    spark: SparkSession, data_dir: str, output: str | None, spec: TableSpec
) -> DataFrame:
    table = Namespace.under(spark, "keyed", [spec], output).table(spec)
    keyed.load(table, _read_history(spark, data_dir))
    return table.read_files()
