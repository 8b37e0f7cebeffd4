"""End-to-end history job: consolidate the exports, load the keyed tables and run the three lookups."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.concurrency import run_concurrently
from starwright.operators.numbering import number_rows
from starwright.operators.reshape import align_to_schema, union_all
from starwright.plans.history import keyed
from starwright.plans.history.records import export_history
from starwright.sinks import Namespace
from starwright.specs import TableSpec

_log = logging.getLogger(__name__)

_RESULT_COLUMNS = {
    "lookup": "string",
    "position": "bigint",
    "artist": "string",
    "song": "string",
    "length": "double",
    "first_name": "string",
    "last_name": "string",
}


@dataclass(frozen=True)
class LookupParams:
    """The values to look up: a session and item, a user and session, and a song title."""

    session_item: tuple[int, int]
    user_session: tuple[int, int]
    song: str


def run(
    spark: SparkSession,
    input_dir: str,
    output: str,
    params: LookupParams,
    database: str = "history",
    drop: bool = False,
) -> DataFrame:
    """Load daily exports into ``database`` and return the :func:`run_lookups` results; ``drop`` drops it afterwards."""
    history = export_history(spark, input_dir, output, with_origin=True)
    namespace = Namespace(spark, database, f"{output}/tables")
    namespace.create(keyed.TABLES)
    load_tasks = [
        partial(keyed.load, namespace.table(spec), history) for spec in keyed.TABLES
    ]
    record_count, *_ = run_concurrently(spark, [history.count, *load_tasks])
    _log.info("loaded a consolidated history of %d records", record_count)
    result_df = run_lookups(namespace, params)
    if drop:
        namespace.drop(keyed.TABLES)
    return result_df


def run_lookups(namespace: Namespace, params: LookupParams) -> DataFrame:
    """Union the three lookups, each numbered in key order. The result stays valid after the tables are dropped."""

    def format_result(lookup_name: str, spec: TableSpec, df: DataFrame) -> DataFrame:
        numbered_df = number_rows(df, "position", order=spec.key)
        result_df = numbered_df.drop(*spec.key).withColumn("lookup", F.lit(lookup_name))
        return align_to_schema(result_df, _RESULT_COLUMNS)

    lookups = [
        lambda: format_result(
            "session_item",
            keyed.SESSION_SONGS,
            keyed.lookup_session_songs(namespace, *params.session_item),
        ),
        lambda: format_result(
            "user_session",
            keyed.PLAYLISTS,
            keyed.lookup_playlist(namespace, *params.user_session),
        ),
        lambda: format_result(
            "song_listeners",
            keyed.SONG_LISTENERS,
            keyed.lookup_song_listeners(namespace, params.song),
        ),
    ]
    return union_all(run_concurrently(namespace.spark, lookups))
