"""Three tables, each keyed and bucketed for one query pattern, and their lookup functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.numbers import parse_id, parse_number, sum_or_zero
from starwright.operators.loads import upsert_rows
from starwright.operators.lookup import lookup
from starwright.operators.numbering import number_within_group
from starwright.operators.reshape import all_of, project
from starwright.plans.history.records import LINEAGE_COLUMNS
from starwright.sinks import CatalogTable, Namespace
from starwright.specs import TableSpec

_ID_COLUMNS = ("user_id", "session_id", "item_in_session")
_COLUMN_TYPES = dict.fromkeys(_ID_COLUMNS, "bigint") | {"length": "double"}


def _build_keyed_spec(
    name: str, key_cols: tuple[str, ...], value_cols: tuple[str, ...]
) -> TableSpec:
    columns = {
        column: _COLUMN_TYPES.get(column, "string") for column in key_cols + value_cols
    }
    return TableSpec(
        name,
        columns,
        key=key_cols,
        hash_by=key_cols[0],
        bucket_by=key_cols[0],
        sort_by=key_cols,
    )


SESSION_SONGS = _build_keyed_spec(
    "session_songs", ("session_id", "item_in_session"), ("artist", "song", "length")
)
PLAYLISTS = _build_keyed_spec(
    "playlists", _ID_COLUMNS, ("artist", "song", "first_name", "last_name")
)
SONG_LISTENERS = _build_keyed_spec(
    "song_listeners", ("song", "user_id"), ("first_name", "last_name")
)
TABLES = (SESSION_SONGS, PLAYLISTS, SONG_LISTENERS)


def load(table: CatalogTable, history: DataFrame) -> None:
    """Upsert records with no null key columns, keeping the last record per key by file path and line number."""
    upsert_rows(table, _cast_columns(history), order=list(LINEAGE_COLUMNS))


def audit_overwrites(spec: TableSpec, history: DataFrame) -> DataFrame:
    """Return one row of metrics for loading ``history`` into a table. Many conflicts mean the key is too coarse.

    ``skipped`` records have a null key column. ``overwritten`` records are replaced by a later one with the same key.
    ``conflicting_keys`` counts keys whose records differ in a stored value, so overwriting them loses data.
    """
    variant_counts = (
        _cast_columns(history).groupBy(*spec.names).agg(F.count("*").alias("records"))
    )
    key_counts = variant_counts.groupBy(*spec.key).agg(
        F.sum("records").alias("records"), F.count("*").alias("variants")
    )
    has_complete_key = all_of(F.col(name).isNotNull() for name in spec.key)
    return project(
        key_counts,
        table_name=F.lit(spec.name),
        records=sum_or_zero("records"),
        skipped=sum_or_zero(F.when(~has_complete_key, F.col("records"))),
        stored=F.count_if(has_complete_key),
        overwritten=sum_or_zero(F.when(has_complete_key, F.col("records") - 1)),
        conflicting_keys=F.count_if(has_complete_key & (F.col("variants") > 1)),
    )


def lookup_session_songs(
    namespace: Namespace, session_id: int, item: int | None = None
) -> DataFrame:
    """Return the songs played in a session, optionally filtered to one item."""
    key = {"session_id": session_id} | (
        {} if item is None else {"item_in_session": item}
    )
    return lookup(namespace.table(SESSION_SONGS), key)


def lookup_playlist(namespace: Namespace, user_id: int, session_id: int) -> DataFrame:
    """Return the songs a user played in one session, in item order."""
    return lookup(
        namespace.table(PLAYLISTS), {"user_id": user_id, "session_id": session_id}
    )


def lookup_song_listeners(namespace: Namespace, song: str) -> DataFrame:
    """Return the users who played a song title, ordered by user ID."""
    return lookup(namespace.table(SONG_LISTENERS), {"song": song})


def with_positions(playlists: DataFrame) -> DataFrame:
    """Add each song's 1-based playlist position. ``item_in_session`` is unsuitable as non-play events leave gaps."""
    numbered_df = number_within_group(
        playlists, ["user_id", "session_id"], "item_in_session", "position"
    )
    return numbered_df.select(
        *_ID_COLUMNS, "position", *PLAYLISTS.names[len(_ID_COLUMNS) :]
    )


def _cast_columns(history: DataFrame) -> DataFrame:
    parsed_ids = {name: parse_id(F.col(name)) for name in _ID_COLUMNS}
    return history.withColumns({**parsed_ids, "length": parse_number(F.col("length"))})
