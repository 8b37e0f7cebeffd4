"""DuckDB reference SQL for the expected contents of the keyed tables."""

from starwright.expected_sql import count_where, number, valid_id

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_FIELD_NUMBERS = {
    "artist": 1,
    "first_name": 3,
    "gender": 4,
    "item_in_session": 5,
    "last_name": 6,
    "length": 7,
    "level": 8,
    "location": 9,
    "session_id": 13,
    "song": 14,
    "user_id": 17,
}

HISTORY_RECORDS = f"""(
    WITH split AS (
        SELECT file_path, line_no, [
            nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
        FROM event_csv_lines WHERE line_no > 1 AND regexp_full_match(line, '(?:{_CSV_FIELD_PATTERN},){{16}}{_CSV_FIELD_PATTERN}')
    )
    SELECT {', '.join(f'fields[{index}] AS {name}' for name, index in _FIELD_NUMBERS.items())}, file_path, line_no
    FROM split WHERE fields[1] IS NOT NULL
)"""

_TYPED_RECORDS = f"""(
    SELECT * REPLACE ({valid_id('user_id')} AS user_id, {valid_id('session_id')} AS session_id,
        {valid_id('item_in_session')} AS item_in_session, {number('length')} AS length)
    FROM {HISTORY_RECORDS}
)"""

_TABLES = {
    "session_songs": ("session_id, item_in_session", "artist, song, length"),
    "playlists": (
        "user_id, session_id, item_in_session",
        "artist, song, first_name, last_name",
    ),
    "song_listeners": ("song, user_id", "first_name, last_name"),
}


def _non_null_key_sql(key_cols: str) -> str:
    return f"(FROM {_TYPED_RECORDS} WHERE {key_cols.replace(',', ' IS NOT NULL AND')} IS NOT NULL)"


def _latest_per_key_sql(key_cols: str, value_cols: str) -> str:
    return f"""
        SELECT {key_cols}, {value_cols} FROM {_non_null_key_sql(key_cols)}
        QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY file_path DESC, line_no DESC) = 1"""


def _overwrite_audit_sql(table_name: str, key_cols: str, value_cols: str) -> str:
    return f"""(
        WITH keyed AS MATERIALIZED {_non_null_key_sql(key_cols)}
        SELECT '{table_name}' AS table_name, records, records - loaded AS skipped, kept AS stored,
            loaded - kept AS overwritten, conflicting_keys
        FROM (SELECT count(*) AS records FROM {_TYPED_RECORDS}), (SELECT count(*) AS loaded FROM keyed), (
            SELECT count(*) AS kept, {count_where('variants > 1')} AS conflicting_keys
            FROM (SELECT count(DISTINCT ({value_cols})) AS variants FROM keyed GROUP BY {key_cols})))"""


SESSION_SONGS = _latest_per_key_sql(*_TABLES["session_songs"])

SONG_LISTENERS = _latest_per_key_sql(*_TABLES["song_listeners"])

PLAYLISTS = f"""
    SELECT user_id, session_id, item_in_session,
        row_number() OVER (PARTITION BY user_id, session_id ORDER BY item_in_session) AS position,
        artist, song, first_name, last_name
    FROM ({_latest_per_key_sql(*_TABLES["playlists"])})"""

OVERWRITTEN_RECORDS = " UNION ALL ".join(
    _overwrite_audit_sql(name, *columns) for name, columns in _TABLES.items()
)
