"""DuckDB reference SQL for the expected results of the star schema queries."""

from starwright.expected_sql import (
    LISTENER_PLAYS,
    PLAYS,
    is_blank,
    is_json_object,
    number,
    staged_text,
)

_USER_COLUMNS = "user_id, first_name, last_name, gender, level"
_ARTIST_COLUMNS = """artist_id, artist_name AS name, artist_location AS location,
    artist_latitude AS latitude, artist_longitude AS longitude"""
_DECEMBER_START_MS = "epoch_ms(TIMESTAMP '2018-12-01')"


def first_per_key_sql(key_col: str) -> str:
    return f"""(
        FROM song_catalog WHERE {key_col} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key_col} ORDER BY file_path) = 1)"""


def _staging_sql(source: str, columns: list[tuple[str, str, str | int]]) -> str:
    """Build SQL to parse non-blank lines into ``columns`` (name, JSON key, type or width) and a reject ``reason``."""
    select_exprs = []
    reject_cases = ["WHEN record IS NULL THEN 'not one JSON object'"]
    for name, json_key, type_or_width in columns:
        text = f"(record ->> '$.{json_key}')"
        if isinstance(type_or_width, int):
            select_exprs.append(f"{staged_text(text, type_or_width)} AS {name}")
            continue
        value = number(text)
        if type_or_width != "double":
            integer_cast = f"TRY_CAST(trim({text}) AS {type_or_width.replace('timestamp_ntz', 'bigint')})"
            value = f"CASE WHEN {value} = trunc({value}) THEN {integer_cast} END"
        reject_cases.append(
            f"WHEN {staged_text(text)} IS NOT NULL AND {value} IS NULL THEN '{name} is not a valid {type_or_width}'"
        )
        select_exprs.append(
            f"epoch_ms({value}) AS {name}"
            if type_or_width == "timestamp_ntz"
            else f"{value} AS {name}"
        )
    return f"""(
        WITH parsed AS MATERIALIZED (
            SELECT *, CASE WHEN {is_json_object('line')} THEN line END AS record
            FROM {source} WHERE NOT {is_blank('line')}
        )
        SELECT {', '.join(select_exprs)}, file_path, line_no, CASE {' '.join(reject_cases)} END AS reason FROM parsed)"""


DISTINCT_SONGS = (
    "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"
)

STAGED_ARTISTS = f"""
    SELECT DISTINCT {staged_text('artist_id')} AS artist_id, {staged_text('artist_name')} AS name,
        {staged_text('artist_location')} AS location, artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog WHERE {staged_text('artist_id')} IS NOT NULL"""

DISTINCT_USERS = f"SELECT DISTINCT {_USER_COLUMNS} FROM {LISTENER_PLAYS}"

PLAY_TIMES = f"""
    SELECT t AS start_time, hour(t)::INT AS hour, day(t)::INT AS day, week(t)::INT AS week, month(t)::INT AS month,
        year(t)::INT AS year, (isodow(t) - 1)::INT AS weekday, dayofweek(t)::INT AS weekday_sunday,
        strftime(t, '%a') AS weekday_name
    FROM (SELECT DISTINCT epoch_ms(ts) AS t FROM {PLAYS})"""

LEVEL_HISTORY = f"""
    WITH kept AS (
        SELECT DISTINCT user_id, ts, session_id, item_in_session, level FROM {LISTENER_PLAYS} WHERE level IS NOT NULL
    ), placed AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session, level) AS place,
            row_number() OVER (PARTITION BY user_id, level ORDER BY ts, session_id, item_in_session) AS place_in_level
        FROM kept
    ), runs AS (
        SELECT user_id, level, min(place) AS opening, epoch_ms(min(ts)) AS valid_from, count(*) AS plays
        FROM placed GROUP BY user_id, level, place - place_in_level
    )
    SELECT user_id, row_number() OVER w AS version, level, valid_from, lead(valid_from) OVER w AS valid_to,
        lead(valid_from) OVER w IS NULL AS is_current, plays
    FROM runs WINDOW w AS (PARTITION BY user_id ORDER BY opening)"""

_SONG_LINES = _staging_sql(
    "song_files, unnest(string_split(content, chr(10))) WITH ORDINALITY numbered(line, line_no)",
    [
        ("song_id", "song_id", 256),
        ("title", "title", 256),
        ("duration", "duration", "double"),
        ("year", "year", "int"),
        ("num_songs", "num_songs", "int"),
        ("artist_id", "artist_id", 256),
        ("artist_name", "artist_name", 256),
        ("artist_location", "artist_location", 256),
        ("artist_latitude", "artist_latitude", "double"),
        ("artist_longitude", "artist_longitude", "double"),
    ],
)

_LOG_LINES = _staging_sql(
    "log_lines",
    [
        ("artist", "artist", 256),
        ("auth", "auth", 256),
        ("first_name", "firstName", 256),
        ("gender", "gender", 1),
        ("item_in_session", "itemInSession", "bigint"),
        ("last_name", "lastName", 256),
        ("length", "length", "double"),
        ("level", "level", 256),
        ("location", "location", 256),
        ("method", "method", 256),
        ("page", "page", 256),
        ("registration", "registration", "double"),
        ("session_id", "sessionId", "bigint"),
        ("song", "song", 256),
        ("status", "status", "int"),
        ("ts", "ts", "timestamp_ntz"),
        ("user_agent", "userAgent", 256),
        ("user_id", "userId", "bigint"),
    ],
)

STAGED_SONG_FILES = f"SELECT * EXCLUDE (file_path, line_no, reason) FROM {_SONG_LINES} WHERE reason IS NULL"

STAGED_LOG_LINES = f"SELECT * EXCLUDE (file_path, line_no, reason) FROM {_LOG_LINES} WHERE reason IS NULL"

QUARANTINED_LINE_COUNTS = f"""
    SELECT file_path, reason, count(*) AS lines, min(line_no) AS first_line_no
    FROM ({_SONG_LINES} UNION ALL BY NAME {_LOG_LINES}) WHERE reason IS NOT NULL GROUP BY ALL"""

FIRST_LOADED_ARTISTS = f"""
    SELECT {_ARTIST_COLUMNS} FROM song_catalog WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY coalesce(year > 0, false) DESC, file_path) = 1"""

USERS_FIRST_AND_LAST_SEEN = f"""
    WITH placed AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS plays, row_number() OVER (
            PARTITION BY user_id ORDER BY ts, session_id, item_in_session,
                first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, level NULLS FIRST) AS place
        FROM {LISTENER_PLAYS}
    )
    SELECT user_id, a.first_name, a.last_name, a.gender, z.level, epoch_ms(a.ts) AS first_seen,
        epoch_ms(z.ts) AS last_seen
    FROM placed a JOIN placed z USING (user_id) WHERE a.place = 1 AND z.place = z.plays"""

USERS_AT_LATEST_LEVEL = f"SELECT {_USER_COLUMNS} FROM ({USERS_FIRST_AND_LAST_SEEN})"

NUMBERED_PLAYS = f"""
    SELECT row_number() OVER (ORDER BY batch, ts, session_id, item_in_session) AS songplay_id,
        batch, epoch_ms(ts) AS start_time, session_id, item_in_session
    FROM (SELECT *, CASE WHEN starts_with(file_path, 'log_data/2018/') THEN 1 ELSE 2 END AS batch FROM {PLAYS})"""

USERS_BY_LOAD_MODE = f"""
    SELECT DISTINCT 'append' AS load_mode, {_USER_COLUMNS} FROM {LISTENER_PLAYS} WHERE ts < {_DECEMBER_START_MS}
    UNION ALL SELECT DISTINCT 'append', {_USER_COLUMNS} FROM {LISTENER_PLAYS} WHERE ts >= {_DECEMBER_START_MS}
    UNION ALL SELECT DISTINCT 'truncate', {_USER_COLUMNS} FROM {LISTENER_PLAYS} WHERE ts >= {_DECEMBER_START_MS}"""

CONFORMING_SONGS = """
    SELECT song_id AS songid, title, artist_id AS artistid, year,
        TRY_CAST(round(duration) AS DECIMAL(18, 0)) AS duration
    FROM song_catalog
    WHERE song_id IS NOT NULL AND greatest(length(song_id), length(title), length(artist_id)) <= 256
        AND (song_catalog.duration IS NULL OR abs(song_catalog.duration) < 1e18)"""

ARTIST_CATALOGS = f"""
    SELECT artist_id, a.artist_name AS name, count(s.song_id) AS songs,
        min(s.year) FILTER (WHERE s.year > 0) AS first_year, max(s.year) FILTER (WHERE s.year > 0) AS last_year,
        sum(s.duration) AS total_seconds
    FROM {first_per_key_sql('artist_id')} a LEFT JOIN {first_per_key_sql('song_id')} s USING (artist_id)
    GROUP BY ALL"""

REPAIRED_PLAYS = f"""
    WITH best AS (
        SELECT title, artist_name, duration, song_id, artist_id, CASE WHEN year > 0 THEN 1 ELSE 2 END AS resolved_by
        FROM song_catalog WHERE song_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY title, artist_name, duration
            ORDER BY resolved_by, song_id, file_path) = 1
    )
    SELECT session_id, item_in_session, epoch_ms(ts) AS start_time, song_id, artist_id, resolved_by
    FROM {PLAYS} LEFT JOIN best ON song = title AND artist = artist_name AND length = duration"""

UNIQUE_SONGS = f"SELECT song_id, title, artist_id, year, duration FROM {first_per_key_sql('song_id')}"
