"""DuckDB SQL for the expected results of the raw zone data quality checks."""

from starwright.expected_sql import (
    LABELS,
    LISTENER_PLAYS,
    PLAYS,
    count_where,
    to_integer,
    is_blank,
    text_date,
    valid_id,
)

_UNION = "\nUNION ALL "
_SOURCES = (
    "song_catalog",
    "arrivals",
    "airports",
    "city_temperatures",
    "city_demographics",
)


def _join_coverage_sql(join_name: str, left_sql: str, right_sql: str) -> str:
    return f"""(
        WITH l(a, b) AS ({left_sql}), r(a, b) AS ({right_sql})
        SELECT '{join_name}' AS join_name, (SELECT count(*) FROM l) AS left_rows, (SELECT count(*) FROM r) AS right_rows,
            (SELECT count(*) FROM l SEMI JOIN r USING (a, b)) AS left_matched,
            (SELECT count(*) FROM r SEMI JOIN l USING (a, b)) AS right_matched,
            (SELECT count(*) FROM l JOIN r USING (a, b)) AS joined_rows)"""


def _duplicate_keys_sql(
    table: str, key: str, attribute_columns: str, source: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS row_count
        FROM (SELECT DISTINCT {key}, {attribute_columns} FROM {source}) WHERE {key} IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def _orphan_codes_sql(column: str, value_expr: str, format_name: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, {value_expr}::VARCHAR AS orphan_value, count(*) AS row_count FROM arrivals
        WHERE orphan_value IS NOT NULL
            AND orphan_value NOT IN (SELECT code FROM {LABELS} WHERE format = '{format_name}')
        GROUP BY ALL"""


def _violations_sql(
    table: str, rule: str, column: str, violation_predicate: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS bad_values,
            coalesce(sum(n), 0)::BIGINT AS bad_rows, count(*) = 0 AS passed
        FROM (SELECT {column} AS value, count(*) AS n FROM "{table}" GROUP BY 1) WHERE {violation_predicate}"""


def _dimension_violations_sql(table: str, key: str) -> str:
    is_orphan = f'value IS NOT NULL AND NOT EXISTS (FROM "{table}" WHERE {key} = value)'
    return f"""{_violations_sql(table, f'key ({key})', key, 'value IS NULL OR n > 1')}
        UNION ALL {_violations_sql('songplays', f'{key} references {table}', key, is_orphan)}"""


def _column_violations_sql(
    table: str, required_columns: str, length_limited_columns: str = ""
) -> str:
    null_checks = [
        _violations_sql(table, f"{name} is required", name, "value IS NULL")
        for name in required_columns.split()
    ]
    length_checks = [
        _violations_sql(
            table, f"{name} is over 255 characters", name, "length(value) > 255"
        )
        for name in length_limited_columns.split()
    ]
    return _UNION.join(null_checks + length_checks)


STAR_CONSTRAINT_VIOLATIONS = f"""
    WITH songplays AS (
        SELECT ts AS start_time, {valid_id('user_id')} AS user_id, song_id, artist_id
        FROM {PLAYS} JOIN song_catalog ON song = title AND artist = artist_name
    ), users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM {LISTENER_PLAYS}),
    songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
    artists AS (SELECT DISTINCT artist_name AS name, COLUMNS('artist_') FROM song_catalog),
    "time" AS (SELECT DISTINCT ts AS start_time FROM {PLAYS})
    {_dimension_violations_sql('users', 'user_id')}
    UNION ALL {_dimension_violations_sql('songs', 'song_id')}
    UNION ALL {_dimension_violations_sql('artists', 'artist_id')}
    UNION ALL {_dimension_violations_sql('time', 'start_time')}
    UNION ALL {_column_violations_sql('songplays', 'start_time user_id')}
    UNION ALL {_column_violations_sql('users', 'first_name last_name level')}
    UNION ALL {_column_violations_sql('songs', 'title artist_id', 'title artist_id')}
    UNION ALL {_column_violations_sql('artists', 'name', 'artist_id name')}
    UNION ALL SELECT 'songplays', 'key (songplay_id)', 0, 0, true
    UNION ALL SELECT 'songs', 'artist_id references artists', 0, 0, true"""

EXPECTATION_RESULTS = f"""
    SELECT check_name, observed::BIGINT AS observed, expected::BIGINT AS expected,
        coalesce(observed = expected, false) AS passed
    FROM (VALUES
        ('users_null_id', 0, 0),
        ('songs_null_id', 0, 0),
        ('plays_without_user', (SELECT count(*) FROM {PLAYS} WHERE {valid_id('user_id')} IS NULL), 0),
        ('catalog_null_song_id', (SELECT count(*) FROM song_catalog WHERE song_id IS NULL), 0),
        ('level_values', (SELECT count(DISTINCT level) FROM {PLAYS}), 2),
        ('max_songs_per_file', (SELECT max(num_songs) FROM song_catalog), 1)
    ) results(check_name, observed, expected)"""

NULLS_IN_REQUIRED_COLUMNS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, {count_where(is_blank(f'{column}::VARCHAR'))} AS blank_count,
        count(*) = count({column}) AS passed FROM {source}"""
    for table, source, columns in (
        ("activity_log", PLAYS, "ts user_id first_name last_name level"),
        ("song_catalog", "song_catalog", "song_id title artist_id artist_name"),
        ("arrivals", "arrivals", "cicid i94port i94addr arrdate depdate occup"),
    )
    for column in columns.split()
)

ALL_NULL_ROWS = _UNION.join(
    f"""SELECT *, all_null_rows = 0 AS passed FROM (
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
            (SELECT count(*) FROM {table} WHERE COLUMNS(lambda c: c <> 'file_path') IS NULL) AS all_null_rows)"""
    for table in _SOURCES
)

CATALOG_SCHEMA_DIFFERENCES = """
    WITH declared AS (
        SELECT unnest(['num_songs', 'year']) AS column_name, 'int' AS expected_type
        UNION ALL SELECT unnest(['artist_id', 'artist_name', 'artist_location', 'song_id', 'title', 'genre']), 'string'
        UNION ALL SELECT unnest(['artist_latitude', 'artist_longitude', 'duration']), 'decimal(18,0)'
    ), present AS (
        SELECT column_name,
            CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS actual_type
        FROM (DESCRIBE song_catalog)
    )
    SELECT *, CASE WHEN expected_type = actual_type THEN 'ok' WHEN actual_type IS NULL THEN 'missing'
        WHEN expected_type IS NULL THEN 'unexpected' ELSE 'type_differs' END AS status, status = 'ok' AS passed
    FROM declared FULL JOIN present USING (column_name)"""

JOIN_COVERAGE = _UNION.join(
    [
        _join_coverage_sql(
            "plays_catalog",
            f"SELECT song, artist FROM {PLAYS}",
            "SELECT title, artist_name FROM song_catalog",
        ),
        _join_coverage_sql(
            "temperatures_airports",
            "SELECT upper(city), 0 FROM city_temperatures WHERE country = 'United States'",
            "SELECT upper(municipality), 0 FROM airports",
        ),
        _join_coverage_sql(
            "airports_demographics",
            "SELECT upper(municipality), 0 FROM airports",
            "SELECT upper(city), 0 FROM city_demographics",
        ),
    ]
)

DUPLICATE_DIMENSION_KEYS = _UNION.join(
    [
        _duplicate_keys_sql(
            "users", "user_id", "first_name, last_name, gender, level", LISTENER_PLAYS
        ),
        _duplicate_keys_sql(
            "songs", "song_id", "title, artist_id, year, duration", "song_catalog"
        ),
        _duplicate_keys_sql(
            "artists",
            "artist_id",
            "artist_name, artist_location, artist_latitude, artist_longitude",
            "song_catalog",
        ),
    ]
)

ORPHAN_ARRIVAL_CODES = _UNION.join(
    [
        _orphan_codes_sql("i94port", "i94port", "$i94prtl"),
        _orphan_codes_sql("i94addr", "i94addr", "i94addrl"),
        _orphan_codes_sql("i94cit", to_integer("i94cit"), "i94cntyl"),
        _orphan_codes_sql("i94res", to_integer("i94res"), "i94cntyl"),
    ]
)

CODE_FREQUENCIES = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS row_count,
        count(*) / (SELECT count(*) FROM {table}) AS share FROM {table} GROUP BY {column}"""
    for table, columns in (
        ("arrivals", "entdepa entdepd matflag visatype i94addr"),
        ("airports", "type"),
        ("city_demographics", "race"),
    )
    for column in columns.split()
)

LATE_AND_DUPLICATE_DELIVERIES = f"""
    WITH dated AS (
        SELECT *, {text_date('file_path[18:27]')} AS delivery_day FROM activity_log
    ), marked AS (
        SELECT delivery_day, delivery_day - epoch_ms(ts)::DATE AS delay,
            row_number() OVER (PARTITION BY session_id, item_in_session, ts ORDER BY delivery_day) = 1 AS is_new
        FROM dated WHERE delivery_day IS NOT NULL
    )
    SELECT delivery_day, count(*) AS row_count, {count_where('is_new')} AS new_events,
        {count_where('NOT is_new')} AS repeated_rows, {count_where('delay > 0')} AS late_rows,
            max(delay)::INT AS max_delay_days
    FROM marked GROUP BY ALL"""
