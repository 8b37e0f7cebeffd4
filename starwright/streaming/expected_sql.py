"""DuckDB SQL for the expected result of each incremental load after all input is processed."""

from starwright.expected_sql import (
    LISTENER_PLAYS,
    count_where,
    is_blank,
    is_json_object,
    valid_id,
)
from starwright.plans.star.expected_sql import USERS_FIRST_AND_LAST_SEEN

CURRENT_USERS = USERS_FIRST_AND_LAST_SEEN

UNIQUE_EVENTS = """
    SELECT DISTINCT session_id, item_in_session, epoch_ms(ts) AS event_time, page, user_id, artist, song
    FROM activity_log"""

HOURLY_ACTIVITY = f"""
    SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, level, count(*) AS events,
        {count_where("page = 'NextSong'")} AS plays,
            coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) AS play_seconds,
        {count_where('status >= 400')} AS errors
    FROM activity_log GROUP BY ALL"""

LISTENING_SESSIONS = f"""
    WITH paused AS (
        SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 30 * 60 * 1000 AS after_pause
        FROM {LISTENER_PLAYS}
    ), numbered AS (
        SELECT *, {count_where('after_pause')} OVER (PARTITION BY user_id ORDER BY ts) AS spell FROM paused
    )
    SELECT user_id, epoch_ms(min(ts)) AS spell_start, epoch_ms(max(ts)) AS spell_end, count(*) AS plays
    FROM numbered GROUP BY user_id, spell"""

LINES_BY_STATUS = f"""
    WITH parsed AS MATERIALIZED (
        SELECT file_path, line, CASE WHEN {is_json_object('line')} THEN line END AS record FROM log_lines
    ), judged AS (
        SELECT file_path, record ->> '$.page' AS page, CASE
            WHEN {is_blank('line')} THEN 'blank'
            WHEN record IS NULL THEN 'malformed'
            WHEN {valid_id("(record ->> '$.ts')")} IS NULL OR {valid_id("(record ->> '$.sessionId')")} IS NULL
                THEN 'incomplete'
            ELSE 'accepted' END AS verdict
        FROM parsed
    )
    SELECT file_path, count(*) AS lines, {count_where("verdict = 'blank'")} AS blank,
        {count_where("verdict = 'malformed'")} AS malformed, {count_where("verdict = 'incomplete'")} AS incomplete,
        {count_where("verdict = 'accepted'")} AS accepted,
            {count_where("verdict = 'accepted' AND page = 'NextSong'")} AS plays
    FROM judged GROUP BY ALL"""
