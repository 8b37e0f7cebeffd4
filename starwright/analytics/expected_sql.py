"""DuckDB reference queries for the expected report results, including exact values for the approximate reports."""

from starwright.expected_sql import (
    LABELS,
    LISTENER_EVENTS,
    LISTENER_PLAYS,
    PLAYS,
    PORTS,
    VISA_CATEGORY,
    count_where,
    to_integer,
    number,
    sas_date,
    text_date,
    valid_id,
)

_SITE = "city, country, latitude, longitude"
_WEEK = "date_trunc('week', epoch_ms(ts))::DATE"
_MONTH = "date_trunc('month', epoch_ms(ts))::DATE"
_STAY = f"({to_integer('depdate', 'INT')}::DOUBLE - {to_integer('arrdate', 'INT')})"
_READINGS = f"""(
    SELECT *, {text_date('dt')} AS date, {number('average_temperature')} AS value
    FROM (SELECT DISTINCT * FROM city_temperatures)
    WHERE date IS NOT NULL AND value IS NOT NULL
)"""
SITE_READINGS = f"""(
    SELECT DISTINCT {_SITE}, date, value FROM {_READINGS} WHERE city || country || latitude || longitude IS NOT NULL
)"""


def _zero_if_negligible(value: str) -> str:
    return f"CASE WHEN abs({value}) <= 1e-9 THEN 0 ELSE {value} END"


def _match_outcome_sql(rule: str, duration_predicate: str) -> str:
    return f"""
        SELECT '{rule}' AS rule, count(*) AS plays, {count_where('n = 0')} AS unmatched,
            {count_where('n = 1')} AS matched_once,
            {count_where('n > 1')} AS matched_many, coalesce(sum(n), 0)::BIGINT AS joined_rows
        FROM (SELECT (SELECT count(*) FROM song_catalog
            WHERE title = song AND artist_name = artist AND {duration_predicate}) AS n FROM {PLAYS})"""


def _pagerank_iteration_cte(iteration: int) -> str:
    return f"""scores_{iteration + 1} AS MATERIALIZED (
        SELECT artist, 0.15 / n + 0.85 * (coalesce(inflow, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores_{iteration}
            WHERE artist NOT IN (SELECT source FROM edges)) / n) AS score
        FROM artists LEFT JOIN (
            SELECT target AS artist, sum(score * share) AS inflow FROM edges JOIN scores_{iteration} s ON source = s.artist
            GROUP BY target
        ) USING (artist))"""


PAID_PLAYS_BY_DECADE = f"""
    SELECT released // 10 * 10 AS decade, count(*) AS plays, count(DISTINCT session_id) AS sessions
    FROM (
        SELECT session_id, (SELECT min(year) FROM song_catalog
            WHERE title = song AND artist_name = artist AND year > 0) AS released
        FROM {PLAYS} WHERE level = 'paid'
    ) WHERE released IS NOT NULL GROUP BY ALL"""

MONTHLY_CHART = f"""
    SELECT month, row_number() OVER (PARTITION BY month ORDER BY plays DESC, title, artist_name)::INT AS position,
        song_id, title, artist_name, plays, listeners
    FROM (
        SELECT {_MONTH} AS month, song_id, title, artist_name, count(*) AS plays,
            count(DISTINCT {valid_id('user_id')}) AS listeners
        FROM (SELECT DISTINCT session_id, item_in_session, ts, user_id, artist, song FROM {PLAYS})
        JOIN (SELECT title, artist_name, min(song_id) AS song_id FROM song_catalog WHERE song_id IS NOT NULL
            GROUP BY ALL)
            ON title = song AND artist_name = artist
        GROUP BY ALL
    ) QUALIFY position <= 10"""

WEEKLY_ARTIST_PLAYS = f"""
    WITH counts AS (
        SELECT artist, {_WEEK} AS week_start, count(*) AS plays
        FROM (SELECT DISTINCT session_id, item_in_session, ts, artist FROM {PLAYS} WHERE artist <> '') GROUP BY ALL
    )
    SELECT c.*, coalesce(p.plays, 0) AS previous_plays,
        sum(c.plays) OVER (PARTITION BY c.artist ORDER BY c.week_start)::BIGINT AS running_plays,
        c.plays / sum(c.plays) OVER (PARTITION BY c.week_start) AS week_share
    FROM counts c LEFT JOIN counts p ON p.artist = c.artist AND p.week_start = c.week_start - 7"""

LISTENING_CUBE = f"""
    SELECT grouping(weekday, hour, level)::INT AS totalled, weekday, hour, level, count(*) AS plays,
        count(DISTINCT {valid_id('user_id')}) AS listeners, sum(length) AS seconds
    FROM (SELECT *, (isodow(epoch_ms(ts)) - 1)::INT AS weekday, hour(epoch_ms(ts))::INT AS hour FROM {PLAYS})
    GROUP BY CUBE (weekday, hour, level) HAVING count(*) > 0"""

SESSION_SUMMARIES = f"""
    SELECT session_id, min({valid_id('user_id')}) AS user_id, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended,
        count(*) AS events, {count_where("page = 'NextSong'")} AS plays,
        coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) AS play_seconds,
        first(page ORDER BY item_in_session, ts, page) AS entry_page,
            last(page ORDER BY item_in_session, ts, page) AS exit_page
    FROM (SELECT DISTINCT session_id, item_in_session, ts, page, user_id, length FROM activity_log)
    GROUP BY session_id"""

UPGRADE_FUNNEL = f"""
    WITH events AS {LISTENER_EVENTS}, played AS (
        SELECT user_id, min(ts) AS t1 FROM events WHERE page = 'NextSong' AND level = 'free' GROUP BY ALL
    ), viewed AS (
        SELECT *, (SELECT min(ts) FROM events WHERE user_id = f.user_id AND page = 'Upgrade' AND ts >= t1) AS t2
        FROM played f
    ), upgraded AS (
        SELECT *, (SELECT min(ts) FROM events WHERE user_id = f.user_id AND page = 'Submit Upgrade' AND ts >= t2) AS t3
        FROM viewed f
    )
    SELECT user_id, epoch_ms(t1) AS first_free_play, epoch_ms(t2) AS viewed_at, epoch_ms(t3) AS upgraded_at,
        CASE WHEN t3 IS NOT NULL THEN 3 WHEN t2 IS NOT NULL THEN 2 ELSE 1 END AS stage
    FROM upgraded"""

WEEKLY_RETENTION = f"""
    WITH weeks AS (
        SELECT user_id, {_WEEK} AS week, min({_WEEK}) OVER (PARTITION BY user_id) AS cohort_week FROM {LISTENER_PLAYS}
    )
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS active, cohort_size,
        count(DISTINCT user_id) / cohort_size AS retention
    FROM weeks JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
        USING (cohort_week)
    GROUP BY cohort_week, weeks_since, cohort_size"""

ROLLING_LISTENERS = f"""
    WITH active AS (SELECT DISTINCT user_id, epoch_ms(ts)::DATE AS played FROM {LISTENER_PLAYS})
    SELECT day, count(DISTINCT user_id) FILTER (WHERE played = day) AS active_1d,
        count(DISTINCT user_id) FILTER (WHERE played > day - 7) AS active_7d, count(DISTINCT user_id) AS active_28d
    FROM (SELECT DISTINCT played AS day FROM active) JOIN active ON played > day - 28 AND played <= day GROUP BY day"""

MATCH_RULE_OUTCOMES = f"""
    {_match_outcome_sql('title_artist', 'true')}
    UNION ALL {_match_outcome_sql('exact_duration', 'length = duration')}
    UNION ALL {_match_outcome_sql('rounded_duration', 'round(length) = round(duration)')}"""

NEAREST_TITLES = f"""
    WITH missed AS (
        SELECT artist, song, count(*) AS plays FROM {PLAYS} ANTI JOIN song_catalog
            ON artist = artist_name AND song = title
        WHERE artist <> '' AND song <> '' GROUP BY ALL
    ), compared AS (
        SELECT artist, song, song_id, title, regexp_extract_all(lower(trim(song, ' ')), '(?s).') AS a,
            regexp_extract_all(lower(trim(title, ' ')), '(?s).') AS b
        FROM missed JOIN song_catalog ON lower(trim(artist, ' ')) = lower(trim(artist_name, ' '))
        WHERE song_id IS NOT NULL AND title IS NOT NULL
    ), measured AS (
        -- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
        SELECT *, levenshtein(
            coalesce(array_to_string([chr(list_position(letters, c)) FOR c IN a], ''), ''),
            coalesce(array_to_string([chr(list_position(letters, c)) FOR c IN b], ''), ''))::INT AS distance
        FROM (SELECT *, list_distinct(a || b) AS letters FROM compared)
    )
    SELECT artist, song, plays, song_id AS suggested_song_id, title AS suggested_title, distance
    FROM missed LEFT JOIN (FROM measured WHERE distance <= 2) USING (artist, song)
    QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id, title) = 1"""

ARTIST_IDENTITY_GROUPS = """
    WITH RECURSIVE credits AS (
        SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name FROM song_catalog
        WHERE trim(artist_id, ' ') <> ''
    ), links AS (
        SELECT DISTINCT a.artist_id AS one, b.artist_id AS other FROM credits a JOIN credits b USING (name)
    ), reach(artist_id, reached) AS (
        SELECT artist_id, artist_id FROM credits
        UNION SELECT artist_id, other FROM reach JOIN links ON reached = one
    )
    SELECT artist_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY artist_id"""

ARTIST_COOCCURRENCE = f"""
    WITH heard AS (
        SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
        FROM (SELECT DISTINCT session_id, artist FROM {PLAYS} WHERE artist <> '')
    )
    SELECT a.artist, row_number() OVER (PARTITION BY a.artist ORDER BY count(*) DESC, b.artist)::INT AS position,
        b.artist AS other_artist, count(*) AS shared_sessions,
            count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
    FROM heard a JOIN heard b ON a.session_id = b.session_id AND a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions HAVING count(*) >= 2 QUALIFY position <= 5"""

ARTIST_PAGE_RANK = f"""
    WITH heard AS (
        SELECT artist, lag(artist) OVER (PARTITION BY session_id ORDER BY item_in_session, artist) AS source
        FROM (SELECT DISTINCT session_id, item_in_session, artist FROM {PLAYS} WHERE artist <> '')
    ), edges AS MATERIALIZED (
        SELECT source, artist AS target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
        FROM heard WHERE source <> artist GROUP BY source, artist
    ), artists AS MATERIALIZED (
        SELECT artist, {count_where('source <> artist')} AS incoming, count(*) OVER () AS n FROM heard GROUP BY artist
    ), scores_0 AS (SELECT artist, 1 / n AS score FROM artists),
    {', '.join(_pagerank_iteration_cte(iteration) for iteration in range(20))}
    SELECT artist, score, incoming FROM scores_20 JOIN artists USING (artist)"""

EXACT_ARTIST_LISTENERS = f"""
    SELECT artist, count(*) AS plays, count(DISTINCT {_MONTH})::INT AS months, count(DISTINCT user_id) AS listeners
    FROM {LISTENER_PLAYS} WHERE artist <> '' GROUP BY ALL"""

EXACT_SONG_PLAYS = f"SELECT artist, song, count(*) AS plays FROM {PLAYS} WHERE artist <> '' AND song <> '' GROUP BY ALL"

SORTED_STAYS_BY_PORT = f"""
    SELECT i94port AS port_code, list({_STAY} ORDER BY {_STAY}) AS stays
    FROM arrivals WHERE i94port IS NOT NULL AND {_STAY} >= 0 GROUP BY ALL"""

ARRIVALS_BY_ORIGIN = f"""
    SELECT month, country_code, visa_category, mode_code, c.label AS country, m.label AS mode, count(*) AS arrivals
    FROM (
        SELECT date_trunc('month', {sas_date('arrdate')})::DATE AS month, {to_integer('i94res', 'INT')} AS country_code,
            {VISA_CATEGORY} AS visa_category, {to_integer('i94mode', 'INT')} AS mode_code
        FROM (SELECT DISTINCT cicid, arrdate, i94res, i94mode, visatype FROM arrivals
            WHERE cicid IS NOT NULL AND {sas_date('arrdate')} IS NOT NULL)
    )
    LEFT JOIN {LABELS} c ON c.format = 'i94cntyl' AND c.code = country_code::VARCHAR
    LEFT JOIN {LABELS} m ON m.format = 'i94model' AND m.code = mode_code::VARCHAR
    GROUP BY ALL"""

AIRLINE_VISITORS = """
    SELECT airline, gender, CASE WHEN i94yr - biryear BETWEEN 0 AND 119
        THEN floor((i94yr - biryear) / 10)::INT * 10 END AS age_band,
        count(DISTINCT cicid) AS visitors, count(DISTINCT i94port) AS ports
    FROM (SELECT DISTINCT cicid, i94yr, i94port FROM arrivals)
    JOIN (SELECT DISTINCT cicid, airline FROM arrivals WHERE airline IS NOT NULL) USING (cicid)
    JOIN (SELECT DISTINCT cicid, biryear, gender FROM arrivals) USING (cicid)
    GROUP BY ALL"""

STAYS_BY_VISA = f"""
    WITH latest AS (
        SELECT visatype, {_STAY} AS stay, {sas_date('depdate')} > {text_date('dtaddto', '%m%d%Y')} AS left_late
        FROM (SELECT * REPLACE ({to_integer('arrdate', 'INT')} AS arrdate, {to_integer('depdate', 'INT')} AS depdate)
            FROM arrivals)
        WHERE cicid IS NOT NULL AND arrdate IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cicid
            ORDER BY file_path DESC, depdate DESC, arrdate DESC, visatype DESC, dtaddto DESC) = 1
    )
    SELECT visatype AS visa_type, count(*) AS visits, {count_where('stay IS NULL')} AS open_visits,
        {count_where('stay < 0')} AS bad_visits, avg(stay) FILTER (WHERE stay >= 0) AS mean_stay,
        median(stay) FILTER (WHERE stay >= 0) AS median_stay, {count_where('stay >= 0 AND left_late')} AS overstays
    FROM latest GROUP BY ALL"""

VISITORS_PRESENT = f"""
    WITH visits AS (
        SELECT i94addr AS state_code, min({to_integer('arrdate', 'INT')}) AS begins,
            max({to_integer('depdate', 'INT')}) AS ends
        FROM arrivals WHERE cicid IS NOT NULL AND {to_integer('arrdate', 'INT')} IS NOT NULL AND i94addr IS NOT NULL
        GROUP BY cicid, i94addr
    )
    SELECT state_code, {sas_date('d')} AS day, count(*) AS present,
        {count_where('begins = d')} AS arrived, {count_where('ends = d')} AS departed
    FROM visits JOIN range(DATE '2016-01-01' - DATE '1960-01-01', DATE '2017-01-01' - DATE '1960-01-01') days(d)
        ON begins <= d AND d <= coalesce(ends, 1e9)
    GROUP BY state_code, d"""

_CITIES = f"""(
    SELECT upper(city) AS city, state_code, coalesce(max({to_integer(number('male_population'))}), 0)
        + coalesce(max({to_integer(number('female_population'))}), 0) AS people,
        coalesce(max({to_integer(number('foreign_born'))}), 0) AS born_abroad
    FROM city_demographics WHERE city IS NOT NULL AND state_code IS NOT NULL GROUP BY 1, 2
)"""

PORT_CITY_PROFILES = f"""
    WITH ports AS (
        SELECT code AS port_code, trim(split_part(label, ',', 1), ' ') AS city,
            CASE WHEN regexp_full_match(next_word, '[A-Z][A-Z]') THEN next_word END AS state_code
        FROM (SELECT *, split_part(ltrim(split_part(label, ',', 2), ' '), ' ', 1) AS next_word FROM {LABELS})
        WHERE format = '$i94prtl'
    )
    SELECT p.*, (SELECT count(DISTINCT cicid) FROM arrivals WHERE i94port = port_code) AS visitors, (
        SELECT count(DISTINCT ident) FROM airports
        WHERE upper(municipality) = upper(p.city) AND iso_region = 'US-' || p.state_code
    ) AS airports, people AS residents
    FROM ports p LEFT JOIN {_CITIES} c ON c.city = upper(p.city) AND c.state_code = p.state_code"""

VISITORS_PER_RESIDENT = f"""
    WITH cities AS {_CITIES}, states AS (
        SELECT state_code, count(*) AS cities, sum(people)::BIGINT AS residents, sum(born_abroad) AS born_abroad,
            (SELECT count(DISTINCT cicid) FROM arrivals WHERE i94addr = state_code) AS visitors
        FROM cities GROUP BY state_code
    )
    SELECT state_code, cities, residents, visitors, 1000 * visitors / nullif(residents, 0) AS visitors_per_1000,
        born_abroad / nullif(residents, 0) AS foreign_born_share
    FROM states"""

PORT_MONTH_CLIMATE = f"""
    WITH traffic AS (
        SELECT port_code, date_trunc('month', {sas_date('arrdate')})::DATE AS month, city,
            count(DISTINCT cicid) AS visitors
        FROM arrivals JOIN {PORTS} ON i94port = port_code WHERE cicid IS NOT NULL AND month IS NOT NULL GROUP BY ALL
    )
    SELECT t.*, count(value) AS readings, {_zero_if_negligible('avg(value)')} AS avg_temp
    FROM traffic t LEFT JOIN {_READINGS} r
        ON country = 'United States' AND upper(r.city) = t.city AND date_trunc('month', date) = month
    GROUP BY ALL"""

TEMPERATURE_ANOMALIES = f"""
    SELECT {_SITE}, month(date)::INT AS month, max(value) FILTER (WHERE year(date) = 2016) AS temp_2016,
        count(earlier) AS baseline_readings, {_zero_if_negligible('avg(earlier)')} AS normal_temp, max(earlier) AS record_high,
        coalesce(temp_2016 > record_high, false) AS is_record
    FROM (SELECT *, CASE WHEN year(date) < 2016 THEN value END AS earlier FROM {SITE_READINGS})
    GROUP BY {_SITE}, month HAVING temp_2016 IS NOT NULL"""

WARMING_TRENDS = f"""
    WITH months AS (
        SELECT {_SITE}, year(date)::INT AS y, avg(value) AS v FROM {SITE_READINGS} GROUP BY {_SITE}, y, month(date)
    ), complete AS (
        SELECT {_SITE}, y, avg(v) AS v FROM months GROUP BY ALL HAVING count(*) = 12
    )
    SELECT {_SITE}, count(*)::INT AS years, min(y) AS first_year, max(y) AS last_year,
        {_zero_if_negligible('10 * regr_slope(v, y)')} AS degrees_per_decade,
        {_zero_if_negligible('avg(v) + regr_slope(v, y) * (2016 - avg(y))')} AS fitted_2016
    FROM complete GROUP BY ALL HAVING count(*) >= 3"""

NEAREST_SITES = rf"""
    WITH places AS (
        SELECT DISTINCT ident, coordinates, {number("split_part(coordinates, ',', 1)")} AS lon,
            {number("split_part(coordinates, ',', 2)")} AS lat
        FROM airports WHERE ident IS NOT NULL AND len(string_split(coordinates, ',')) = 2 AND abs(lon) <= 180
            AND abs(lat) <= 90
    ), sites AS (
        SELECT DISTINCT city, latitude, longitude,
            {number('latitude[:-2]')} * if(latitude[-1] = 'S', -1, 1) AS y,
            {number('longitude[:-2]')} * if(longitude[-1] = 'W', -1, 1) AS x
        FROM city_temperatures
        WHERE city IS NOT NULL AND regexp_full_match(latitude, '[0-9.]+[NS]')
            AND regexp_full_match(longitude, '[0-9.]+[EW]')
            AND abs(x) <= 180 AND abs(y) <= 90
    ), near AS (
        SELECT ident, coordinates, city, latitude, longitude, 2 * 6371 * asin(sqrt(least(1,
            sin(radians(y - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(y)) * sin(radians(x - lon) / 2) ^ 2
        ))) AS distance_km
        FROM places JOIN sites ON y BETWEEN lat - 0.25 AND lat + 0.25 WHERE distance_km <= 25
    )
    SELECT ident, coordinates, city AS site_city, latitude AS site_latitude, longitude AS site_longitude, distance_km
    FROM places LEFT JOIN near USING (ident, coordinates)
    QUALIFY row_number() OVER (PARTITION BY ident, coordinates
        ORDER BY round(distance_km, 9), city, latitude, longitude) = 1"""
