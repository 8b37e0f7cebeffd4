"""Shared fragments of the DuckDB reference SQL that defines each query's expected result.

Every package has an ``expected_sql`` module alongside its queries, and the tests compare the two. The reference
SQL favors readability over scalability and shares no logic with the Spark code.
"""

NUMERIC_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def valid_id(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN TRY_CAST({expr} AS BIGINT) END"


def number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{NUMERIC_PATTERN}') THEN TRY_CAST(trim({expr}, ' ') AS DOUBLE) END"


def to_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"TRY_CAST(trunc({expr}) AS {sql_type})"


def is_blank(expr: str) -> str:
    return rf"regexp_full_match({expr}, '[ \t\r\n]*')"


def staged_text(expr: str, width: int = 256) -> str:
    return f"CASE WHEN NOT {is_blank(expr)} THEN substr({expr}, 1, {width}) END"


def sas_date(days: str) -> str:
    return f"CASE WHEN trunc({days}) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + {to_integer(days, 'INT')} END"


def text_date(expr: str, date_format: str = "%Y-%m-%d") -> str:
    parsed = f"try_strptime({expr}, '{date_format}')::DATE"
    return f"CASE WHEN strftime({parsed}, '{date_format}') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def is_json_object(line: str) -> str:
    """Build a predicate that checks whether a line is a strictly valid JSON object.

    DuckDB accepts trailing commas, NaN and Infinity, so these are explicitly rejected outside string literals.
    """
    outside_strings = rf"""regexp_replace({line}, '"([^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({outside_strings}, '(?i),\s*[}}\]]|nan|inf')"
    )
    return rf"(json_valid({line}) AND regexp_matches({line}, '^\s*\{{') AND NOT {has_nonstandard_syntax})"


PLAYS = "(SELECT * FROM activity_log WHERE page = 'NextSong')"
LISTENER_EVENTS = f"""(
    SELECT * REPLACE ({valid_id('user_id')} AS user_id) FROM activity_log WHERE {valid_id('user_id')} IS NOT NULL
)"""
LISTENER_PLAYS = f"(SELECT * FROM {LISTENER_EVENTS} WHERE page = 'NextSong')"

LABELS = r"""(
    WITH listed AS (
        SELECT file_path, regexp_extract_all(content, '(?s)/\*.*?\*/|''(?:[^'']|'''')*''|[;=]|[^\s;=''/]+') AS tokens
        FROM label_files
    ), tokens AS (
        SELECT file_path, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM listed
    ), statements AS (
        SELECT *,
            count(*) FILTER (WHERE token = ';') OVER (
                PARTITION BY file_path ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS statement,
            trim(CASE WHEN token LIKE '''%' THEN replace(token[2:-2], '''''', '''') ELSE token END, ' ') AS text
        FROM tokens WHERE token NOT LIKE '/*%'
    ), entries AS (
        SELECT file_path, place, token, first(token) OVER w AS keyword, nth_value(token, 2) OVER w AS format,
            lag(text) OVER w AS code, lead(text) OVER w AS label
        FROM statements WINDOW w AS (PARTITION BY file_path, statement ORDER BY place)
    )
    SELECT format, code, label FROM entries WHERE token = '=' AND keyword = 'value'
    QUALIFY row_number() OVER (PARTITION BY format, code ORDER BY file_path DESC, place DESC) = 1
)"""
PORTS = f"""(
    SELECT code AS port_code, trim(split_part(label, ',', 1), ' ') AS city FROM {LABELS} WHERE format = '$i94prtl'
)"""

VISA_CATEGORY = """CASE
    WHEN visatype IN ('B1', 'E1', 'E2', 'I', 'I1', 'GMB', 'WB') THEN 1
    WHEN visatype IN ('B2', 'WT', 'CP', 'CPL', 'GMT', 'SBP') THEN 2
    WHEN visatype IN ('F1', 'F2', 'M1', 'M2') THEN 3
    ELSE 0 END"""
