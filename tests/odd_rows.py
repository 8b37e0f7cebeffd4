"""Edge-case rows for a small raw zone. All data is synthetic, including the malformed lines."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence

from starwright.functions.times import DAY, HOUR, MINUTE
from starwright.plans.history.records import EXPORT_FIELDS
from tests import samples

STRINGS = [
    None,
    "",
    " ",
    " \t",
    "null",
    "007",
    'say "hi", then; go',
    "back\\slash",
    "Éa 😀",
    "x" * 256 + "y",
]
NUMERIC_STRINGS = [
    None,
    "",
    " 12 ",
    "-0.5",
    "+7",
    "1e2",
    ".5",
    "5.",
    "n/a",
    "NaN",
    "1,5",
    "1d",
    "0x10",
    "1" * 25,
]
DOUBLES = [None, 0.0, -1.5, 2.9, 3e9, 1e19, math.nan, math.inf]
TITLES = [
    *STRINGS,
    "morning tide",
    "Morning Tide ",
    "Mornin Tide",
    "Mourning Tides",
    "Evening Tide",
    "x" * 256 + "z",
]
ARTISTS = [*STRINGS, "alder", "Alder ", "Beech", "Cedar", "Alder & Beech"]
LENGTHS = [None, 0.0, 200.49, 200.5, 199.5, 201.0, -0.5]
CITIES = [
    None,
    "",
    "ELMFORD",
    "elmford",
    "Elmford ",
    "Oakham",
    "Éa 😀",
    'say "hi", then; go',
]
SAS_DAYS = [
    *DOUBLES,
    20453.0,
    20454.0,
    20545.9,
    20546.0,
    20700.0,
    20819.0,
    20820.0,
    2936549.0,
    2936550.0,
]
GAPS = [
    1,
    749,
    750,
    30 * MINUTE,
    HOUR + 1,
    7 * DAY,
    26 * DAY,
    28 * DAY,
    56 * DAY,
    57 * DAY,
    90 * DAY,
]

JSON_LINES = [
    "",
    " \t",
    "{}",
    "[]",
    "null",
    '"text"',
    "7",
    '[{"ts": 1, "sessionId": 2}]',
    '{"ts": 1, "sessionId": 2',
    '{"ts": 1, "sessionId": 2} trailing',
    '{"ts": 1, "sessionId": 2}{"ts": 3}',
    '{"ts": 1, "sessionId": 2},{"ts": 3}',
    '{"ts": 1, "sessionId": 2}]',
    '{"ts": 1, "sessionId": 2,}',
    "{'ts': 1, 'sessionId': 2}",
    '{"ts": 01, "sessionId": 2}',
    '{"length": NaN, "duration": NaN}',
    '{"title": "bad \\q escape", "song": "x"}',
    '{"song": "cut \\q,"title": "cut \\q,"ts": 1, "sessionId": 2}',
    ' {"ts": "15", "sessionId": "007", "page": "NextSong", "title": "\\u00e9\\n\\"", "song": "\\ud83d\\ude00"} ',
    '{"TS": 1, "sessionid": 2, "Title": "wrong case", "extra": {"ts": [1]}, "flag": true, "list": []}',
    '{"ts": -1, "sessionId": 1.5, "year": 1999.5, "duration": "12.5"}',
    '{"ts": 1e3, "sessionId": 2, "status": 3000000000, "year": 3000000000}',
    '{"status": "fine", "year": "unknown", "song_id": 5, "song": true, "duration": 1e2}',
    '{"userId": 7, "gender": "Female", "status": " 200 ", "year": 2e3, "artist_name": {"a":1}, "never": null}',
]
CSV_LINES = [
    "",
    "too,short",
    "a" + "," * 17,
    'stray"quote' + "," * 16,
    '"open' + "," * 16,
    '"closed"early' + "," * 16,
    '""' + "," * 16,
    '""""' + ',""' * 16,
    "#hash" + "," * 16,
]
AMENDED_LABELS = """/* value $i94prtl 'GHO' = 'GHOST'; it's only a comment */\r
proc format ; 'OUT' = 'OUTSIDE' ;\r
value $i94prtl\r
\t'ELM'\t=\t'ELMFORD , EF (NEW), X'\r
  /* 'HID' = 'HIDDEN' */ ' PAD ' = ' O''HARE; A=B, EF' 'OAK' = 'FIRST' 'OAK' = 'OAKHAM, Abroad' 'TWO'='ELMFORD,WF';\r
value i94cntyl 0 = 'NOWHERE' 102='SUDLAND, NEW';"""


def _make_variants(base_row: Mapping, **edge_cases: Sequence) -> list[dict]:
    """Return the base row twice, one row per edge-case value, then rows with random combinations of those values."""
    rng = random.Random(len(edge_cases))
    single_field_rows = [
        {**base_row, name: value}
        for name, values in edge_cases.items()
        for value in values
    ]
    random_rows = [
        {
            **base_row,
            **{
                name: rng.choice(values)
                for name, values in edge_cases.items()
                if rng.random() < 0.4
            },
        }
        for _ in range(200)
    ]
    return [
        dict(base_row),
        dict(base_row),
        *single_field_rows,
        *random_rows,
        *random_rows[:10],
    ]


def _number_lines(file_path: str, lines: Sequence[str]) -> list[dict]:
    return [
        {"file_path": file_path, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _events() -> list[dict]:
    return _make_variants(
        samples.EVENT,
        session_id=[0, 2, 3, 182, 338, 2**40],
        item_in_session=[1, 2, 3, 4, 5000, 2**33],
        ts=[-1, *[samples.MONDAY_NOON + gap for gap in GAPS]],
        user_id=[
            None,
            "",
            " 7",
            "007",
            "0",
            "10",
            "15",
            "-3",
            "7.0",
            "x7",
            "٧",
            "9" * 18,
            "9" * 19,
        ],
        artist=ARTISTS,
        song=TITLES,
        length=LENGTHS,
        first_name=STRINGS,
        gender=[None, "M"],
        level=[None, "", "paid", "Paid"],
        location=STRINGS,
        page=["", "nextsong", "NextSong ", "Home", "Upgrade", "Submit Upgrade"],
        status=[None, 399, 400],
        file_path=[
            "log_data/2018/12/2018-12-01-a-events.json",
            "log_data/2019/02/2019-02-30-a-events.json",
            "log_data/2018/10/2018-10-01-a-events.json",
            "elsewhere.json",
        ],
    )


def _songs() -> list[dict]:
    songs = _make_variants(
        samples.SONG,
        song_id=[*STRINGS, "SO0", "SO2", "SO2 ", "so2"],
        title=TITLES,
        artist_id=[*STRINGS, "AR0", "AR2", "AR3"],
        artist_name=ARTISTS,
        artist_location=[*STRINGS, "two\nlines"],
        artist_latitude=[None],
        duration=[*LENGTHS, 1e18],
        year=[None, 0, -5, 2005],
        num_songs=[None, 2],
    )
    return [
        {**song, "file_path": f"song_data/{index % 3}/{index}.json"}
        for index, song in enumerate(songs)
    ]


def _arrivals() -> list[dict]:
    flags = [None, "", "null", "g", "?", "I"]
    records = _make_variants(
        samples.ARRIVAL,
        cicid=[*DOUBLES, 2.0, *map(float, range(3, 40))],
        i94yr=[None, 2015.5],
        i94mon=[None, 6.0, 6.5, 12.0],
        i94cit=DOUBLES,
        i94res=DOUBLES,
        i94mode=[None, 9.0],
        i94port=[None, "", "elm", "ELM ", "OAK", "PAD", "TWO", "GHO", "HID"],
        i94addr=[None, "", "ef", "99", "007", "A/B=C"],
        arrdate=SAS_DAYS,
        depdate=SAS_DAYS,
        dtadfile=[None, "2016041", "20160230", "99991231", "00000101", " 20160401"],
        dtaddto=[None, "D/S", "d/s", "04052016", "4052016", "13012016"],
        entdepa=flags,
        entdepd=flags,
        occup=[None, ""],
        biryear=[None, 1896.0, 1897.0, 2016.0, 2017.0],
        gender=[None, "M"],
        airline=[None, "", "YY"],
        visatype=[None, "b2", "F1", "WB", "??"],
        file_path=[
            "arrival_data/2016-06-a.sas7bdat",
            "arrival_data/2016-07-a.sas7bdat",
        ],
    )
    return [
        *records,
        dict.fromkeys(samples.ARRIVAL) | {"file_path": samples.ARRIVAL["file_path"]},
    ]


def _airports() -> list[dict]:
    return _make_variants(
        samples.AIRPORT,
        ident=[None, "", "E2"],
        type=[None, "Heliport", "closed"],
        name=[*STRINGS, "two\nlines"],
        elevation_ft=NUMERIC_STRINGS,
        iso_region=[None, "US", "US-U-A", "US-WF", "XX-LONGREGION"],
        municipality=CITIES,
        coordinates=[
            None,
            "",
            "1.005,-1.005",
            "36.2",
            "a, 36.2",
            "-95.5, 36.2, 7",
            "-179.99, 10",
            "5, 89.99",
            "181,0",
        ],
    )


def _readings() -> list[dict]:
    monthly_readings = [
        {
            **samples.READING,
            "dt": f"{year}-{month:02d}-01",
            "average_temperature": str(month + year % 7 / 4),
        }
        for year in range(2012, 2017)
        for month in range(1, 13)
    ]
    boundary_coords = [
        {"latitude": "10.0N", "longitude": "179.95E"},
        {"latitude": "90N", "longitude": "100W"},
    ]
    variants = _make_variants(
        samples.READING,
        dt=[
            None,
            "2016-4-1",
            "2016-02-30",
            "2016-04-01 ",
            "2015-04-15",
            "1743-11-01",
            "0000-01-01",
        ],
        average_temperature=NUMERIC_STRINGS[:-1],
        city=CITIES,
        country=[None, "united states", "Sudland"],
        latitude=[None, "", "N", "36.20n", "36.20S", "-36.20N", "36.21N", "95N"],
        longitude=[None, "95.52", "95.49W", "95.52E"],
    )
    return [
        *monthly_readings,
        *[samples.READING | coords for coords in boundary_coords],
        *variants,
    ]
