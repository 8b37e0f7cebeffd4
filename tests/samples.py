"""A typical sample row for each source, and helpers for writing rows to files. All names and records are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starwright.plans.history.records import EXPORT_FIELDS

# 2018-11-05 12:00:00.250 UTC, a Monday.
MONDAY_NOON = 1541419200250

EVENT = {
    "session_id": 1,
    "item_in_session": 0,
    "ts": MONDAY_NOON,
    "user_id": "7",
    "artist": "Alder",
    "auth": "Logged In",
    "first_name": "Ona",
    "gender": "F",
    "last_name": "Birch",
    "length": 200.25,
    "level": "free",
    "location": "Elmford, EF",
    "method": "PUT",
    "page": "NextSong",
    "registration": 1.5e12,
    "song": "Morning Tide",
    "status": 200,
    "user_agent": '"Loom/5.0"',
    "file_path": "log_data/2018/11/2018-11-05-a-events.json",
}
SONG = {
    "file_path": "song_data/A/A/A/one.json",
    "num_songs": 1,
    "artist_id": "AR1",
    "artist_latitude": 1.5,
    "artist_longitude": -2.5,
    "artist_location": "Elmford",
    "artist_name": "Alder",
    "song_id": "SO1",
    "title": "Morning Tide",
    "duration": 200.25,
    "year": 1999,
}
ARRIVAL = {
    "cicid": 1.0,
    "i94yr": 2016.0,
    "i94mon": 4.0,
    "i94cit": 101.0,
    "i94res": 102.0,
    "i94port": "ELM",
    "arrdate": 20545.0,
    "i94mode": 1.0,
    "i94addr": "EF",
    "depdate": 20555.0,
    "count": 1.0,
    "dtadfile": "20160401",
    "visapost": "OAK",
    "occup": "STU",
    "entdepa": "G",
    "entdepd": "R",
    "matflag": "M",
    "biryear": 1980.0,
    "dtaddto": "06302016",
    "gender": "F",
    "insnum": "0042",
    "airline": "ZZ",
    "admnum": 40000012433.0,
    "fltno": "00017",
    "visatype": "B2",
    "validres": 1.0,
    "review_note": "seen",
    "file_path": "arrival_data/2016-04-a.sas7bdat",
}
AIRPORT = {
    "ident": "E1",
    "type": "heliport",
    "name": "Elmford Field",
    "elevation_ft": "582.0",
    "iso_region": "US-EF",
    "municipality": "Elmford",
    "iata_code": "ELM",
    "coordinates": "-95.505, 36.204",
}
READING = {
    "dt": "2016-04-01",
    "average_temperature": "13.5",
    "average_temperature_uncertainty": "0.25",
    "city": "Elmford",
    "country": "United States",
    "latitude": "36.20N",
    "longitude": "95.52W",
}
CITY = {
    "city": "Elmford",
    "state_code": "EF",
    "race": "Asian",
    "male_population": "100",
    "female_population": "120.0",
    "number_of_veterans": "7",
    "foreign_born": "30",
    "median_age": "33.1",
    "average_household_size": "2.24",
}
LABEL_FILE = {
    "file_path": "label_data/2015.sas",
    "content": """
        value i94cntyl 101 = 'NORDLAND' 102 = 'SUDLAND' ;
        value $i94prtl 'ELM' = 'ELMFORD, EF  ' 'OAK' = 'OAKHAM' ;
        value i94model 1 = 'Air' ;
        value i94addrl 'EF'='EASTFOLD' ;
    """,
}
_LINE = {"file_path": "", "line_no": 1, "line": ""}
_TABLES = {
    "activity_log": EVENT,
    "song_catalog": SONG,
    "log_lines": _LINE,
    "song_files": LABEL_FILE,
    "event_csv_lines": _LINE,
    "arrivals": ARRIVAL,
    "airports": AIRPORT,
    "city_temperatures": READING,
    "city_demographics": CITY,
    "label_files": LABEL_FILE,
}


def event(**overrides) -> dict:
    return EVENT | overrides


def song(**overrides) -> dict:
    return SONG | overrides


def make_arrival(**overrides) -> dict:
    return ARRIVAL | overrides


def song_json(row: Mapping) -> str:
    return json.dumps(
        {name: value for name, value in row.items() if name != "file_path"}
    )


def csv_line(values: Iterable, delimiter: str = ",") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def event_csv(row: Mapping) -> str:
    return csv_line(row[name] for name in EXPORT_FIELDS)


def write_lines(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path.parent)


def to_arrow(table: str, rows: Iterable[Mapping]) -> pa.Table:
    arrow_types = {
        str: pa.string(),
        float: pa.float64(),
        int: pa.int32() if table == "song_catalog" else pa.int64(),
    }
    schema = pa.schema(
        {name: arrow_types[type(value)] for name, value in _TABLES[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def append_parquet_file(zone_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a raw zone table as a new Parquet file."""
    table_dir = zone_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(table, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_raw_zone(zone_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a raw zone with the given rows and return its path. Unspecified tables are empty."""
    for table in _TABLES:
        append_parquet_file(zone_dir, table, tables.get(table, ()))
    return str(zone_dir)
