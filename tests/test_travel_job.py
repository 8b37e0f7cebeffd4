from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starwright.plans.travel import airports, arrivals, warehouse
from tests import samples
from tests.comparison import assert_rows
from tests.samples import make_arrival


def write_csv(path: Path, rows: list[dict], delimiter: str = ",") -> str:
    headers = [name.replace("_", " ").title() for name in rows[0]]
    lines = [
        samples.csv_line(values, delimiter)
        for values in (headers, *map(dict.values, rows))
    ]
    return samples.write_lines(path, lines)


@pytest.fixture
def sources(tmp_path) -> warehouse.Sources:
    (tmp_path / "arrivals").mkdir()
    april = samples.to_arrow(
        "arrivals",
        [make_arrival(), make_arrival(), make_arrival(cicid=2.0, occup=None)],
    )
    june = samples.to_arrow(
        "arrivals",
        [
            make_arrival(
                cicid=3.0, i94addr="99", dtaddto="D/S", entdepa=None, entdepd="?"
            )
        ],
    )
    pq.write_table(
        april.drop_columns(["validres", "insnum"]), tmp_path / "arrivals/04.parquet"
    )
    pq.write_table(june, tmp_path / "arrivals/06.parquet")
    return warehouse.Sources(
        arrivals=str(tmp_path / "arrivals"),
        airports=write_csv(
            tmp_path / "airports/a.csv",
            [samples.AIRPORT, samples.AIRPORT | {"iso_region": "SL-01"}],
        ),
        temperatures=write_csv(
            tmp_path / "temperatures/a.csv",
            [samples.READING, samples.READING | {"country": "X"}],
        ),
        demographics=write_csv(
            tmp_path / "cities/a.csv",
            [samples.CITY, samples.CITY | {"race": "White"}],
            ";",
        ),
        labels=samples.write_lines(
            tmp_path / "labels/a.sas", [samples.LABEL_FILE["content"]]
        ),
        arrivals_format="parquet",
    )


def test_airports_are_filtered_by_region_prefix(spark, sources, tmp_path):
    tables = airports.run(
        spark, sources.airports, str(tmp_path / "out"), region_prefix="US-"
    )
    assert_rows(
        tables["dim_airport_city_state_code"], [("ELMFORD", "EF", "United States")]
    )


def test_fact_table_keeps_rows_with_nulls_in_optional_columns(spark):
    records = [
        make_arrival(),
        make_arrival(cicid=2.0, occup=None),
        make_arrival(cicid=3.0, occup=None, depdate=None),
    ]
    raw_df = spark.createDataFrame(samples.to_arrow("arrivals", records))
    assert_rows(
        arrivals.fact(raw_df, optional=["occup"]).select("cic_id"), [(1,), (2,)]
    )
    assert_rows(
        arrivals.count_dropped_records(raw_df).filter("missing > 0"),
        [("occup", 3, 2, 1), ("departure_date", 3, 1, 0)],
    )
    with pytest.raises(ValueError, match="no column job"):
        arrivals.fact(raw_df, optional=["job"])
