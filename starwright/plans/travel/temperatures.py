"""Temperatures: monthly readings and city coordinates for the home country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.geo import signed_degrees
from starwright.functions.numbers import parse_number
from starwright.functions.times import parse_date
from starwright.operators.reshape import project_distinct
from starwright.plans.travel.codes import HOME_COUNTRY
from starwright.sinks.folders import write_tables
from starwright.sources.files import read_csv
from starwright.specs import TableSpec

SUBJECT = "temperature_data"
RAW_COLUMNS = "dt average_temperature average_temperature_uncertainty city country latitude longitude".split()

READINGS = TableSpec(
    "dim_temperature_usa",
    {
        "date": "date",
        "avg_temp": "double",
        "avg_temp_uncertainty": "double",
        "city": "string",
        "country": "string",
        "year": "int",
        "month": "int",
    },
)
CITY_COORDINATES = TableSpec(
    "dim_temperature_city",
    {"city": "string", "latitude": "double", "longitude": "double"},
)
TABLES = (READINGS, CITY_COORDINATES)


def filter_domestic(temperatures: DataFrame) -> DataFrame:
    """Filter the global dataset to rows for ``HOME_COUNTRY``."""
    return temperatures.filter(F.col("country") == HOME_COUNTRY)


def readings(temperatures: DataFrame, traced: bool = False) -> DataFrame:
    """Deduplicate and parse domestic readings. Unparseable values become null and their rows are kept."""
    parsed_df = project_distinct(
        filter_domestic(temperatures).select(RAW_COLUMNS).drop("latitude", "longitude"),
        traced,
        date=parse_date(F.col("dt")),
        avg_temp=parse_number(F.col("average_temperature")),
        avg_temp_uncertainty=parse_number(F.col("average_temperature_uncertainty")),
        city=F.upper("city"),
        country="country",
    )
    return parsed_df.withColumns({"year": F.year("date"), "month": F.month("date")})


def city_coordinates(temperatures: DataFrame, traced: bool = False) -> DataFrame:
    """Return the distinct domestic measurement sites with coordinates in signed decimal degrees.

    Cities with the same name but different coordinates get separate rows.
    """
    return project_distinct(
        filter_domestic(temperatures).select(CITY_COORDINATES.names),
        traced,
        city=F.upper("city"),
        latitude=signed_degrees(F.col("latitude"), positive="N"),
        longitude=signed_degrees(F.col("longitude"), positive="E"),
    )


def run(
    spark: SparkSession, source: str, output: str, multiline: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the two temperature tables under ``output`` from CSV files and return them."""
    raw_df = read_csv(spark, source, RAW_COLUMNS, multiline=multiline)
    return write_tables(
        f"{output}/{SUBJECT}",
        [(READINGS, readings(raw_df)), (CITY_COORDINATES, city_coordinates(raw_df))],
    )
