"""Build the airport dimension, the airport location table and the airport type lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.geo import region_suffix, split_coordinates
from starwright.functions.numbers import parse_integer
from starwright.operators.reshape import project
from starwright.plans.travel.codes import AIRPORT_TYPES, HOME_COUNTRY
from starwright.sinks.folders import write_tables
from starwright.sources.files import read_csv
from starwright.specs import TableSpec

SUBJECT = "airport_data"
RAW_COLUMNS = (
    "ident type name elevation_ft iso_region municipality iata_code coordinates".split()
)

AIRPORTS = TableSpec(
    "dim_airport",
    {
        "ident": "string",
        "airport_type_code": "int",
        "airport_name": "string",
        "elevation_ft": "int",
        "city": "string",
        "iata_code": "string",
        "airport_longitude": "double",
        "airport_latitude": "double",
    },
)
PLACES = TableSpec(
    "dim_airport_city_state_code",
    {"city": "string", "state_code": "string", "country": "string"},
)
TABLES = (AIRPORTS, PLACES, AIRPORT_TYPES.spec)


def decode_airports(airports: DataFrame) -> DataFrame:
    """Parse each raw airport record into one row with the columns of both the airport and location tables.

    ``country`` is always ``HOME_COUNTRY``; for a worldwide source, see the ``region_prefix`` filter of :func:`run`.
    """
    longitude, latitude = split_coordinates(F.col("coordinates"))
    return project(
        airports,
        ident="ident",
        airport_type_code=AIRPORT_TYPES.encoded(),
        airport_name="name",
        elevation_ft=parse_integer(F.col("elevation_ft"), "int"),
        city=F.upper("municipality"),
        iata_code="iata_code",
        airport_longitude=longitude,
        airport_latitude=latitude,
        state_code=region_suffix(F.col("iso_region")),
        country=F.lit(HOME_COUNTRY),
    )


def run(
    spark: SparkSession,
    source: str,
    output: str,
    multiline: bool = False,
    region_prefix: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the three airport tables under ``output`` from CSV files and return them.

    ``region_prefix``, such as ``US-``, keeps only the airports in matching regions.
    """
    airports = read_csv(spark, source, RAW_COLUMNS, multiline=multiline)
    if region_prefix:
        airports = airports.filter(F.col("iso_region").startswith(region_prefix))
    decoded = decode_airports(airports)
    return write_tables(
        f"{output}/{SUBJECT}",
        [(AIRPORTS, decoded), (PLACES, decoded), AIRPORT_TYPES.table(spark)],
    )
