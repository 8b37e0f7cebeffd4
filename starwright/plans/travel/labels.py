"""Lookup tables parsed from SAS format programs: countries, ports of entry and states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import split_item
from starwright.operators.reshape import project
from starwright.scratch import materialize
from starwright.sinks.folders import write_tables
from starwright.sources.files import read_whole_files
from starwright.sources.labels import parse_labels
from starwright.specs import TableSpec

SUBJECT = "label_data"

# Format names as defined in the source SAS programs.
COUNTRY_FORMAT = "i94cntyl"
PORT_FORMAT = "$i94prtl"
STATE_FORMAT = "i94addrl"
MODE_FORMAT = "i94model"

COUNTRIES = TableSpec(
    "country_code", {"code": "string", "country": "string"}, key=("code",)
)
PORTS = TableSpec(
    "city_code", {"abbr_code": "string", "city": "string"}, key=("abbr_code",)
)
STATES = TableSpec(
    "state_code", {"abbr_code": "string", "state": "string"}, key=("abbr_code",)
)
TABLES = (COUNTRIES, PORTS, STATES)


def dictionary(files: DataFrame) -> DataFrame:
    """Parse the SAS programs once into a materialized ``(format, code, label)`` table.

    Materializing gives Spark a size estimate, so it can choose a broadcast join before shuffling a fact table.
    """
    return materialize(parse_labels(files), "labels")


def filter_by_format(labels: DataFrame, name: str) -> DataFrame:
    """Return the ``(code, label)`` rows for the given format."""
    return labels.filter(F.col("format") == name).select("code", "label")


def parse_port_locations(labels: DataFrame) -> DataFrame:
    """Return each port's code, city (the label up to the first comma) and state code, if the label has one."""
    state_code = F.regexp_extract("label", r"\A[^,]*, *([A-Z]{2})(?![^ ,])", 1)
    return project(
        filter_by_format(labels, PORT_FORMAT),
        abbr_code="code",
        city=F.trim(split_item(F.col("label"), 0)),
        state_code=F.nullif(state_code, F.lit("")),
    )


def ports(labels: DataFrame) -> DataFrame:
    """Return each port's code and city."""
    return parse_port_locations(labels).select(PORTS.names)


def run(spark: SparkSession, source: str, output: str) -> dict[str, DataFrame]:
    """Overwrite the three lookup tables under ``output`` from a folder of SAS format programs and return them."""
    labels = dictionary(read_whole_files(spark, source))
    return write_tables(
        f"{output}/{SUBJECT}",
        [
            (
                COUNTRIES,
                filter_by_format(labels, COUNTRY_FORMAT).toDF(*COUNTRIES.names),
            ),
            (PORTS, ports(labels)),
            (STATES, filter_by_format(labels, STATE_FORMAT).toDF(*STATES.names)),
        ],
    )
