"""Demographics: normalize the source, which repeats city statistics for each race, into population and race tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import parse_integer, parse_number
from starwright.functions.text import upper_key
from starwright.operators.reshape import project
from starwright.plans.travel.codes import RACES
from starwright.sinks.folders import write_tables
from starwright.sources.files import read_csv
from starwright.specs import TableSpec

SUBJECT = "demographics_data"
DELIMITER = ";"
RAW_COLUMNS = (
    "city state_code race male_population female_population number_of_veterans foreign_born "
    "median_age average_household_size"
).split()

POPULATION = TableSpec(
    "dim_demographics_city_population",
    {
        "idx": "string",
        "city": "string",
        "state_code": "string",
        "male_pop": "bigint",
        "female_pop": "bigint",
        "num_veterans": "bigint",
        "foreign_born": "bigint",
        "median_age": "double",
        "avg_household_size": "double",
    },
)
CITY_RACES = TableSpec(
    "dim_demographics_city_race", {"idx": "string", "race_code": "int"}
)
TABLES = (POPULATION, CITY_RACES, RACES.spec)


def _city_key() -> Column:
    return upper_key(F.col("city"), F.col("state_code"))


def build_population(demographics: DataFrame) -> DataFrame:
    """Deduplicate and cast city statistics. A city has multiple rows only if its source rows conflict."""
    return project(
        demographics.select(RAW_COLUMNS).drop("race").distinct(),
        idx=_city_key(),
        city=F.upper("city"),
        state_code="state_code",
        male_pop=parse_integer(F.col("male_population")),
        female_pop=parse_integer(F.col("female_population")),
        num_veterans=parse_integer(F.col("number_of_veterans")),
        foreign_born=parse_integer(F.col("foreign_born")),
        median_age=parse_number(F.col("median_age")),
        avg_household_size=parse_number(F.col("average_household_size")),
    )


def build_city_races(demographics: DataFrame) -> DataFrame:
    """Build the bridge table between city keys and race codes."""
    return project(demographics, idx=_city_key(), race_code=RACES.encoded())


def run(
    spark: SparkSession, source: str, output: str, multiline: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the three demographics tables under ``output`` from semicolon-delimited files and return them."""
    raw_df = read_csv(spark, source, RAW_COLUMNS, DELIMITER, multiline)
    return write_tables(
        f"{output}/{SUBJECT}",
        [
            (POPULATION, build_population(raw_df)),
            (CITY_RACES, build_city_races(raw_df)),
            RACES.table(spark),
        ],
    )
