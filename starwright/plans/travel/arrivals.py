"""Border arrivals: the fact table, the flight and traveller dimensions, and their lookup tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import sum_or_zero, toward_zero
from starwright.functions.text import replace_sentinel
from starwright.functions.times import parse_date, sas_date
from starwright.operators.reshape import (
    align_to_schema,
    project_distinct,
    filter_not_null,
)
from starwright.plans.travel.codes import (
    ARRIVAL_FLAGS,
    DEPARTURE_FLAGS,
    HOME_COUNTRY,
    VISA_CATEGORIES,
)
from starwright.sinks.folders import write_tables
from starwright.sources.files import read_parquet_batches
from starwright.sources.sas import read_sas
from starwright.specs import TableSpec

SUBJECT = "immigration_data"
CODE_LISTS = (ARRIVAL_FLAGS, DEPARTURE_FLAGS, VISA_CATEGORIES)

# Source schema. SAS stores all numeric values as doubles.
RAW_COLUMNS = {
    **dict.fromkeys(
        "cicid i94yr i94mon i94cit i94res i94mode arrdate depdate biryear admnum count".split(),
        "double",
    ),
    **dict.fromkeys(
        "i94port i94addr dtadfile dtaddto entdepa entdepd matflag occup".split(),
        "string",
    ),
    **dict.fromkeys("visatype visapost gender insnum airline fltno".split(), "string"),
}
_FACT_VARIABLES = (
    "cicid i94yr i94mon i94port i94addr arrdate depdate i94mode matflag entdepa entdepd dtaddto dtadfile occup count"
).split()

# Visitors admitted for "duration of status" have no admit-until date; the fact table stores 1900-01-01.
_NO_DATE_SENTINELS = ("D/S", "01011900")

FACT = TableSpec(
    "fact_immigration",
    {
        "cic_id": "bigint",
        "year": "int",
        "month": "int",
        "city_code": "string",
        "state_code": "string",
        "arrival_date": "date",
        "departure_date": "date",
        "mode": "int",
        "country": "string",
        "matflag": "string",
        "entdepa_code": "int",
        "entdepd_code": "int",
        "dtaddto": "date",
        "dtadfile": "date",
        "occup": "string",
        "count": "int",
        "immigration_id": "bigint",
    },
    generated=("immigration_id",),
    partition_by=("state_code",),
)
FLIGHTS = TableSpec(
    "dim_immigration_airline",
    {
        "cic_id": "bigint",
        "airline": "string",
        "admin_num": "bigint",
        "flight_number": "string",
        "visa_type": "string",
        "visapost": "string",
        "immigration_airline_id": "bigint",
    },
    generated=("immigration_airline_id",),
)
PERSONS = TableSpec(
    "dim_immigration_personal",
    {
        "cic_id": "bigint",
        "country_residence": "int",
        "country_citizenship": "int",
        "birth_year": "int",
        "gender": "string",
        "ins_num": "string",
        "immi_personal_id": "bigint",
    },
    generated=("immi_personal_id",),
)
TABLES = (FACT, FLIGHTS, PERSONS, *[code_list.spec for code_list in CODE_LISTS])


def record_id() -> Column:
    """Return the record ID as a bigint, since it can exceed 32 bits."""
    return toward_zero(F.col("cicid"))


def as_int(column_name: str) -> Column:
    """Truncate a SAS numeric column to int, returning null for values that can't be converted."""
    return toward_zero(F.col(column_name), "int")


def with_integer_days(arrivals: DataFrame) -> DataFrame:
    """Cast ``arrdate`` and ``depdate`` to integers. Non-finite or out-of-range values become null."""
    return arrivals.withColumns({name: as_int(name) for name in ("arrdate", "depdate")})


def fact(
    arrivals: DataFrame, optional: Collection[str] = (), traced: bool = False
) -> DataFrame:
    """Deduplicate and decode arrivals, dropping rows with a null in any column not listed in ``optional``.

    By default this drops all visitors without a departure or an occupation; see :func:`count_dropped_records`.
    """
    if unknown_columns := set(optional) - set(FACT.columns):
        raise ValueError(
            f"{FACT.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    decoded_df = _decode_arrivals(arrivals, traced)
    return filter_not_null(
        decoded_df, *[name for name in decoded_df.columns if name not in optional]
    )


def count_dropped_records(arrivals: DataFrame) -> DataFrame:
    """For each fact column, count the distinct records where it is null and those where it is the only null."""
    decoded_df = _decode_arrivals(arrivals)
    null_patterns_df = decoded_df.groupBy(
        [F.col(name).isNull().alias(name) for name in decoded_df.columns]
    ).agg(F.count("*").alias("records"))
    null_count = sum(F.col(name).cast("int") for name in decoded_df.columns)
    unpivoted_df = null_patterns_df.withColumn("gaps", null_count).unpivot(
        ["records", "gaps"], None, "column_name", "is_missing"
    )
    missing_records = F.when(F.col("is_missing"), F.col("records"))
    return unpivoted_df.groupBy("column_name").agg(
        F.sum("records").alias("records"),
        sum_or_zero(missing_records).alias("missing"),
        sum_or_zero(F.when(F.col("gaps") == 1, missing_records)).alias("missing_alone"),
    )


def _decode_arrivals(arrivals: DataFrame, traced: bool = False) -> DataFrame:
    """Deduplicate raw arrivals and decode them into the fact columns.

    Unknown flags map to code 0 so their rows aren't dropped. An empty state becomes null because an empty string
    isn't a valid partition value.
    """
    return project_distinct(
        arrivals.select(_FACT_VARIABLES),
        traced,
        cic_id=record_id(),
        year=as_int("i94yr"),
        month=as_int("i94mon"),
        city_code="i94port",
        state_code=F.nullif("i94addr", F.lit("")),
        arrival_date=sas_date(F.col("arrdate")),
        departure_date=sas_date(F.col("depdate")),
        mode=as_int("i94mode"),
        country=F.lit(HOME_COUNTRY),
        matflag="matflag",
        entdepa_code=ARRIVAL_FLAGS.encoded(unlisted=0),
        entdepd_code=DEPARTURE_FLAGS.encoded(unlisted=0),
        dtaddto=parse_date(
            replace_sentinel(F.col("dtaddto"), *_NO_DATE_SENTINELS), "MMddyyyy"
        ),
        dtadfile=parse_date(F.col("dtadfile"), "yyyyMMdd"),
        occup="occup",
        count=as_int("count"),
    )


def flights(arrivals: DataFrame, traced: bool = False) -> DataFrame:
    """Return distinct flight and visa details for all records, including those dropped from the fact table."""
    return project_distinct(
        arrivals.select("cicid", "airline", "admnum", "fltno", "visatype", "visapost"),
        traced,
        cic_id=record_id(),
        airline="airline",
        admin_num=toward_zero(F.col("admnum")),
        flight_number="fltno",
        visa_type="visatype",
        visapost="visapost",
    )


def persons(arrivals: DataFrame, traced: bool = False) -> DataFrame:
    """Return distinct traveller details for all records, including those dropped from the fact table."""
    return project_distinct(
        arrivals.select("cicid", "i94res", "i94cit", "biryear", "gender", "insnum"),
        traced,
        cic_id=record_id(),
        country_residence=as_int("i94res"),
        country_citizenship=as_int("i94cit"),
        birth_year=as_int("biryear"),
        gender="gender",
        ins_num="insnum",
    )


def read(spark: SparkSession, source: str, file_format: str = "sas") -> DataFrame:
    """Read a folder of monthly ``sas`` or ``parquet`` batches, aligning their varying schemas to ``RAW_COLUMNS``."""
    if file_format == "sas":
        return align_to_schema(read_sas(spark, source), RAW_COLUMNS)
    if file_format == "parquet":
        return align_to_schema(read_parquet_batches(spark, source), RAW_COLUMNS)
    raise ValueError(f"arrivals come as sas or parquet, not {file_format}")


def run(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "sas",
    optional: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Overwrite the six arrival tables under ``output`` from a folder of monthly files and return them."""
    arrivals = read(spark, source, file_format)
    tables = [
        (FACT, fact(arrivals, optional)),
        (FLIGHTS, flights(arrivals)),
        (PERSONS, persons(arrivals)),
    ]
    return write_tables(
        f"{output}/{SUBJECT}",
        tables + [code_list.table(spark) for code_list in CODE_LISTS],
    )
