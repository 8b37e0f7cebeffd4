"""Visitor analytics: origins, destinations and length of stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.datasets import read_raw, read_raw_tables
from starwright.functions.numbers import parse_integer
from starwright.functions.times import month_start, parse_date, sas_date, sas_day_number
from starwright.operators.dedup import last_per_key
from starwright.operators.joins import skew_join, fan_out_join
from starwright.operators.ordered import with_median_bounds
from starwright.operators.reshape import project, filter_not_null
from starwright.plans.travel import airports, labels
from starwright.plans.travel.arrivals import as_int, with_integer_days
from starwright.plans.travel.codes import HOME_REGION_PREFIX, VISA_CATEGORIES
from starwright.scratch import materialize

MAX_PLAUSIBLE_AGE = 119


def stay_days() -> Column:
    """Return whole days from arrival to departure as a double; negative if departure precedes arrival."""
    return as_int("depdate").cast("double") - as_int("arrdate")


def arrivals_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by month, country of residence, visa category and travel mode, then join the code labels."""
    arrivals, label_files = read_raw_tables(
        spark, data_dir, "arrivals", "label_files"
    ).values()
    encoded = project(
        filter_not_null(arrivals, "cicid")
        .select("cicid", "arrdate", "i94res", "i94mode", "visatype")
        .distinct(),
        month=month_start(sas_date(F.col("arrdate"))),
        country_code=as_int("i94res"),
        visa_category=VISA_CATEGORIES.encoded(unlisted=0),
        mode_code=as_int("i94mode"),
    )
    counts = (
        filter_not_null(encoded, "month")
        .groupBy(encoded.columns)
        .agg(F.count("*").alias("arrivals"))
    )
    all_labels = labels.dictionary(label_files)
    for name, format_name in {
        "country": labels.COUNTRY_FORMAT,
        "mode": labels.MODE_FORMAT,
    }.items():
        lookup = labels.filter_by_format(all_labels, format_name).toDF("code", name)
        counts = counts.join(
            lookup, F.col(f"{name}_code").cast("string") == F.col("code"), "left"
        ).drop("code")
    return counts.select(*encoded.columns, "country", "mode", "arrivals")


def airline_visitor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visitors and ports by airline, gender and ten-year age band.

    A record with conflicting versions counts once in each group it falls into. Its groups are deduplicated
    before being joined to its ports, which bounds the fan-out of a heavily reused ID by the number of distinct codes.
    """
    records = filter_not_null(read_raw(spark, data_dir, "arrivals"), "cicid")
    visits = records.select("cicid", "i94yr", "i94port").distinct()
    flights = materialize(
        filter_not_null(records, "airline").select("cicid", "airline").distinct(),
        "flights",
    )
    persons = records.select("cicid", "biryear", "gender").distinct()

    age = F.col("i94yr") - F.col("biryear")
    age_band = F.when(
        age.between(0, MAX_PLAUSIBLE_AGE), (F.floor(age / 10) * 10).cast("int")
    )
    profiles = skew_join(visits, persons, ["cicid"]).select(
        "cicid", "i94port", "gender", age_band.alias("age_band")
    )
    return (
        fan_out_join(profiles.distinct(), flights, ["cicid"], tile=32)
        .groupBy("airline", "gender", "age_band")
        .agg(
            F.count_distinct("cicid").alias("visitors"),
            F.count_distinct("i94port").alias("ports"),
        )
    )


def stays_and_overstays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length of stay and overstays by visa type, using the latest version of each record.

    The median is exact and is computed from a histogram of stay lengths.
    """
    order_cols = ["file_path", "depdate", "arrdate", "visatype", "dtaddto"]
    arrivals = with_integer_days(read_raw(spark, data_dir, "arrivals"))
    records = filter_not_null(arrivals, "cicid", "arrdate").select("cicid", *order_cols)
    stay = stay_days()
    is_overstay = (stay >= 0) & (
        sas_date(F.col("depdate")) > parse_date(F.col("dtaddto"), "MMddyyyy")
    )
    histogram = (
        last_per_key(records, ["cicid"], order_cols)
        .groupBy(
            F.col("visatype").alias("visa_type"), F.when(stay >= 0, stay).alias("stay")
        )
        .agg(
            F.count("*").alias("visits"),
            F.count_if(stay.isNull()).alias("open_visits"),
            F.count_if(stay < 0).alias("bad_visits"),
            F.count_if(is_overstay).alias("overstays"),
        )
    )
    closed_visits = F.sum(F.when(F.col("stay").isNotNull(), F.col("visits")))
    return (
        with_median_bounds(histogram, ["visa_type"], "stay", "visits")
        .groupBy("visa_type")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("visits", "open_visits", "bad_visits")
            ],
            (F.sum(F.col("stay") * F.col("visits")) / closed_visits).alias("mean_stay"),
            F.avg("middle").alias("median_stay"),
            F.sum("overstays").alias("overstays"),
        )
    )


def daily_visitors_present(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Count the visitors present in each state on each day of a year.

    Uses a running sum of daily arrivals minus departures to avoid exploding each visit into one row per day.
    All days before the year are collapsed into a single day.
    """
    prior_year_end = sas_day_number(dt.date(year - 1, 12, 31))
    year_end = sas_day_number(dt.date(year, 12, 31))
    visits = _aggregate_state_visits(read_raw(spark, data_dir, "arrivals"))
    daily_counts = (
        visits.select(
            "state_code", F.posexplode(F.array("begins", "ends")).alias("is_end", "day")
        )
        .filter(F.col("day") <= year_end)
        .groupBy("state_code", F.greatest("day", F.lit(prior_year_end)).alias("day"))
        .agg(
            F.count_if(F.col("is_end") == 0).alias("arrived"),
            F.count_if(F.col("is_end") == 1).alias("departed"),
        )
    )
    state_window = Window.partitionBy("state_code").orderBy("day")
    # Forward-fill the running total across days with no arrivals or departures.
    filled_days = daily_counts.withColumns(
        {
            "overnight": F.sum(F.col("arrived") - F.col("departed")).over(state_window),
            "until": F.lead("day", default=year_end + 1).over(state_window) - 1,
        }
    ).withColumn("each_day", F.explode(F.sequence("day", "until")))
    same_day_counts = {
        name: F.when(F.col("each_day") == F.col("day"), F.col(name)).otherwise(0)
        for name in ("arrived", "departed")
    }
    return project(
        filled_days.filter(F.col("each_day") > prior_year_end),
        state_code="state_code",
        day=sas_date(F.col("each_day")),
        present=F.col("overnight") + same_day_counts["departed"],
        **same_day_counts,
    ).filter(F.col("present") > 0)


def arrivals_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's visitor count with the population and foreign-born share of its listed cities."""
    arrivals, demographics = read_raw_tables(
        spark, data_dir, "arrivals", "city_demographics"
    ).values()
    sums = [F.sum(name).alias(name) for name in ("residents", "foreign_born")]
    states = (
        _aggregate_city_demographics(demographics)
        .groupBy("state_code")
        .agg(F.count("*").alias("cities"), *sums)
    )
    visitors = arrivals.groupBy(F.col("i94addr").alias("state_code")).agg(
        F.count_distinct("cicid").alias("visitors")
    )
    ratios = {
        "visitors_per_1000": F.try_divide(1000 * F.col("visitors"), F.col("residents")),
        "foreign_born_share": F.try_divide(F.col("foreign_born"), F.col("residents")),
    }
    return (
        states.join(visitors, "state_code", "left")
        .fillna({"visitors": 0})
        .withColumns(ratios)
        .drop("foreign_born")
    )


def port_city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port of entry with its visitor count and its city's airport count and population.

    Cities are matched on case-insensitive name, state and country to distinguish cities with the same name.
    A port without a state matches no city.
    """
    arrivals, label_files, raw_airports, demographics = read_raw_tables(
        spark, data_dir, "arrivals", "label_files", "airports", "city_demographics"
    ).values()
    city_key = ["city", "state_code"]
    ports = labels.parse_port_locations(labels.dictionary(label_files)).toDF(
        "port_code", *city_key
    )
    ports = ports.withColumns({"as_labelled": F.col("city"), "city": F.upper("city")})
    visitors = arrivals.groupBy(F.col("i94port").alias("port_code")).agg(
        F.count_distinct("cicid").alias("visitors")
    )
    domestic = raw_airports.filter(F.col("iso_region").startswith(HOME_REGION_PREFIX))
    airport_counts = (
        airports.decode_airports(domestic)
        .groupBy(*city_key)
        .agg(F.count_distinct("ident").alias("airports"))
    )
    return (
        ports.join(visitors, "port_code", "left")
        .join(airport_counts, city_key, "left")
        .join(_aggregate_city_demographics(demographics), city_key, "left")
        .select(
            "port_code",
            F.col("as_labelled").alias("city"),
            "state_code",
            "visitors",
            "airports",
            "residents",
        )
        .fillna({"visitors": 0, "airports": 0})
    )


def _aggregate_city_demographics(demographics: DataFrame) -> DataFrame:
    """Aggregate to one row per city, using the maximum of each population figure, or 0 if it is missing."""
    male, female, foreign_born = (
        F.coalesce(F.max(parse_integer(F.col(name))), F.lit(0))
        for name in ("male_population", "female_population", "foreign_born")
    )
    cities = filter_not_null(demographics, "city", "state_code").groupBy(
        F.upper("city").alias("city"), "state_code"
    )
    return cities.agg(
        (male + female).alias("residents"), foreign_born.alias("foreign_born")
    )


def _aggregate_state_visits(arrivals: DataFrame) -> DataFrame:
    """Aggregate to one visit per record and state, from the earliest arrival to the latest departure.

    Visits that end before they begin are dropped.
    """
    records = project(
        arrivals,
        cicid="cicid",
        state_code="i94addr",
        begins=as_int("arrdate"),
        ends=as_int("depdate"),
    )
    return (
        filter_not_null(records, "cicid", "state_code", "begins")
        .groupBy("cicid", "state_code")
        .agg(F.min("begins").alias("begins"), F.max("ends").alias("ends"))
        .filter(F.col("ends").isNull() | (F.col("ends") >= F.col("begins")))
    )
