"""Temperature reports by measurement site, including joins to ports and airports.

A site is keyed by its raw city, country and coordinate values, since many cities share a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.datasets import read_raw, read_raw_tables
from starwright.functions.geo import signed_degrees
from starwright.functions.numbers import parse_number, zero_if_negligible
from starwright.functions.text import split_item
from starwright.functions.times import month_start, parse_date, sas_date
from starwright.operators.joins import skew_join
from starwright.operators.reshape import filter_not_null, with_computed
from starwright.operators.spatial import nearest_within
from starwright.plans.travel import labels, temperatures
from starwright.scratch import materialize

SITE_COLUMNS = ("city", "country", "latitude", "longitude")
MIN_TREND_YEARS = 3


def get_site_readings(raw_temps: DataFrame) -> DataFrame:
    """Return the distinct ``(date, value)`` readings per site, excluding sites with a null key column."""
    return (
        _parse_valid_readings(filter_not_null(raw_temps, *SITE_COLUMNS))
        .select(*SITE_COLUMNS, "date", "value")
        .distinct()
    )


def port_month_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each port's monthly visitor count to its city's mean temperature, aggregating both sides first."""
    arrivals, label_files, raw_temps = read_raw_tables(
        spark, data_dir, "arrivals", "label_files", "city_temperatures"
    ).values()
    month = month_start(sas_date(F.col("arrdate")))
    monthly_visitors = (
        filter_not_null(arrivals.withColumn("month", month), "cicid", "month")
        .groupBy(F.col("i94port").alias("port_code"), "month")
        .agg(F.count_distinct("cicid").alias("visitors"))
    )
    # Filter centuries of readings to months with arrivals. Safe to broadcast: there are under 120,000 possible months.
    arrival_months = F.broadcast(
        arrivals.select(month.cast("string").substr(1, 7).alias("wanted")).distinct()
    )
    filtered_temps = temperatures.filter_domestic(raw_temps).join(
        arrival_months, F.substring("dt", 1, 7) == F.col("wanted"), "left_semi"
    )
    monthly_temps = (
        _parse_valid_readings(filtered_temps.distinct())
        .groupBy(
            F.upper("city").alias("city"), month_start(F.col("date")).alias("month")
        )
        .agg(
            F.count("*").alias("readings"),
            zero_if_negligible(F.avg("value")).alias("avg_temp"),
        )
    )
    ports = labels.ports(labels.dictionary(label_files)).toDF("port_code", "city")
    joined = (
        monthly_visitors.join(ports, "port_code")
        .join(monthly_temps, ["city", "month"], "left")
        .fillna({"readings": 0})
    )
    return joined.select(
        "port_code", "month", "city", "visitors", "readings", "avg_temp"
    )


def temperature_anomalies(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Compare each site's monthly temperatures in ``year`` with the same months of all earlier years."""
    baseline_temp = F.when(F.year("date") < year, F.col("value"))
    current_temp = F.max(F.when(F.year("date") == year, F.col("value")))
    monthly_stats = (
        get_site_readings(read_raw(spark, data_dir, "city_temperatures"))
        .groupBy(*SITE_COLUMNS, F.month("date").alias("month"))
        .agg(
            current_temp.alias(f"temp_{year}"),
            F.count(baseline_temp).alias("baseline_readings"),
            zero_if_negligible(F.avg(baseline_temp)).alias("normal_temp"),
            F.max(baseline_temp).alias("record_high"),
            F.coalesce(current_temp > F.max(baseline_temp), F.lit(False)).alias(
                "is_record"
            ),
        )
    )
    return filter_not_null(monthly_stats, f"temp_{year}")


def city_warming_trends(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Fit a least-squares trend to each site's yearly mean temperature and evaluate it at ``year``.

    Only years with all twelve months are used, since missing winter readings would look like warming.
    """
    readings = get_site_readings(read_raw(spark, data_dir, "city_temperatures"))
    monthly_means = readings.groupBy(
        *SITE_COLUMNS, F.year("date").alias("year"), F.month("date")
    ).agg(F.avg("value").alias("value"))
    yearly_means = monthly_means.groupBy(*SITE_COLUMNS, "year").agg(
        F.avg("value").alias("value"), F.count("*").alias("months")
    )
    year_offset = F.col("year") - year
    return (
        yearly_means.filter(F.col("months") == 12)
        .groupBy(*SITE_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            zero_if_negligible(10 * F.regr_slope("value", year_offset)).alias(
                "degrees_per_decade"
            ),
            zero_if_negligible(F.regr_intercept("value", year_offset)).alias(
                f"fitted_{year}"
            ),
        )
        .filter(F.col("years") >= MIN_TREND_YEARS)
    )


def nearest_temperature_site(
    spark: SparkSession, data_dir: str, radius_km: float = 25.0
) -> DataFrame:
    """Return each airport with the nearest measurement site within ``radius_km``, or nulls if there is none."""
    raw_airports, raw_temps = read_raw_tables(
        spark, data_dir, "airports", "city_temperatures"
    ).values()
    lon, lat, extra_field = (
        split_item(F.col("coordinates"), index) for index in range(3)
    )
    airports = (
        filter_not_null(raw_airports, "ident")
        .filter(extra_field.isNull())
        .select("ident", "coordinates")
        .distinct()
    )
    airports = materialize(
        _with_valid_coordinates(airports, parse_number(lat), parse_number(lon)),
        "airports",
    )

    raw_sites = (
        filter_not_null(raw_temps, "city")
        .select("city", "latitude", "longitude")
        .distinct()
    )
    site_struct = F.struct(
        [F.col(name).alias(f"site_{name}") for name in raw_sites.columns]
    )
    sites = _with_valid_coordinates(
        raw_sites,
        _parse_hemisphere_degrees("latitude", "NS"),
        _parse_hemisphere_degrees("longitude", "EW"),
    )

    nearest = nearest_within(
        airports.select("lat", "lon"),
        sites.select("lat", "lon", site_struct),
        radius_km,
    )
    joined = skew_join(airports, nearest, ["lat", "lon"], "left")
    return joined.select("ident", "coordinates", "site.*", "distance_km")


def _parse_valid_readings(raw_temps: DataFrame) -> DataFrame:
    parsed = with_computed(
        raw_temps,
        date=parse_date(F.col("dt")),
        value=parse_number(F.col("average_temperature")),
    )
    return filter_not_null(parsed, "date", "value")


def _with_valid_coordinates(rows: DataFrame, lat: Column, lon: Column) -> DataFrame:
    return with_computed(rows, lat=lat, lon=lon).filter(
        (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    )


def _parse_hemisphere_degrees(name: str, letters: str) -> Column:
    """Parse unsigned degrees with a hemisphere suffix from ``letters`` (positive first); return null otherwise."""
    is_valid_format = F.col(name).rlike(
        rf"\A(?:[0-9]++\.?[0-9]*+|\.[0-9]++)[{letters}]\z"
    )
    return F.when(is_valid_format, signed_degrees(F.col(name), positive=letters[0]))
