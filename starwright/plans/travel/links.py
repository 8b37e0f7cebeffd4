"""Joins between subject areas. City name is the only shared join key, so same-named cities match across states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.times import sas_date
from starwright.operators.joins import Salts, skew_join, fan_out_join, hot_key_salts
from starwright.operators.reshape import project
from starwright.plans.travel.arrivals import record_id
from starwright.scratch import materialize


def readings_with_airports(
    readings: DataFrame, airports: DataFrame, city_salts: Salts | None = None
) -> DataFrame:
    """Join each temperature reading to every airport with the same city name."""
    airports = airports.select("city", "ident", "airport_name", "iata_code")
    return project(
        fan_out_join(readings, airports, ["city"], salts=city_salts),
        date="date",
        avg_temp="avg_temp",
        temperature_city="city",
        ident="ident",
        airport_name="airport_name",
        iata_code="iata_code",
        airport_city="city",
    )


def airports_with_ports(airports: DataFrame, ports: DataFrame) -> DataFrame:
    """Join distinct airports to ports of entry on city name."""
    distinct_airports = airports.select(
        "city", "state_code", "ident", "airport_name"
    ).distinct()
    return skew_join(
        project(ports, city="city", port_code="abbr_code"), distinct_airports, ["city"]
    )


def arrivals_with_city(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """Enrich distinct arrivals with their port's city, dropping arrivals with an unknown port."""
    trips = _project_trips(arrivals)
    return _join_ports(trips, ports).select(*trips.columns, "city")


def arrivals_with_coordinates(
    arrivals: DataFrame, ports: DataFrame, sites: DataFrame
) -> DataFrame:
    """Join distinct arrivals to every measurement site that matches their port's city name.

    Ports and sites are joined and materialized first, so arrivals need only one join, against a table of known size.
    """
    trips = _project_trips(arrivals).select("cic_id", "arrival_date", "city_code")
    port_coordinates = materialize(
        skew_join(sites, ports, ["city"]).distinct(), "ports"
    )
    return _join_ports(trips, port_coordinates).select(*trips.columns, *sites.columns)


def sites_with_population(sites: DataFrame, population: DataFrame) -> DataFrame:
    """Deduplicate measurement sites and population statistics, then join them on city name."""
    population_stats = population.select(
        "city", "state_code", "male_pop", "female_pop", "foreign_born"
    )
    return fan_out_join(sites.distinct(), population_stats.distinct(), ["city"])


def _join_ports(trips: DataFrame, ports: DataFrame) -> DataFrame:
    """Join trips to ports on port code, deduplicating trips first so duplicates don't fan out."""
    salts = hot_key_salts(trips.select("city_code"))
    return skew_join(
        trips.distinct(),
        ports.withColumnRenamed("abbr_code", "city_code"),
        ["city_code"],
        salts=salts,
    )


def _project_trips(arrivals: DataFrame) -> DataFrame:
    return project(
        arrivals,
        cic_id=record_id(),
        city_code="i94port",
        state_code="i94addr",
        arrival_date=sas_date(F.col("arrdate")),
        departure_date=sas_date(F.col("depdate")),
    )
