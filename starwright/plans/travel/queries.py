"""Queries that build and join individual travel warehouse tables from the raw zone in ``data_dir``.

Tables are written under ``output``, which defaults to a new scratch folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.datasets import read_raw
from starwright.functions.codes import ValueMapping
from starwright.operators.joins import hot_key_salts
from starwright.operators.reshape import project, split_by, union_all
from starwright.plans.travel import (
    airports,
    arrivals,
    demographics,
    labels,
    links,
    refresh,
    temperatures,
)
from starwright.plans.travel.codes import (
    AIRPORT_TYPES,
    ARRIVAL_FLAGS,
    DEPARTURE_FLAGS,
    RACES,
    CodeList,
)
from starwright.scratch import resolve_output_folder
from starwright.sinks import VersionedTable
from starwright.sinks.folders import write_table, write_tables

FLAG_RECODINGS = {
    code_list.source_column: code_list.recoding()
    for code_list in (ARRIVAL_FLAGS, DEPARTURE_FLAGS)
}


def travel_flights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the flight and visa dimension of the arrivals fact table."""
    return write_table(
        arrivals.FLIGHTS,
        arrivals.flights(read_raw(spark, data_dir, "arrivals")),
        output,
    )


def travel_persons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the traveller dimension of the arrivals fact table."""
    return write_table(
        arrivals.PERSONS,
        arrivals.persons(read_raw(spark, data_dir, "arrivals")),
        output,
    )


def arrival_fact_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact records dropped for a null in each required column, to help decide which to make optional."""
    return arrivals.count_dropped_records(read_raw(spark, data_dir, "arrivals"))


def arrival_flags_recode(
    spark: SparkSession,
    data_dir: str,
    recodings: Mapping[str, ValueMapping] = FLAG_RECODINGS,
) -> DataFrame:
    """Map each arrival's flags to codes, passing unknown flags through unchanged so they stay visible."""
    code_columns = {
        f"{name}_code": mapping.applied_to(F.col(name))
        for name, mapping in recodings.items()
    }
    return project(
        read_raw(spark, data_dir, "arrivals"),
        cic_id=arrivals.record_id(),
        **code_columns,
        matflag="matflag",
    )


def travel_airport_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each airport's city, state and country."""
    return write_table(airports.PLACES, _read_airports(spark, data_dir), output)


def travel_city_coordinates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the coordinates of domestic measurement sites in signed decimal degrees."""
    return write_table(
        temperatures.CITY_COORDINATES, _read_sites(spark, data_dir), output
    )


def travel_city_races(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the bridge table between cities and race codes."""
    raw_df = read_raw(spark, data_dir, "city_demographics")
    return write_table(
        demographics.CITY_RACES, demographics.build_city_races(raw_df), output
    )


def travel_code_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five code lists and return each entry with the number of source rows that use it."""
    lists_by_source = {
        "arrivals": arrivals.CODE_LISTS,
        "airports": [AIRPORT_TYPES],
        "city_demographics": [RACES],
    }
    code_lists = [
        code_list for lists in lists_by_source.values() for code_list in lists
    ]
    lookup_tables = write_tables(
        output, [code_list.table(spark) for code_list in code_lists]
    )
    usage_dfs = [
        _extract_code_usage(read_raw(spark, data_dir, source), lists)
        for source, lists in lists_by_source.items()
    ]
    counts_df = (
        union_all(usage_dfs)
        .groupBy("table_name", "value")
        .agg(F.count("*").alias("source_rows"))
    )
    return (
        _union_code_list_entries(lookup_tables)
        .join(counts_df, ["table_name", "value"], "left")
        .fillna({"source_rows": 0})
    )


def temperatures_with_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each domestic temperature reading to every airport with the same city name."""
    raw_df = read_raw(spark, data_dir, "city_temperatures")
    city_salts = hot_key_salts(
        project(temperatures.filter_domestic(raw_df), city=F.upper("city"))
    )
    return links.readings_with_airports(
        temperatures.readings(raw_df), _read_airports(spark, data_dir), city_salts
    )


def airports_with_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join airports to ports of entry on city name."""
    return links.airports_with_ports(
        _read_airports(spark, data_dir), _read_ports(spark, data_dir)
    )


def arrivals_with_port_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich arrivals with the city of their port of entry."""
    return links.arrivals_with_city(
        read_raw(spark, data_dir, "arrivals"), _read_ports(spark, data_dir)
    )


def arrivals_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich arrivals with the coordinates of their port's city."""
    return links.arrivals_with_coordinates(
        read_raw(spark, data_dir, "arrivals"),
        _read_ports(spark, data_dir),
        _read_sites(spark, data_dir),
    )


def coordinates_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join measurement sites to population statistics on city name."""
    population = demographics.build_population(
        read_raw(spark, data_dir, "city_demographics")
    )
    return links.sites_with_population(_read_sites(spark, data_dir), population)


def arrivals_monthly_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_batch_from: str = "arrival_data/2016-07",
) -> DataFrame:
    """Upsert arrivals in two batches, split at file path ``second_batch_from``, and return the latest row per ID."""
    table = VersionedTable.under(spark, refresh.CURRENT_ARRIVALS, output)
    batches = split_by(
        read_raw(spark, data_dir, "arrivals"), F.col("file_path") < second_batch_from
    )
    for batch_number, batch_df in enumerate(batches, start=1):
        refresh.merge_delivery(
            table,
            batch_df,
            resolve_output_folder(spark, output, f"rejected/batch_{batch_number}"),
        )
    return table.read().drop(*refresh.METADATA_COLUMNS)


def _read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.decode_airports(read_raw(spark, data_dir, "airports"))


def _read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperatures.city_coordinates(read_raw(spark, data_dir, "city_temperatures"))


def _read_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.ports(labels.dictionary(read_raw(spark, data_dir, "label_files")))


def _union_code_list_entries(stored: Mapping[str, DataFrame]) -> DataFrame:
    def select_entries(name: str, df: DataFrame) -> DataFrame:
        column_by_dtype = {dtype: column for column, dtype in df.dtypes}
        return project(
            df,
            table_name=F.lit(name),
            value=column_by_dtype["string"],
            code=column_by_dtype["int"],
        )

    return union_all(select_entries(name, df) for name, df in stored.items())


def _extract_code_usage(rows: DataFrame, code_lists: Sequence[CodeList]) -> DataFrame:
    """Unpivot the coded columns into one ``(table_name, value)`` row per source row and code list."""
    entries_df = project(
        rows,
        **{
            code_list.spec.name: code_list.entry(F.col(code_list.source_column))
            for code_list in code_lists
        },
    )
    return entries_df.unpivot([], entries_df.columns, "table_name", "value")
