"""Full load of the travel warehouse: build all 17 tables, then run data quality checks on the output."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.concurrency import run_concurrently
from starwright.plans.travel import (
    airports,
    arrivals,
    demographics,
    labels,
    temperatures,
)
from starwright.quality import checks, storage
from starwright.sinks import FolderTable
from starwright.sinks.folders import write_table
from starwright.specs import TableSpec

SUBJECT_AREAS = (arrivals, airports, temperatures, demographics, labels)
TABLES = {
    f"{subject.SUBJECT}/{spec.name}": spec
    for subject in SUBJECT_AREAS
    for spec in subject.TABLES
}

# Joins between subject areas, as a (table, join key) pair for each side.
COVERAGE_JOINS = {
    "temperatures_airports": (
        (temperatures.READINGS, "city"),
        (airports.AIRPORTS, "city"),
    ),
    "airport_places_ports": ((airports.PLACES, "city"), (labels.PORTS, "city")),
    "airports_ports": ((airports.AIRPORTS, "city"), (labels.PORTS, "city")),
    "arrivals_ports": ((arrivals.FACT, "city_code"), (labels.PORTS, "abbr_code")),
    "ports_coordinates": (
        (labels.PORTS, "city"),
        (temperatures.CITY_COORDINATES, "city"),
    ),
    "coordinates_population": (
        (temperatures.CITY_COORDINATES, "city"),
        (demographics.POPULATION, "city"),
    ),
}


@dataclass(frozen=True)
class Sources:
    """Paths and file format options for the five raw sources."""

    arrivals: str
    airports: str
    temperatures: str
    demographics: str
    labels: str
    arrivals_format: str = "sas"
    multiline_csv: bool = False


def run(
    spark: SparkSession, sources: Sources, output: str, optional: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Build the warehouse under ``output`` and return the data quality reports from :func:`check`."""
    build(spark, sources, output, optional)
    return check(spark, output)


def build(
    spark: SparkSession, sources: Sources, output: str, optional: Collection[str] = ()
) -> None:
    """Overwrite all tables, with one folder per subject area. ``optional`` lists the fact columns that may be null."""
    run_concurrently(
        spark,
        [
            partial(
                arrivals.run,
                spark,
                sources.arrivals,
                output,
                sources.arrivals_format,
                optional,
            ),
            partial(
                temperatures.run,
                spark,
                sources.temperatures,
                output,
                sources.multiline_csv,
            ),
            partial(
                airports.run, spark, sources.airports, output, sources.multiline_csv
            ),
            partial(
                demographics.run,
                spark,
                sources.demographics,
                output,
                sources.multiline_csv,
            ),
            partial(labels.run, spark, sources.labels, output),
        ],
    )


def read_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read all warehouse tables, keyed by table name."""
    return {
        spec.name: FolderTable(spark, spec, f"{output}/{folder}").read()
        for folder, spec in TABLES.items()
    }


def check(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Write four data quality reports under ``output/_quality`` and return them.

    ``tables`` counts total and all-null rows, ``files`` finds empty data files, ``schemas`` compares stored and
    declared schemas, and ``joins`` measures join coverage between subject areas. Pass the reports to the quality
    gate to fail the run if any check fails.
    """
    tables = read_tables(spark, output)

    def write_report(name: str, report: DataFrame) -> dict[str, DataFrame]:
        return {
            name: write_table(
                TableSpec(name, dict(report.dtypes)), report, f"{output}/_quality"
            )
        }

    def run_checks_concurrently(
        *tasks: Callable[[], dict[str, DataFrame]]
    ) -> dict[str, DataFrame]:
        return {
            name: report
            for reports in run_concurrently(spark, tasks)
            for name, report in reports.items()
        }

    def check_tables_and_files() -> dict[str, DataFrame]:
        flagged_dfs = {
            folder: _flag_all_null_rows(tables[spec.name], spec)
            for folder, spec in TABLES.items()
        }
        row_counts_df = storage.count_rows_per_file(
            spark, output, flagged_dfs, "all_null_rows"
        )
        return run_checks_concurrently(
            lambda: write_report("tables", _check_table_contents(row_counts_df)),
            lambda: write_report(
                "files", storage.check_empty_files(row_counts_df, f"{output}/_quality")
            ),
        )

    return run_checks_concurrently(
        check_tables_and_files,
        lambda: write_report(
            "schemas", storage.stored_schema_report(spark, output, TABLES)
        ),
        lambda: write_report("joins", _check_join_coverage(tables)),
    )


def _flag_all_null_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(
        checks.is_all_null(df, ignore=spec.generated).alias("all_null_rows")
    )


def _check_table_contents(row_counts_df: DataFrame) -> DataFrame:
    grouped_by_table = row_counts_df.groupBy(
        F.substring_index("table_name", "/", -1).alias("table_name")
    )
    totals_df = grouped_by_table.agg(
        *[F.sum(name).alias(name) for name in ("row_count", "all_null_rows")]
    )
    return totals_df.withColumn(
        "passed", (F.col("all_null_rows") == 0) & (F.col("row_count") > 0)
    )


def _check_join_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    joins = {
        name: [tables[spec.name].select(join_key) for spec, join_key in sides]
        for name, sides in COVERAGE_JOINS.items()
    }
    return checks.join_coverage(joins).withColumn("passed", F.col("joined_rows") > 0)
