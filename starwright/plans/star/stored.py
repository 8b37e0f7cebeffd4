"""Read-only access to the output of any star schema job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import filesystem
from starwright.plans.star.tables import STAR
from starwright.sinks import Namespace
from starwright.sinks.catalog import list_active_folders
from starwright.sources.files import read_parquet_if_exists
from starwright.sources.json_lines import REJECTED_LINES
from starwright.sources.literals import literal_table
from starwright.specs import TableSpec, to_ddl


def read_star(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Return the five tables keyed by name. ``source`` is a database in the session, or else a job's output folder."""
    if source.isidentifier() and spark.catalog.databaseExists(source):
        return {
            spec.name: spark.table(f"`{source}`.`{spec.name}`").select(spec.names)
            for spec in STAR
        }
    is_namespace = Namespace.lies_at(spark, source)
    if not is_namespace and not all(
        filesystem.exists(spark, f"{source}/{spec.name}") for spec in STAR
    ):
        raise FileNotFoundError(
            f"{source} is neither a database nor a folder with the star's five tables"
        )

    def read_table(spec: TableSpec) -> DataFrame:
        folders = (
            list_active_folders(spark, f"{source}/{spec.name}")
            if is_namespace
            else [f"{source}/{spec.name}"]
        )
        df = read_parquet_if_exists(spark, *folders)
        return (
            literal_table(spark, spec.columns) if df is None else df.select(spec.names)
        )

    return {spec.name: read_table(spec) for spec in STAR}


def read_rejected_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the song lines, log lines and files quarantined by all loads into the ``output`` folder."""
    return spark.read.schema(to_ddl(REJECTED_LINES)).parquet(
        f"{output}/rejected/*_lines", recursiveFileLookup=True
    )


def count_rejects_by_file(rejected: DataFrame) -> DataFrame:
    """Count distinct rejected lines by file and reason, to identify the files that need to be resent."""
    lines = rejected.select("file_path", "reason", "line_no").distinct()
    aggregations = [
        F.count("line_no").alias("lines"),
        F.min("line_no").alias("first_line_no"),
    ]
    return lines.groupBy("file_path", "reason").agg(*aggregations)
