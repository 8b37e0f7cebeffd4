"""Post-load storage checks. They read only Parquet footers unless column values are needed."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import filesystem
from starwright.concurrency import run_concurrently
from starwright.functions.numbers import sum_or_zero
from starwright.operators.reshape import project, union_all, union_by_name
from starwright.quality.checks import schema_report
from starwright.scratch import materialize
from starwright.sinks.folders import write_table
from starwright.sources.files import coalesce_scan, read_parquet_if_exists
from starwright.sources.literals import literal_table
from starwright.specs import TableSpec

EMPTY_FILES = TableSpec("empty_files", {"table_name": "string", "path": "string"})


def find_tables(spark: SparkSession, root: str, depth: int = 2) -> list[str]:
    """Return the relative paths of the table folders ``depth`` levels below ``root``, excluding partition folders."""
    paths = [""]
    for _ in range(depth):
        paths = [
            f"{parent}/{name}"
            for parent in paths
            for name in filesystem.list_subfolders(spark, root + parent)
            if "=" not in name
        ]
    return [path.lstrip("/") for path in paths]


def table_report(spark: SparkSession, root: str, depth: int = 2) -> DataFrame:
    """Return ``(table_name, row_count, passed)`` for every table under ``root``. Empty tables fail the check."""
    scans = _scan_tables(spark, root, find_tables(spark, root, depth))
    counts_df = union_all(
        project(df, table_name=F.lit(name), row_count=F.count("*"))
        for name, df in scans.items()
    )
    return counts_df.withColumn("passed", F.col("row_count") > 0)


def count_rows_per_file(
    spark: SparkSession, root: str, scans: Mapping[str, DataFrame], *flag_columns: str
) -> DataFrame:
    """Materialize ``(table_name, path, row_count)`` for every data file in the scanned folders under ``root``.

    ``flag_columns`` are boolean columns whose true values are counted in the same pass. Empty files do not appear in
    a scan, so a file listing adds every file with a count of zero. Each table also gets one row with a null path.
    """
    path = F.col("_metadata.file_path").alias("path")
    scanned_df = union_all(
        df.select(F.lit(name).alias("table_name"), path, *flag_columns)
        for name, df in scans.items()
    )
    listing_df = spark.read.load(
        [f"{root}/{name}" for name in scans], "binaryFile", recursiveFileLookup=True
    )
    table_folder = F.regexp_extract(
        filesystem.relative_path(spark, root),
        f"^({'|'.join(map(re.escape, scans))})/",
        1,
    )
    files_df = coalesce_scan(listing_df.select(table_folder.alias("table_name"), path))
    tables_df = literal_table(
        spark, {"table_name": "string"}, [(name,) for name in scans]
    )
    combined_df = union_by_name(
        [scanned_df.withColumn("row_count", F.lit(True)), files_df, tables_df]
    )
    count_exprs = [
        F.count_if(name).alias(name) for name in ("row_count", *flag_columns)
    ]
    return materialize(
        combined_df.groupBy("table_name", "path").agg(*count_exprs), "files"
    )


def file_report(
    spark: SparkSession, root: str, tables: Sequence[str], output: str | None = None
) -> DataFrame:
    """Run :func:`check_empty_files` on the given table folders under ``root``."""
    return check_empty_files(
        count_rows_per_file(spark, root, _scan_tables(spark, root, tables)), output
    )


def check_empty_files(
    file_counts_df: DataFrame, output: str | None = None
) -> DataFrame:
    """Aggregate :func:`count_rows_per_file` output by table. A table passes if it has data files and none are empty.

    The paths of empty files are written to the ``empty_files`` table under ``output``.
    """
    is_empty = F.col("path").isNotNull() & (F.col("row_count") == 0)
    write_table(EMPTY_FILES, file_counts_df.filter(is_empty), output)
    table_counts_df = file_counts_df.groupBy("table_name").agg(
        F.count("path").alias("data_files"),
        F.count_if(is_empty).alias("empty_files"),
        sum_or_zero("row_count").alias("row_count"),
    )
    return table_counts_df.withColumn(
        "passed", (F.col("data_files") > 0) & (F.col("empty_files") == 0)
    )


def stored_schema_report(
    spark: SparkSession, root: str, specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Compare each folder's stored schema with its spec. A table with no files reports every column as missing.

    Columns prefixed with an underscore are load metadata and are ignored.
    """

    def compare_schema(folder: str, spec: TableSpec) -> DataFrame:
        stored_df = read_parquet_if_exists(spark, f"{root}/{folder}") or spark.range(
            0
        ).drop("id")
        stored_df = stored_df.drop(
            *[name for name in stored_df.columns if name.startswith("_")]
        )
        # Partition paths have no type information, so partition columns can only be checked for presence.
        partition_casts = {
            name: F.col(name).cast(spec.columns[name])
            for name in spec.partition_by
            if name in stored_df.columns
        }
        return schema_report(
            stored_df.withColumns(partition_casts), spec.columns
        ).select(F.lit(folder).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            spark,
            [partial(compare_schema, folder, spec) for folder, spec in specs.items()],
        )
    )


def _scan_tables(
    spark: SparkSession, root: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read each table with a placeholder schema, which also works when there are no files to infer a schema from."""
    if not tables:
        raise FileNotFoundError(f"{root} holds no table")

    def scan_table(name: str) -> DataFrame:
        return spark.read.schema("_unread int").parquet(
            f"{root}/{name}", recursiveFileLookup=True
        )

    return dict(
        zip(
            tables,
            run_concurrently(spark, [partial(scan_table, name) for name in tables]),
        )
    )
