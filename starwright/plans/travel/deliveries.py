"""Incremental loads of monthly arrival and temperature batches into the travel warehouse.

The five incremental tables hold one row per distinct combination of raw values, and different combinations can decode
to identical rows. Each appended row therefore stores a digest of its raw values, and a load appends only rows whose
digest isn't in the table yet. Digests are stored in the same files as the rows, so retrying a failed load is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import filesystem
from starwright.concurrency import run_concurrently
from starwright.operators.joins import null_safe_anti_join
from starwright.operators.loads import append_with_ids
from starwright.operators.reshape import SOURCE_DIGEST, split_by
from starwright.plans.travel import arrivals, temperatures
from starwright.scratch import materialize, scratch_scope
from starwright.sinks import FolderTable
from starwright.sources.files import read_csv
from starwright.sources.literals import literal_table
from starwright.specs import TableSpec

REPORT_COLUMNS = {
    "table_name": "string",
    "offered": "bigint",
    "added": "bigint",
    "row_count": "bigint",
}


class _IncrementalTable(NamedTuple):
    """A target table, its transform from raw rows, and a data-skipping column whose range per batch is usually narrow."""

    subject: str
    spec: TableSpec
    build: Callable[..., DataFrame]
    ranged_by: str


def run(
    spark: SparkSession,
    batch_dir: str,
    warehouse_dir: str,
    arrivals_format: str = "sas",
    multiline_csv: bool = False,
    optional: Collection[str] = (),
) -> DataFrame:
    """Append new rows from a batch's ``arrivals`` and ``temperatures`` folders, at least one of which must exist.

    Existing rows and IDs are unchanged, and new IDs continue from the current maximum. Returns a report with each
    table's incoming (``offered``), inserted (``added``) and total (``row_count``) rows. Rows written by a full load
    have no digest, so an incoming row that matches one on every column is treated as already loaded.
    """
    readers = {
        arrivals.SUBJECT: (
            "arrivals",
            partial(arrivals.read, file_format=arrivals_format),
        ),
        temperatures.SUBJECT: (
            "temperatures",
            partial(
                read_csv, columns=temperatures.RAW_COLUMNS, multiline=multiline_csv
            ),
        ),
    }
    subfolders = filesystem.list_subfolders(spark, batch_dir)
    raw_dfs = {
        subject: read(spark, f"{batch_dir}/{name}")
        for subject, (name, read) in readers.items()
        if name in subfolders
    }
    if not raw_dfs:
        raise FileNotFoundError(f"{batch_dir} has neither arrivals nor temperatures")

    def load_table(target: _IncrementalTable) -> tuple[str, int, int, int]:
        spec = replace(
            target.spec, columns={**target.spec.columns, SOURCE_DIGEST: "binary"}
        )
        table = FolderTable.under(spark, spec, f"{warehouse_dir}/{target.subject}")
        incoming_count = inserted_count = 0
        if target.subject in raw_dfs:
            incoming_count, inserted_count = _append_new_rows(
                table,
                target.build(raw_dfs[target.subject], traced=True),
                target.ranged_by,
            )
        return spec.name, incoming_count, inserted_count, table.read().count()

    targets = [
        _IncrementalTable(
            arrivals.SUBJECT,
            arrivals.FACT,
            partial(arrivals.fact, optional=optional),
            "cic_id",
        ),
        _IncrementalTable(
            arrivals.SUBJECT, arrivals.FLIGHTS, arrivals.flights, "cic_id"
        ),
        _IncrementalTable(
            arrivals.SUBJECT, arrivals.PERSONS, arrivals.persons, "cic_id"
        ),
        _IncrementalTable(
            temperatures.SUBJECT, temperatures.READINGS, temperatures.readings, "year"
        ),
        _IncrementalTable(
            temperatures.SUBJECT,
            temperatures.CITY_COORDINATES,
            temperatures.city_coordinates,
            "city",
        ),
    ]
    with scratch_scope(spark):
        return literal_table(
            spark,
            REPORT_COLUMNS,
            run_concurrently(
                spark, [partial(load_table, target) for target in targets]
            ),
        )


def _append_new_rows(
    table: FolderTable, df: DataFrame, range_column: str
) -> tuple[int, int]:
    """Append rows that aren't already in the table and return the incoming and inserted row counts.

    Only existing rows within the min/max of ``range_column`` in ``df`` are compared, so Parquet statistics let
    Spark skip most earlier batches.
    """
    df = materialize(df, "offered")
    incoming_count, min_value, max_value = df.agg(
        F.count("*"), F.min(range_column), F.max(range_column)
    ).first()
    in_range = F.col(range_column).isNull() | F.col(range_column).between(
        min_value, max_value
    )
    with_digest_df, without_digest_df = split_by(
        table.read().filter(in_range), F.col(SOURCE_DIGEST).isNotNull()
    )
    new_df = null_safe_anti_join(
        null_safe_anti_join(df, with_digest_df, [SOURCE_DIGEST]),
        without_digest_df,
        df.drop(SOURCE_DIGEST).columns,
    )
    new_df = materialize(new_df, "new")
    # Appending an empty DataFrame would write a file with no rows, which fails the storage check.
    inserted_count = new_df.count()
    if inserted_count and table.spec.generated:
        append_with_ids(table, new_df)
    elif inserted_count:
        table.append(new_df)
    return incoming_count, inserted_count
