"""Sinks for plain Parquet and CSV folders that any tool can read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starwright import filesystem
from starwright.concurrency import run_concurrently
from starwright.scratch import resolve_output_folder
from starwright.sinks.layout import apply_layout
from starwright.sources.literals import literal_table
from starwright.sources.records import CSV_ESCAPE_OPTIONS
from starwright.specs import TableSpec


@dataclass(frozen=True)
class FolderTable:
    """A table stored as a Parquet folder, with the layout defined by its spec."""

    spark: SparkSession
    spec: TableSpec
    path: str

    @classmethod
    def under(
        cls, spark: SparkSession, spec: TableSpec, root: str | None = None
    ) -> FolderTable:
        """Return the table at ``<root>/<spec.name>``, or in a new scratch folder if ``root`` is omitted."""
        return cls(spark, spec, resolve_output_folder(spark, root, spec.name))

    def read(self) -> DataFrame:
        """Read the table. The explicit schema prevents type inference on partition values such as ``007``."""
        if not filesystem.exists(self.spark, self.path):
            return literal_table(self.spark, self.spec.columns)
        return (
            self.spark.read.schema(self.spec.schema)
            .parquet(self.path)
            .select(self.spec.names)
        )

    def append(self, rows: DataFrame) -> None:
        self._writer(rows).mode("append").parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. ``rows`` must not be read from this table."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return apply_layout(rows, self.spec).write.partitionBy(*self.spec.partition_by)


def write_table(spec: TableSpec, rows: DataFrame, root: str | None = None) -> DataFrame:
    """Overwrite a table under ``root``, or write it to a scratch folder, and read it back."""
    table = FolderTable.under(rows.sparkSession, spec, root)
    table.replace(rows)
    return table.read()


def write_tables(
    root: str | None, tables: Sequence[tuple[TableSpec, DataFrame]]
) -> dict[str, DataFrame]:
    """Run :func:`write_table` for several tables concurrently and return the results by table name."""
    writes = {
        spec.name: partial(write_table, spec, rows, root) for spec, rows in tables
    }
    return dict(
        zip(writes, run_concurrently(tables[0][1].sparkSession, writes.values()))
    )


def write_quoted_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with UTF-8 CSV files with headers, quoting every field and preserving whitespace."""
    rows.write.mode("overwrite").csv(
        folder,
        header=True,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_ESCAPE_OPTIONS,
    )
