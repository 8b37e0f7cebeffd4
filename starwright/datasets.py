"""Readers for the raw zone, which stores each source as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.concurrency import run_concurrently

MAX_BATCH_BYTES = 256 << 30


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table from the raw zone."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_raw_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read source tables into a dict keyed by name, in the requested order. Files are listed concurrently."""
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(read_raw, spark, data_dir, table) for table in tables]
            ),
        )
    )


def stream_raw(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a source table as a file stream, with a soft limit of ``max_batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(read_raw(spark, data_dir, table).schema)
    # The file stream source rejects a plain path to a single file; a glob can match either a file or a folder.
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
        f"{data_dir}/{table}.{{parquet}}"
    )
