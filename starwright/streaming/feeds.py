"""Streaming source for the JSON files in a log folder. Each file is read once, so it must be complete on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.datasets import MAX_BATCH_BYTES
from starwright.sinks.folders import write_table
from starwright.sources.files import (
    JSON_FILES,
    read_lines_with_blocks,
    list_files,
    find_skipped_files,
)
from starwright.specs import TableSpec

SKIPPED_FILES = TableSpec("skipped_files", {"file_path": "string", "reason": "string"})


def read_log_stream(
    spark: SparkSession, log_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream unparsed log lines as ``(file_path, block, line)``. Each load parses the fields it declares."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        pathGlobFilter=JSON_FILES.pattern,
        maxBytesPerTrigger=max_batch_bytes,
    )
    return read_lines_with_blocks(reader, spark, log_dir)


def report_skipped_files(spark: SparkSession, log_dir: str, output: str) -> DataFrame:
    """Overwrite ``output/skipped_files`` with the current list of files in the log folder that the stream skips."""
    return write_table(
        SKIPPED_FILES,
        find_skipped_files(list_files(spark, log_dir), JSON_FILES),
        output,
    )
