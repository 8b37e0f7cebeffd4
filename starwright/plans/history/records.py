"""Parse the daily CSV exports and consolidate them into a single listening history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.concurrency import run_concurrently
from starwright.sinks import write_quoted_csv
from starwright.sinks.quarantine import set_aside
from starwright.sources.files import (
    CSV_FILES,
    list_files,
    number_lines,
    read_lines,
    read_quoted_csv,
    find_skipped_files,
)
from starwright.sources.records import with_csv_fields

# The fields of a daily export, in file order, and the subset retained in the history.
EXPORT_FIELDS = (
    "artist auth first_name gender item_in_session last_name length level location "
    "method page registration session_id song status ts user_id"
).split()
HISTORY_FIELDS = (
    "artist first_name gender item_in_session last_name length level location session_id song user_id"
).split()

# Export timestamps are rounded to six digits, so only file path and line number can identify the latest record.
LINEAGE_COLUMNS = {"file_path": "string", "line_no": "bigint"}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the parsed history fields, preserving malformed lines in ``damaged_line``."""
    malformed_line = F.when(~F.col("is_record"), F.col("line")).alias("damaged_line")
    parsed_df = with_csv_fields(lines, F.col("line"), EXPORT_FIELDS)
    return parsed_df.select(
        *HISTORY_FIELDS, *lines.drop("line").columns, malformed_line
    )


def extract_listens(parsed_df: DataFrame) -> DataFrame:
    """Return valid non-header records with a non-null artist, regardless of page."""
    return _filter_non_null_data_rows(parsed_df, "artist").drop("damaged_line")


def export_history(
    spark: SparkSession, input_dir: str, output: str, with_origin: bool = False
) -> DataFrame:
    """Consolidate a directory of daily exports into fully quoted CSV at ``output/history`` and read it back.

    Malformed lines and the names of non-CSV files are quarantined under ``output/rejected/lines``.
    ``with_origin`` adds each record's source file path and line number.
    """
    columns = dict.fromkeys(HISTORY_FIELDS, "string") | (
        LINEAGE_COLUMNS if with_origin else {}
    )
    parsed_df = number_lines(
        read_lines(spark, input_dir, CSV_FILES.pattern), parse_lines
    )
    malformed_df = _filter_non_null_data_rows(parsed_df, "damaged_line")
    rejected_df = malformed_df.select(
        *LINEAGE_COLUMNS,
        F.col("damaged_line").alias("line"),
        F.lit("not a valid record").alias("reason"),
    )
    rejected_df = rejected_df.unionByName(
        find_skipped_files(list_files(spark, input_dir), CSV_FILES),
        allowMissingColumns=True,
    )
    run_concurrently(
        spark,
        [
            lambda: write_quoted_csv(
                extract_listens(parsed_df).select(*columns), f"{output}/history"
            ),
            lambda: set_aside(rejected_df, f"{output}/rejected/lines"),
        ],
    )
    return read_quoted_csv(spark, f"{output}/history", columns)


def _filter_non_null_data_rows(parsed_df: DataFrame, column: str) -> DataFrame:
    return parsed_df.filter((F.col("line_no") > 1) & F.col(column).isNotNull())
