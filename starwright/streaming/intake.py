"""Validate raw log lines on ingestion so that invalid lines are reported without failing the load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.concurrency import run_concurrently
from starwright.functions.numbers import is_id
from starwright.functions.text import is_blank
from starwright.operators.loads import add_to_totals
from starwright.operators.reshape import project, repartition_small_scan
from starwright.plans.star.events import PLAY_PAGE
from starwright.scratch import materialize
from starwright.sinks import VersionedTable
from starwright.sources.files import number_lines
from starwright.sources.records import with_json_object
from starwright.specs import TableSpec
from starwright.streaming.batches import process_available_batches

LINE_STATUSES = ("blank", "malformed", "incomplete", "accepted")

ACCEPTED_LINES = TableSpec(
    "staging", {"file_path": "string", "line_no": "bigint", "line": "string"}
)
QUARANTINE = TableSpec("quarantine", {**ACCEPTED_LINES.columns, "reason": "string"})
REPORT = TableSpec(
    "report",
    {
        "file_path": "string",
        **dict.fromkeys(("lines", *LINE_STATUSES, "plays"), "bigint"),
    },
    key=("file_path",),
    hash_by="file_path",
)
TABLES = (ACCEPTED_LINES, QUARANTINE, REPORT)


def judge_lines(lines: DataFrame) -> DataFrame:
    """Add ``verdict`` (validation status) and ``is_play``. A complete line has a valid ``ts`` and ``sessionId``."""
    record = F.col("record")
    is_complete = is_id(record["ts"]) & is_id(record["sessionId"])
    status = (
        F.when(is_blank(F.col("line")), "blank")
        .when(record.isNull(), "malformed")
        .when(is_complete, "accepted")
        .otherwise("incomplete")
    )
    new_columns = {
        "verdict": status,
        "is_play": is_complete & (record["page"] == PLAY_PAGE),
    }
    return (
        with_json_object(lines, F.col("line"), ["ts", "sessionId", "page"])
        .withColumns(new_columns)
        .drop("record")
    )


def take_in_lines(lines: DataFrame, output: str) -> DataFrame:
    """Validate a stream of lines and route them to ``output/staging`` and ``output/quarantine``.

    Accepts ``(file_path, line_no, line)`` rows or the output of ``feeds.read_log_stream``. Returns
    ``output/report``, which holds line counts per file and validation status.
    """
    spark = lines.sparkSession
    status = F.col("verdict")
    staging, quarantine, report = (
        VersionedTable.under(spark, spec, output) for spec in TABLES
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        has_line_numbers = "line_no" in batch.columns
        validated = (
            materialize(judge_lines(repartition_small_scan(batch)), "batch")
            if has_line_numbers
            else number_lines(batch, judge_lines)
        )
        routes = [
            (staging, validated.filter(status == "accepted")),
            (
                quarantine,
                validated.filter(status.isin("malformed", "incomplete")).withColumn(
                    "reason", status
                ),
            ),
        ]
        appends = [
            partial(table.append, df, batch_id)
            for table, df in routes
            if not table.has_batch(batch_id)
        ]
        run_concurrently(spark, appends)
        conditions = {
            "lines": F.lit(True),
            **{name: status == name for name in LINE_STATUSES},
            "plays": F.col("is_play"),
        }
        increments = {
            name: F.when(condition, 1) for name, condition in conditions.items()
        }
        add_to_totals(
            report, project(validated, file_path="file_path", **increments), batch_id
        )

    return process_available_batches(report, lines, process_batch)
