"""Exactly-once micro-batch writes from streams to versioned tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starwright.plans.star.inputs import parse_events
from starwright.scratch import scratch_scope
from starwright.sinks import VersionedTable
from starwright.sinks.quarantine import set_aside

# As in the ingestion step, events missing any of these columns are incomplete.
REQUIRED_COLUMNS = ("ts", "session_id")


def process_available_batches(
    table: VersionedTable,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Call ``write_batch(batch_df, batch_id)`` for each available micro-batch, then stop and return the table's rows.

    ``write_batch`` must finish by committing to ``table`` with that batch ID. Spark replays a batch if it stopped
    before checkpointing, and the ID is used to skip batches that are already committed. The checkpoint is stored
    inside the table's folder so that both are always restored or deleted together. Each batch's scratch tables
    are removed once it is committed.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            with scratch_scope(table.spark):
                write_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(write_batch_idempotently).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=f"{table.path}/_progress").awaitTermination()
    return table.read()


def process_available_events(
    table: VersionedTable,
    log: DataFrame,
    columns: Sequence[str],
    write_batch: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Run :func:`process_available_batches` on the given event columns of ``log``, a stream of events or raw lines.

    Non-blank lines that aren't valid events are quarantined with a rejection reason in :func:`rejected_lines_folder`.
    """
    if "line" not in log.columns:
        return process_available_batches(table, log.select(*columns), write_batch)

    def parse_and_write(lines: DataFrame, batch_id: int) -> None:
        events, rejected_lines = parse_events(lines, columns, REQUIRED_COLUMNS)
        set_aside(rejected_lines, rejected_lines_folder(table.path), batch_id)
        write_batch(events.select(*columns), batch_id)

    return process_available_batches(table, log, parse_and_write)


def rejected_lines_folder(table_path: str) -> str:
    """Return the quarantine path for a streaming table's rejected lines, which has one subfolder per batch."""
    return f"{table_path}/_rejected/lines"
