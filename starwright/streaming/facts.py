"""Incrementally append plays to the fact table as log files arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from starwright.plans.star.facts import (
    EVENT_COLUMNS,
    build_hashed_plays,
    with_partition_columns,
)
from starwright.plans.star.tables import HASHED_SONGPLAYS
from starwright.sinks import VersionedTable
from starwright.streaming.batches import process_available_events

SONGPLAYS = replace(
    HASHED_SONGPLAYS,
    columns={**HASHED_SONGPLAYS.columns, "year": "int", "month": "int"},
    partition_by=("year", "month"),
    gather=False,
)


def load_facts(log: DataFrame, catalog: DataFrame, output: str) -> DataFrame:
    """Join streamed plays to the catalog, append them to monthly partitions in ``output``, and return the fact table.

    The join is stateless, and hot keys are salted in each batch.
    """
    table = VersionedTable(log.sparkSession, SONGPLAYS, output)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        table.append(
            with_partition_columns(build_hashed_plays(events, catalog)), batch_id
        )

    return process_available_events(table, log, EVENT_COLUMNS, process_batch).select(
        HASHED_SONGPLAYS.names
    )
