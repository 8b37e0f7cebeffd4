"""Streaming event deduplication with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.times import utc_time, week_start
from starwright.operators.joins import null_safe_anti_join
from starwright.scratch import materialize
from starwright.sinks import VersionedTable
from starwright.sinks.layout import partition_filter, partition_values
from starwright.specs import TableSpec
from starwright.streaming.batches import process_available_events

_EVENT_SCHEMA = {
    "session_id": "bigint",
    "item_in_session": "bigint",
    "event_time": "timestamp_ntz",
    "page": "string",
    "user_id": "string",
    "artist": "string",
    "song": "string",
}
UNIQUE_EVENTS = TableSpec(
    "unique_events",
    {**_EVENT_SCHEMA, "event_week": "date"},
    key=tuple(_EVENT_SCHEMA),
    partition_by=("event_week",),
)


def store_unique_events(log: DataFrame, output: str) -> DataFrame:
    """Append distinct events that aren't already in the table, and return the table's rows.

    Duplicates share the same event time, so each batch is compared only against the week partitions it covers.
    """
    table = VersionedTable(log.sparkSession, UNIQUE_EVENTS, output)

    def write_batch(events: DataFrame, batch_id: int) -> None:
        timestamped_df = events.withColumn("event_time", utc_time(F.col("ts"))).select(
            *_EVENT_SCHEMA
        )
        deduplicated_df = timestamped_df.distinct().withColumn(
            "event_week", week_start(F.col("event_time").cast("date"))
        )
        table.append(
            (
                deduplicated_df
                if table.is_new()
                else filter_new_events(materialize(deduplicated_df, "batch"))
            ),
            batch_id,
        )

    def filter_new_events(batch_df: DataFrame) -> DataFrame:
        existing_df = table.read().filter(
            partition_filter("event_week", partition_values(batch_df, "event_week"))
        )
        return null_safe_anti_join(batch_df, existing_df, UNIQUE_EVENTS.key)

    columns = ["ts" if name == "event_time" else name for name in _EVENT_SCHEMA]
    return process_available_events(table, log, columns, write_batch).select(
        *_EVENT_SCHEMA
    )
