"""Upsert monthly batches of new and corrected records, keeping one current row per arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.concurrency import run_concurrently
from starwright.functions.times import month_start, sas_date
from starwright.operators.loads import merge_latest
from starwright.operators.reshape import project, split_by
from starwright.plans.travel.arrivals import record_id
from starwright.sinks import VersionedTable
from starwright.specs import TableSpec

# The raw SAS date values are also stored, so rows from later batches can be ranked against existing rows.
CURRENT_ARRIVALS = TableSpec(
    "current_arrivals",
    {
        "cic_id": "bigint",
        "arrival_date": "date",
        "departure_date": "date",
        "city_code": "string",
        "state_code": "string",
        "visa_type": "string",
        "flight_number": "string",
        "file_path": "string",
        "depdate": "double",
        "arrdate": "double",
        "arrival_month": "date",
    },
    key=("cic_id",),
    partition_by=("arrival_month",),
)
METADATA_COLUMNS = ("depdate", "arrdate", "arrival_month")
_PRECEDENCE = (
    "file_path",
    "depdate",
    "arrdate",
    "city_code",
    "state_code",
    "visa_type",
    "flight_number",
)


def merge_delivery(
    table: VersionedTable, arrivals: DataFrame, rejects_dir: str
) -> None:
    """Upsert raw arrivals into the table, keeping the version from the latest file for each ID.

    Only partitions that contain an earlier version are rewritten. Records without an ID overwrite
    ``{rejects_dir}/without_id``, so use a separate ``rejects_dir`` for each batch.
    """
    valid_df, rejected_df = split_by(arrivals, record_id().isNotNull())
    arrival_date = sas_date(F.col("arrdate"))
    updates_df = project(
        valid_df,
        cic_id=record_id(),
        arrival_date=arrival_date,
        departure_date=sas_date(F.col("depdate")),
        city_code="i94port",
        state_code="i94addr",
        visa_type="visatype",
        flight_number="fltno",
        file_path="file_path",
        depdate="depdate",
        arrdate="arrdate",
        arrival_month=month_start(arrival_date),
    )
    run_concurrently(
        table.spark,
        [
            lambda: merge_latest(table, updates_df, _PRECEDENCE),
            lambda: rejected_df.write.parquet(f"{rejects_dir}/without_id", "overwrite"),
        ],
    )
