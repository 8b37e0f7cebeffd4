"""Load modes for writing a batch to an existing table: append, overwrite, insert-ignore and upsert.

DataFrames are unordered, so every mode that picks a first or last row takes the columns to sort the batch by.
Those modes skip rows with a null key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.numbers import sum_or_zero
from starwright.operators.conform import conform
from starwright.operators.dedup import first_per_key, last_per_key
from starwright.operators.joins import null_safe_anti_join
from starwright.operators.numbering import number_rows
from starwright.operators.reshape import union_by_name, filter_not_null
from starwright.sinks import MergeableTable, Table, VersionedTable
from starwright.sinks.commits import Commit, get_latest_commit, publish_commit


class LoadMode(Enum):
    """Table write mode. ``APPEND_NEW`` appends only rows that don't exist yet, so it is idempotent."""

    APPEND = "append"
    APPEND_NEW = "append_new"
    TRUNCATE = "truncate"


class RejectedRowsError(ValueError):
    """Raised when a strict insert contains rows that violate the table's constraints."""


def load_dimension(
    table: Table, rows: DataFrame, mode: LoadMode = LoadMode.APPEND
) -> None:
    """Append ``rows`` to the table or overwrite its contents, depending on ``mode``."""
    if mode is LoadMode.TRUNCATE:
        table.replace(rows)
    elif mode is LoadMode.APPEND_NEW:
        insert_new(table, rows, on=table.spec.names)
    else:
        table.append(rows)


def insert_by_position(
    table: Table, rows: DataFrame, rejects: str | None = None
) -> None:
    """Append ``rows``, matching columns by position and casting them to the table's schema.

    Rows that violate a constraint are appended to the Parquet folder ``rejects`` with a rejection reason. Without
    ``rejects`` the insert is strict: any violation raises :class:`RejectedRowsError` and nothing is written.
    """
    valid_df, rejected_df = conform(rows, table.spec)
    if rejects is not None:
        rejected_df.write.mode("append").parquet(rejects)
    elif reason_counts := rejected_df.groupBy("reason").count().collect():
        summary = "; ".join(
            f"{reason} ({count} rows)" for reason, count in sorted(reason_counts)
        )
        raise RejectedRowsError(f"nothing was written to {table.spec.name}: {summary}")
    table.append(valid_df)


def next_id(table: Table, first_id: int = 1) -> int:
    """Return the maximum existing ID plus one, or ``first_id`` if the table is empty.

    The maximum is saved with the table as a high-water mark, and the next call scans only IDs at or above it, so
    Parquet statistics can skip earlier loads. A mark left stale by an interruption or reset can't produce a wrong ID.
    """
    (id_col,) = table.spec.generated
    commit_dir = f"{table.path}/_ids"
    commit = get_latest_commit(table.spark, commit_dir)
    ids = table.read().select(F.col(id_col).alias("id"))
    max_id = (
        None
        if commit.highest_id is None
        else ids.filter(F.col("id") >= commit.highest_id).agg(F.max("id")).first()[0]
    )
    if max_id is None and (max_id := ids.agg(F.max("id")).first()[0]) is None:
        return first_id
    publish_commit(
        table.spark, commit_dir, Commit(commit.number + 1, highest_id=max_id)
    )
    return max_id + 1


def append_with_ids(
    table: Table, rows: DataFrame, first_id: int = 1, order: Sequence[str] = ()
) -> None:
    """Append rows with gapless IDs that continue from the existing maximum, or start at ``first_id``."""
    (id_col,) = table.spec.generated
    table.append(number_rows(rows, id_col, next_id(table, first_id), order))


def insert_new(
    table: Table,
    rows: DataFrame,
    on: Sequence[str] | None = None,
    among: Column | None = None,
) -> None:
    """Append rows that match no existing row on the table key or ``on`` columns. Existing files are not rewritten.

    ``among`` optionally filters the existing rows to those that could match, for example to prune partitions.
    """
    existing_df = table.read() if among is None else table.read().filter(among)
    table.append(null_safe_anti_join(rows, existing_df, on or table.spec.key))


def insert_ignore(table: Table, batch: DataFrame, order: Sequence[str] = ()) -> None:
    """Insert the batch's first row for each new key, leaving existing rows unchanged."""
    insert_new(
        table, first_per_key(_prepare_batch(batch, table, order), table.spec.key, order)
    )


def upsert_rows(table: MergeableTable, batch: DataFrame, order: Sequence[str]) -> None:
    """Upsert the batch's last row for each key, replacing the entire existing row (last write wins)."""
    _merge(
        table,
        _prepare_batch(batch, table, order),
        lambda df: last_per_key(df, table.spec.key, ["_is_new", *order]),
    )


def merge_latest(table: MergeableTable, batch: DataFrame, order: Sequence[str]) -> None:
    """Keep the latest row for each key across existing and incoming rows, sorted by the table columns in ``order``.

    The merge is idempotent, and batches may arrive out of order.
    """
    _merge(
        table,
        _prepare_batch(batch, table, order),
        lambda df: last_per_key(df, table.spec.key, order),
    )


def upsert_columns(
    table: MergeableTable, batch: DataFrame, update: Sequence[str], order: Sequence[str]
) -> None:
    """Upsert the ``update`` columns from each key's last row, including nulls; other columns keep their first value."""
    key_cols = table.spec.key
    immutable_cols = [
        name for name in table.spec.names if name not in (*key_cols, *update)
    ]

    def merge_columns(df: DataFrame) -> DataFrame:
        sort_key = F.struct("_is_new", *order).alias("_rank")
        agg_df = df.groupBy(*key_cols).agg(
            F.min(F.struct(sort_key, *immutable_cols)).alias("_first"),
            F.max(F.struct(sort_key, *update)).alias("_last"),
        )
        return agg_df.select(
            *key_cols,
            *[f"_first.{c}" for c in immutable_cols],
            *[f"_last.{c}" for c in update],
        )

    _merge(table, _prepare_batch(batch, table, order), merge_columns)


def add_to_totals(
    table: VersionedTable, increments: DataFrame, batch_id: int | None = None
) -> None:
    """Add ``increments`` to a table whose non-key columns are all running totals. Nulls are treated as zero."""
    key = table.spec.key

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            *[
                sum_or_zero(name).alias(name)
                for name in table.spec.names
                if name not in key
            ]
        )

    affected_keys = increments.select(*key).distinct()
    table.rewrite(
        affected_keys,
        lambda existing_df: sum_by_key(existing_df.unionByName(increments)),
        batch_id,
    )


def _prepare_batch(batch: DataFrame, table: Table, order: Sequence[str]) -> DataFrame:
    """Drop rows with a null key and select the table's columns plus the ``order`` columns."""
    return filter_not_null(batch, *table.spec.key).select(
        *dict.fromkeys([*table.spec.names, *order])
    )


def _merge(
    table: MergeableTable,
    batch: DataFrame,
    resolve_conflicts: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``resolve_conflicts`` to the union of the batch (flagged by ``_is_new``) and potentially matching rows.

    Finding those existing rows may evaluate the batch's keys a second time, so ``batch`` must be deterministic.
    """

    def merge_batch(existing_df: DataFrame) -> DataFrame:
        flagged_dfs = [
            existing_df.withColumn("_is_new", F.lit(False)),
            batch.withColumn("_is_new", F.lit(True)),
        ]
        return resolve_conflicts(union_by_name(flagged_dfs))

    table.rewrite(batch.select(*table.spec.key).distinct(), merge_batch)
