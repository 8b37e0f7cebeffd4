"""Tables registered in a Spark catalog namespace, so that analysts can query them with SQL."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import filesystem
from starwright.scratch import (
    register_cleanup,
    resolve_output_folder,
    materialize,
    unique_name,
)
from starwright.session import get_parallelism
from starwright.sinks.commits import Commit, get_latest_commit, publish_commit
from starwright.sinks.layout import (
    KEY_PART,
    apply_layout,
    bucket_id,
    partition_columns,
    merge_by_key,
    partition_values,
    with_key_part,
)
from starwright.sources.literals import literal_table
from starwright.specs import TableSpec, to_ddl

# Table property that records which commit the catalog entry points to.
_COMMIT_PROPERTY = "starwright.commit"


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return f"`{name}`"


def _quote_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition_path: str) -> str:
    """Convert a partition path such as ``year=2018/month=11`` to a SQL ``PARTITION`` clause."""
    pairs = (segment.split("=", 1) for segment in partition_path.split("/"))
    assignments = [
        f"{_quote_identifier(name)} = {_quote_string(unquote(value))}"
        for name, value in pairs
    ]
    return f"PARTITION ({', '.join(assignments)})"


class Namespace:
    """A database whose tables are stored in folders under ``location``.

    All its bucketed tables share one bucket count, so that they join without a shuffle. The count is fixed
    when the location is first used: ``buckets`` if given, otherwise the session's parallelism.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.name = _quote_identifier(name)
        self.location = filesystem.qualify_path(spark, location)
        marker_path = f"{self.location}/_buckets"
        if not filesystem.exists(spark, marker_path):
            filesystem.write_text_atomically(
                spark, marker_path, str(buckets or get_parallelism(spark))
            )
        self.buckets = int(filesystem.read_text(spark, marker_path))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"{location} is already laid out in {self.buckets} buckets"
            )

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        name: str,
        specs: Sequence[TableSpec],
        root: str | None = None,
    ) -> Namespace:
        """Create a namespace and its tables in a subfolder of ``root``. Without ``root``, it lasts for this run only."""
        namespace = cls(
            spark,
            name if root else unique_name(name),
            resolve_output_folder(spark, root, name),
        )
        namespace.create(specs)
        if not root:
            register_cleanup(lambda: namespace.drop(specs))
        return namespace

    @staticmethod
    def lies_at(spark: SparkSession, location: str) -> bool:
        """Return whether a namespace stores its tables under ``location``."""
        return filesystem.exists(spark, f"{location}/_buckets")

    def table(self, spec: TableSpec) -> CatalogTable:
        return CatalogTable(self, spec)

    def read(self, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
        return {spec.name: self.table(spec).read() for spec in specs}

    def create(self, specs: Iterable[TableSpec]) -> None:
        """Create the namespace and the given tables if they do not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_string(self._home)}"
        )
        for spec in specs:
            self.table(spec).create()

    def drop(self, specs: Iterable[TableSpec]) -> None:
        """Drop the given tables, then drop the namespace if it is empty."""
        for spec in specs:
            self.table(spec).drop()
        catalog = self.spark.catalog
        # Dropping a database deletes its folder, so skip one that is registered at a different location.
        if (
            catalog.databaseExists(self.name)
            and catalog.getDatabase(self.name).locationUri == self._home
        ):
            if (
                self.spark.sql(f"SHOW TABLES IN {self.name}")
                .filter(~F.col("isTemporary"))
                .isEmpty()
            ):
                self.spark.sql(f"DROP DATABASE {self.name}")

    def reset(self, specs: Sequence[TableSpec]) -> None:
        """Drop and recreate the tables, leaving them empty. Idempotent."""
        self.drop(specs)
        self.create(specs)

    @property
    def _home(self) -> str:
        return f"{self.location}/_database"


@dataclass(frozen=True)
class CatalogTable:
    """An external table whose catalog entry is repointed to new folders as they are written.

    The table can therefore be overwritten with data derived from itself, and stays readable if a load fails midway.
    A commit marker records the active folders before the catalog is updated, so a stale or missing catalog entry
    is synced by the next :meth:`create` or load. The marker lists a base folder, followed by any partitions that
    later merges have rewritten to other folders.
    """

    namespace: Namespace
    spec: TableSpec

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def name(self) -> str:
        return f"{self.namespace.name}.{_quote_identifier(self.spec.name)}"

    @property
    def path(self) -> str:
        return f"{self.namespace.location}/{self.spec.name}"

    def create(self) -> None:
        """Register the table if needed and sync its catalog entry to the latest commit."""
        self._synchronised()

    def drop(self) -> None:
        """Drop the table. As with any external table its files remain, but a recreated table starts empty."""
        if self._shown_commit() is not None:
            self.spark.sql(f"DROP TABLE {self.name}")
        state = self._state()
        if self._has_files(state):
            publish_commit(
                self.spark,
                self.path,
                Commit(state.number + 1, [self._next_folder(state)]),
            )

    def read(self) -> DataFrame:
        """Read via the catalog. Operations keyed on the bucket column avoid a shuffle but run one task per bucket."""
        return self.spark.table(self.name).select(self.spec.names)

    def read_files(self) -> DataFrame:
        """Read the data files directly, so that Spark splits the input evenly regardless of bucket skew."""
        return self._scan(list_active_folders(self.spark, self.path))

    def read_bucket(self, value: Any) -> DataFrame:
        """Read all rows of the bucket that the given bucket column ``value`` hashes to.

        Spark does not prune buckets in a filter-only query, so the bucket's files are selected by name.
        """
        bucket_column = self.spec.bucket_by
        value_df = literal_table(
            self.spark, {bucket_column: self.spec.columns[bucket_column]}, [(value,)]
        )
        bucket = value_df.select(
            bucket_id(self.spec, bucket_column, self.namespace.buckets)
        ).first()[0]
        return self._scan(
            list_active_folders(self.spark, self.path), f"*_{bucket:05d}.*"
        )

    def append(self, rows: DataFrame) -> None:
        self._synchronised()
        self._as_stored(
            apply_layout(rows, self.spec, self.namespace.buckets)
        ).write.insertInto(self.name)

    def replace(self, rows: DataFrame) -> None:
        state = self._synchronised()
        self._switch_to(
            state,
            [self._write(state, apply_layout(rows, self.spec, self.namespace.buckets))],
        )

    def rewrite(
        self, keys_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows matching ``keys_df`` with ``merge_fn(rows)``, which must keep a row for each key.

        If the table is partitioned only by hash, only the partitions containing those keys are read and rewritten.
        """
        state = self._synchronised()
        spec = self.spec
        buckets = self.namespace.buckets
        if not self._has_files(state):
            self.replace(merge_fn(literal_table(self.spark, spec.columns)))
            return
        keys_df = materialize(keys_df, "keys")
        if partition_columns(spec) != [KEY_PART]:
            self._switch_to(
                state,
                [
                    self._write(
                        state,
                        merge_by_key(self.read(), keys_df, merge_fn, spec, buckets),
                    )
                ],
            )
            return
        partition_filter = F.col(KEY_PART).isin(
            partition_values(with_key_part(keys_df, spec, buckets), KEY_PART)
        )
        existing_df = (
            self.spark.table(self.name).filter(partition_filter).select(spec.names)
        )
        folder = self._write(
            state, merge_by_key(existing_df, keys_df, merge_fn, spec, buckets)
        )
        rewritten_partitions = filesystem.list_subfolders(
            self.spark, f"{self.path}/{folder}"
        )
        retained_folders = [
            active_folder
            for active_folder in state.folders
            if active_folder.partition("/")[2] not in rewritten_partitions
        ]
        self._switch_to(
            state,
            retained_folders
            + [f"{folder}/{partition}" for partition in rewritten_partitions],
            rewritten_partitions,
        )

    def replace_partition(self, rows: DataFrame, value: int) -> None:
        """Overwrite the top-level partition for ``value``. ``rows`` must contain the table's other columns."""
        self._synchronised()
        partition_column = self.spec.partition_by[0]
        rows = self._as_stored(rows.withColumn(partition_column, F.lit(value))).drop(
            partition_column
        )
        partition_spec = ", ".join(
            [
                f"{_quote_identifier(partition_column)} = {value:d}",
                *map(_quote_identifier, self.spec.partition_by[1:]),
            ]
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT * FROM {{rows}}",
            rows=rows,
        )

    def _write(self, state: Commit, partitioned_df: DataFrame) -> str:
        """Write to a new folder that is not yet visible to readers, and return its name."""
        folder = self._next_folder(state)
        writer = (
            self._as_stored(partitioned_df)
            .write.format("parquet")
            .partitionBy(*partition_columns(self.spec))
        )
        if self.spec.bucket_by:
            # Spark supports bucketed writes only to tables, so use a staging table for the duration of the write.
            staging_table = (
                f"{self.namespace.name}.{_quote_identifier(self.spec.name + '__next')}"
            )
            writer = writer.bucketBy(
                self.namespace.buckets, self.spec.bucket_by
            ).sortBy(*self._sort_columns)
            writer.saveAsTable(
                staging_table, mode="overwrite", path=f"{self.path}/{folder}"
            )
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            writer.save(f"{self.path}/{folder}")
        return folder

    def _switch_to(
        self,
        state: Commit,
        folders: list[str],
        changed_partitions: Collection[str] | None = None,
    ) -> None:
        commit = Commit(state.number + 1, folders)
        publish_commit(self.spark, self.path, commit)
        self._show(commit, changed_partitions)

    def _synchronised(self) -> Commit:
        state = self._state()
        catalog_commit_number = self._shown_commit()
        if catalog_commit_number is None:
            self._register(state)
        elif catalog_commit_number != state.number:
            self._show(state)
        return state

    def _show(
        self, commit: Commit, changed_partitions: Collection[str] | None = None
    ) -> None:
        """Point the catalog entry at ``commit``, updating the locations of ``changed_partitions`` (default: all).

        The table is never dropped, the update is safe to retry, and the commit number is recorded last.
        """
        alter_clauses = []
        if partition_columns(self.spec):
            target_partitions = _partition_folders(
                self.spark, self.path, commit, len(partition_columns(self.spec))
            )
            existing_partitions = {
                row[0]
                for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            }
            location_clauses = {
                name: f"LOCATION {_quote_string(folder)}"
                for name, folder in target_partitions.items()
            }
            moved_partitions = existing_partitions.intersection(
                target_partitions if changed_partitions is None else changed_partitions
            )
            alter_clauses += [
                f"{_partition_clause(name)} SET {location_clauses[name]}"
                for name in moved_partitions
            ]
            if add_clauses := [
                f"{_partition_clause(name)} {location_clauses[name]}"
                for name in target_partitions.keys() - existing_partitions
            ]:
                alter_clauses.append(f"ADD {' '.join(add_clauses)}")
            alter_clauses += [
                f"DROP {_partition_clause(name)}"
                for name in existing_partitions - target_partitions.keys()
            ]
        self._alter(
            commit,
            [
                *alter_clauses,
                f"SET LOCATION {_quote_string(f'{self.path}/{commit.folders[0]}')}",
            ],
        )

    def _alter(self, commit: Commit, alter_clauses: Sequence[str]) -> None:
        for clause in (
            *alter_clauses,
            f"SET TBLPROPERTIES ('{_COMMIT_PROPERTY}' = {commit.number})",
        ):
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")
        self.spark.catalog.refreshTable(self.name)

    def _shown_commit(self) -> int | None:
        """Return the commit number recorded in the catalog, or ``None`` if the table is not registered.

        Raises ``ValueError`` if a table with this name exists at another location, to avoid writing to or dropping it.
        """
        if not self.spark.catalog.tableExists(self.name):
            return None
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )
        if (
            unquote(urlsplit(metadata.get("location", "")).path).rpartition("/")[0]
            != urlsplit(self.path).path
        ):
            raise ValueError(f"{self.name} already exists, but not under {self.path}")
        return int(metadata.get("table_properties", {}).get(_COMMIT_PROPERTY, -1))

    def _register(self, state: Commit) -> None:
        clauses = [f"LOCATION {_quote_string(f'{self.path}/{state.folders[0]}')}"]
        if partition_cols := partition_columns(self.spec):
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_cols))})"
            )
        if self.spec.bucket_by:
            clauses.append(
                f"CLUSTERED BY ({_quote_identifier(self.spec.bucket_by)})"
                f" SORTED BY ({', '.join(map(_quote_identifier, self._sort_columns))}) INTO {self.namespace.buckets} BUCKETS"
            )
        if not (has_partitions := partition_cols and self._has_files(state)):
            clauses.append(f"TBLPROPERTIES ('{_COMMIT_PROPERTY}' = {state.number})")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({to_ddl(self._stored_columns)}) USING parquet {' '.join(clauses)}"
        )
        if has_partitions and self.spec.hash_by:
            self._show(state)
        elif has_partitions:
            # With thousands of partitions, Spark's partition discovery is much faster than listing them here.
            self._alter(state, ["RECOVER PARTITIONS"])

    def _state(self) -> Commit:
        return _state(self.spark, self.path)

    def _has_files(self, state: Commit) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/{state.folders[0]}")

    @staticmethod
    def _next_folder(state: Commit) -> str:
        return unique_name(f"v{state.number + 1:06d}")

    def _scan(self, folders: Sequence[str], pattern: str = "*") -> DataFrame:
        if not folders:
            return literal_table(self.spark, self.spec.columns)
        reader = self.spark.read.schema(self.spec.schema).option(
            "recursiveFileLookup", not self.spec.partition_by
        )
        return reader.parquet(*folders, pathGlobFilter=pattern).select(self.spec.names)

    @property
    def _sort_columns(self) -> tuple[str, ...]:
        return self.spec.sort_by or (self.spec.bucket_by,)

    @property
    def _stored_columns(self) -> dict[str, str]:
        """Column names and types in catalog order, with partition columns last."""
        column_types = {**self.spec.columns, KEY_PART: "int"}
        partition_cols = partition_columns(self.spec)
        return {
            name: column_types[name]
            for name in [
                *(name for name in self.spec.names if name not in partition_cols),
                *partition_cols,
            ]
        }

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *[
                f"CAST(`{name}` AS {data_type})"
                for name, data_type in self._stored_columns.items()
            ]
        )


def list_active_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List the active data folders of the table at ``table_path`` without querying the catalog."""
    state = _state(spark, table_path)
    if len(state.folders) > 1:
        return list(_partition_folders(spark, table_path, state, depth=1).values())
    base_path = f"{table_path}/{state.folders[0]}"
    return [base_path] if filesystem.exists(spark, base_path) else []


def _state(spark: SparkSession, table_path: str) -> Commit:
    latest_commit = get_latest_commit(spark, table_path)
    return latest_commit if latest_commit.number else Commit(folders=["v000000"])


def _partition_folders(
    spark: SparkSession, table_path: str, commit: Commit, depth: int
) -> dict[str, str]:
    """Map each partition name, such as ``key_part=3``, to its path."""
    base_folder, *rewritten_folders = commit.folders
    base_partition_folders = [
        f"{base_folder}/{name}"
        for name in filesystem.list_subfolders(
            spark, f"{table_path}/{base_folder}", depth
        )
    ]
    return {
        folder.partition("/")[2]: f"{table_path}/{folder}"
        for folder in base_partition_folders + rewritten_folders
    }
