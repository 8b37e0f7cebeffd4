"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and becomes visible only once a commit file references it. A load can therefore
read the rows it is overwriting, and a failed load leaves the previous version intact. Supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import filesystem
from starwright.scratch import resolve_output_folder, materialize, unique_name
from starwright.session import get_parallelism
from starwright.sinks.commits import Commit, get_latest_commit, publish_commit
from starwright.sinks.layout import (
    KEY_PART,
    apply_layout,
    partition_columns,
    merge_by_key,
    partition_values,
    with_key_part,
)
from starwright.sources.literals import literal_table
from starwright.specs import TableSpec

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table whose partitions can be overwritten individually."""

    spark: SparkSession
    spec: TableSpec
    path: str

    @classmethod
    def under(
        cls, spark: SparkSession, spec: TableSpec, root: str | None = None
    ) -> VersionedTable:
        """Return the table at ``<root>/<spec.name>``, or in a new scratch folder if ``root`` is omitted."""
        return cls(spark, spec, resolve_output_folder(spark, root, spec.name))

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes don't affect the returned DataFrame."""
        return self._scan(get_latest_commit(self.spark, self.path).folders)

    def is_new(self) -> bool:
        """Return whether no data folders are committed, so the initial load, usually the largest, can skip comparisons."""
        return not get_latest_commit(self.spark, self.path).folders

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, which can happen after a stream restart."""
        return batch_id <= get_latest_commit(self.spark, self.path).batch_id

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return get_latest_commit(self.spark, self.path).batch_id

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        commit = get_latest_commit(self.spark, self.path)
        self._commit(
            commit,
            commit.folders,
            apply_layout(rows, self.spec, self._buckets(commit)),
            batch_id,
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given top-level ``partitions``, with ``rows``."""
        commit = get_latest_commit(self.spark, self.path)
        retained_folders = []
        if partitions is not None:
            if not self.spec.partition_by:
                raise ValueError(f"{self.spec.name} has no partitions")
            replaced_folders = _filter_partition_folders(
                commit.folders, self.spec.partition_by[0], partitions
            )
            retained_folders = [
                folder for folder in commit.folders if folder not in replaced_folders
            ]
        self._commit(
            commit,
            retained_folders,
            apply_layout(rows, self.spec, self._buckets(commit)),
            batch_id,
        )

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        among: Column | None = None,
    ) -> None:
        """Replace existing rows with ``transform(rows)``, where ``rows`` includes at least all rows matching ``keys_df``.

        Only the keys' hash partitions are read, and in a partitioned table only folders containing a matching
        row are rewritten. ``among`` is an optional predicate on the partition columns that prunes the search.
        """
        commit = get_latest_commit(self.spark, self.path)
        spec = self.spec
        if not commit.folders or not partition_columns(spec):
            self.replace(transform(self._scan(commit.folders)), batch_id=batch_id)
            return
        keys_df, affected_folders, num_buckets = (
            materialize(keys_df, "keys"),
            set(commit.folders),
            self._buckets(commit),
        )
        if spec.hash_by:
            affected_folders = _filter_partition_folders(
                affected_folders,
                KEY_PART,
                partition_values(with_key_part(keys_df, spec, num_buckets), KEY_PART),
            )
        if spec.partition_by and affected_folders:
            folder = F.substring_index(
                filesystem.relative_path(self.spark, self.path), "/", 1 + self._depth
            )
            target_df = (
                self._scan(affected_folders)
                .withColumn("_folder", folder)
                .filter(F.lit(True) if among is None else among)
            )
            affected_folders = set(
                partition_values(
                    target_df.join(keys_df, keys_df.columns, "left_semi"), "_folder"
                )
            )
        retained_folders = [
            folder for folder in commit.folders if folder not in affected_folders
        ]
        self._commit(
            commit,
            retained_folders,
            merge_by_key(
                self._scan(affected_folders), keys_df, transform, spec, num_buckets
            ),
            batch_id,
        )

    @property
    def _depth(self) -> int:
        return len(partition_columns(self.spec))

    def _buckets(self, commit: Commit) -> int:
        return commit.buckets or get_parallelism(self.spark)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return literal_table(self.spark, self.spec.columns)
        reader = self.spark.read.schema(self.spec.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(
            self.spec.names
        )

    def _commit(
        self,
        base_commit: Commit,
        retained_folders: list[str],
        output_df: DataFrame,
        batch_id: int | None,
    ) -> None:
        version = base_commit.number + 1
        folder = f"write_id={unique_name(f'w{version:06d}')}"
        output_df.write.partitionBy(*partition_columns(self.spec)).parquet(
            f"{self.path}/{folder}"
        )
        new_folders = [folder]
        if self._depth:
            partitions = filesystem.list_subfolders(
                self.spark, f"{self.path}/{folder}", self._depth
            )
            new_folders = [f"{folder}/{name}" for name in partitions]
        last_batch_id = base_commit.batch_id if batch_id is None else batch_id
        publish_commit(
            self.spark,
            self.path,
            Commit(
                version,
                retained_folders + new_folders,
                last_batch_id,
                self._buckets(base_commit),
            ),
        )


def _filter_partition_folders(
    folders: Collection[str], column: str, values: Sequence
) -> set[str]:
    partition_names = {
        f"{column}={_NULL_PARTITION if value is None else value}" for value in values
    }
    return {
        folder
        for folder in folders
        if partition_names.intersection(map(unquote, folder.split("/")))
    }
