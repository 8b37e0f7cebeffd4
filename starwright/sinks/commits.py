"""Commit log of numbered JSON files that record which folders make up each table version."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from starwright import filesystem


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    Attributes:
        folders: Data folders that belong to this version.
        batch_id: ID of the last micro-batch included in this version.
        buckets: Number of hash buckets, if any; fixed by the first write.
        highest_id: A previously stored generated ID, used as a lower bound when the next load looks up the maximum.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    batch_id: int = -1
    buckets: int | None = None
    highest_id: int | None = None


def get_latest_commit(spark: SparkSession, table_path: str) -> Commit:
    """Return the latest commit, or an empty commit numbered 0 if the table has never been written."""
    name = filesystem.last_numbered_file(spark, f"{table_path}/_commits")
    return (
        Commit(
            **json.loads(filesystem.read_text(spark, f"{table_path}/_commits/{name}"))
        )
        if name
        else Commit()
    )


def publish_commit(spark: SparkSession, table_path: str, commit: Commit) -> None:
    """Atomically publish ``commit`` as the current version. Fails if another writer already used its number."""
    filesystem.write_text_atomically(
        spark,
        f"{table_path}/_commits/{commit.number:012d}.json",
        json.dumps(asdict(commit)),
    )


def superseded_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List folders the latest commit doesn't reference. They are safe to delete while no load or older reader is running."""
    latest_commit = get_latest_commit(spark, table_path)
    if not latest_commit.number:
        return []
    active_folders = set(latest_commit.folders)
    active_ancestors = {
        str(parent)
        for folder in active_folders
        for parent in PurePosixPath(folder).parents
    }

    def find_superseded(prefix: str) -> Iterator[str]:
        for folder in (
            prefix + name
            for name in filesystem.list_subfolders(spark, f"{table_path}/{prefix}")
        ):
            if folder in active_ancestors:
                yield from find_superseded(f"{folder}/")
            elif folder not in active_folders:
                yield f"{table_path}/{folder}"

    return list(find_superseded(""))
