"""Helpers for paths, folder listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to ``folder``, or to its base folder if it is a glob."""
    base_dir = re.sub(r"(^|/)[^/]*[*?\[{].*", "", folder) or "."
    # File paths in scan metadata are percent-encoded.
    root = (
        resolve_hadoop_path(spark, qualify_path(spark, base_dir))[1]
        .toUri()
        .toString()
        .rstrip("/")
    )
    suffix = F.substr("_metadata.file_path", F.lit(len(root) + 2))
    return F.when(
        suffix.contains("%"), F.url_decode(F.replace(suffix, F.lit("+"), F.lit("%2B")))
    ).otherwise(suffix)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob has at least one match."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def _list_children(
    spark: SparkSession, folder: str, want_folders: bool
) -> Iterator[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")) and status.isDirectory() == want_folders:
                yield name


def list_subfolders(spark: SparkSession, folder: str, depth: int = 1) -> list[str]:
    """Return the sorted relative paths of non-hidden folders ``depth`` levels below ``folder``."""
    names = sorted(_list_children(spark, folder, want_folders=True))
    if depth == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in list_subfolders(spark, f"{folder}/{name}", depth - 1)
    ]


def files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden files directly inside ``folder``."""
    return sorted(_list_children(spark, folder, want_folders=False))


def last_numbered_file(spark: SparkSession, folder: str) -> str | None:
    """Return the lexicographically last name in ``folder`` that starts with a digit, or None.

    Only that name is fetched from the JVM.
    """
    fs, glob_path = resolve_hadoop_path(
        spark, re.sub(r"[][*?{}\\]", r"\\\g<0>", folder) + "/[0-9]*"
    )
    sorted_statuses = fs.globStatus(glob_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
    fs, target_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"another writer has published {path}")
