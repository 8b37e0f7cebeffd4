"""Scratch tables on storage shared by all executors.

Intermediate results are materialized here when they are read more than once or need stable row positions.
Unlike cached data, a materialized table survives executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starwright import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
_WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

_lock = threading.Lock()
_scratch_roots: dict[str | None, str] = {}
_cleanup_stack = ExitStack()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _create_scratch_root(spark: SparkSession, checkpoint_dir: str | None) -> str:
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    root = (
        f"{checkpoint_dir}/starwright-{uuid.uuid4().hex}"
        if checkpoint_dir
        else f"file:{tempfile.mkdtemp(prefix='starwright-')}"
    )
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, root)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _cleanup_stack.callback(lambda: fs.delete(hadoop_path, True))
    return filesystem.qualify_path(spark, root)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unused folder under ``spark.checkpoint.dir``, which lasts until the process ends.

    Only a local session may leave that setting out, and then gets a temporary folder.
    """
    if scope_folder := _scope.get():
        return f"{scope_folder}/{unique_name(purpose)}"
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with _lock:
        if checkpoint_dir not in _scratch_roots:
            _scratch_roots[checkpoint_dir] = _create_scratch_root(spark, checkpoint_dir)
        return f"{_scratch_roots[checkpoint_dir]}/{unique_name(purpose)}"


def resolve_output_folder(spark: SparkSession, root: str | None, name: str) -> str:
    """Return the folder ``name`` under ``root``, or a scratch folder for a trial run with no ``root``."""
    return f"{root}/{name}" if root else new_scratch_folder(spark, name)


def unique_name(purpose: str) -> str:
    """Generate a folder or namespace name that is unique across runs."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame, purpose: str = "rows", wide_rows: bool = False
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    Set ``wide_rows`` when rows can be megabytes in size, so that readers hold only a few in memory at a time.
    """
    return _write_and_read_back(
        rows, new_scratch_folder(rows.sparkSession, purpose), wide_rows
    )


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], purpose: str = "rows"
) -> DataFrame:
    """:func:`materialize` the result of ``step`` and delete the intermediate scratch tables it created."""
    folder = new_scratch_folder(spark, purpose)
    with scratch_scope(spark):
        return _write_and_read_back(step(), folder)


def _write_and_read_back(
    rows: DataFrame, folder: str, wide_rows: bool = False
) -> DataFrame:
    rows.write.options(
        **_NO_SUCCESS_MARKER, **(_WIDE_ROW_OPTIONS if wide_rows else {})
    ).parquet(folder)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _materialized[materialized_df] = folder
    return materialized_df


def drop_materialized(materialized_df: DataFrame) -> None:
    """Delete a table returned by :func:`materialize`. Call this only after its last read."""
    _delete_folder(materialized_df.sparkSession, _materialized.pop(materialized_df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in a ``with`` block on exit, e.g. after each streaming micro-batch."""
    folder = new_scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)


def register_cleanup(callback: Callable[[], None]) -> None:
    """Register a callback for :func:`release_scratch` to remove references to a scratch folder before deleting it."""
    with _lock:
        _cleanup_stack.callback(callback)


def release_scratch() -> None:
    """Delete this process's scratch folders without waiting for exit. DataFrames backed by them become unreadable."""
    with _lock:
        _scratch_roots.clear()
        _cleanup_stack.close()
