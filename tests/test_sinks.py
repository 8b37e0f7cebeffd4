from __future__ import annotations

import itertools
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starwright import filesystem, scratch
from starwright.concurrency import run_concurrently
from starwright.operators.lookup import lookup
from starwright.sinks import (
    FolderTable,
    Namespace,
    VersionedTable,
    catalog,
    superseded_folders,
    write_quoted_csv,
)
from starwright.sinks.commits import Commit, get_latest_commit, publish_commit
from starwright.sources.files import read_quoted_csv
from starwright.specs import TableSpec
from tests.comparison import assert_rows, collect_tuples

ITEMS = TableSpec("items", {"code": "string", "size": "int"}, key=("code", "size"))
ITEMS_SCHEMA = "code string, size int"


def test_table_spec_rejects_unknown_columns():
    with pytest.raises(ValueError, match="items has no column colour"):
        replace(ITEMS, partition_by=("colour",))


def test_folder_table_replace_drops_old_partitions_and_preserves_partition_type(
    spark, frame, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = FolderTable.under(spark, replace(ITEMS, partition_by=("code",)))
    table.replace(frame(ITEMS_SCHEMA, [("old", 1)]))
    table.replace(frame(ITEMS_SCHEMA, [("007", 2), (None, 3)]))
    assert_rows(table.read(), [("007", 2), (None, 3)])


def test_versioned_table_reads_have_snapshot_isolation(spark, frame):
    table = VersionedTable.under(spark, ITEMS)
    table.append(frame(ITEMS_SCHEMA, [("a", 1)]))
    snapshot_df = table.read()
    table.replace(frame(ITEMS_SCHEMA, [("b", 2)]))
    assert_rows(snapshot_df, [("a", 1)])
    (superseded,) = superseded_folders(spark, table.path)
    assert_rows(spark.read.parquet(superseded), [("a", 1)])


def test_conflicting_commit_is_rejected(spark, tmp_path):
    publish_commit(spark, str(tmp_path), Commit(1, ["mine"]))
    with pytest.raises(FileExistsError):
        publish_commit(spark, str(tmp_path), Commit(1, ["theirs"]))


def test_latest_commit_is_highest_numbered_in_path_with_glob_characters(
    spark, tmp_path
):
    for version in (9, 11, 2, 10):
        publish_commit(spark, f"{tmp_path}/a [b] {{c}}", Commit(version))
    assert get_latest_commit(spark, f"{tmp_path}/a [b] {{c}}").number == 11


def test_reset_is_idempotent_and_preserves_data_files(spark, frame, database, tmp_path):
    namespace = Namespace(spark, database, str(tmp_path))
    for _ in range(2):
        namespace.reset([ITEMS])
        assert spark.table(f"{database}.items").isEmpty()
        namespace.table(ITEMS).append(frame(ITEMS_SCHEMA, [("a", 1)]))
    namespace.drop([ITEMS])
    assert not spark.catalog.databaseExists(database)
    assert (
        spark.read.parquet(
            *superseded_folders(spark, namespace.table(ITEMS).path)
        ).count()
        == 2
    )


def test_recreating_dropped_catalog_table_recovers_rows(spark, frame):
    spec = replace(ITEMS, partition_by=("size",))
    table = Namespace.under(spark, "test", [spec]).table(spec)
    table.replace(frame(ITEMS_SCHEMA, [("a", 1), ("b", 2)]))
    table.replace_partition(frame("code string", [("c",)]), 2)
    spark.sql(f"DROP TABLE {table.name}")
    table.create()
    assert_rows(table.read(), [("a", 1), ("c", 2)])


@pytest.mark.parametrize(
    "layout", [{}, {"hash_by": "code", "bucket_by": "code"}], ids=["plain", "in parts"]
)
def test_table_stays_readable_when_replace_fails_at_any_step(
    spark, frame, monkeypatch, layout
):
    spec = replace(ITEMS, **layout)
    table = Namespace.under(spark, "test", [spec]).table(spec)
    table.replace(frame(ITEMS_SCHEMA, [("a", -1)]))

    def inject_failure(func, allowed_calls):
        def wrapper(*args):
            if next(allowed_calls, None) is None:
                raise InterruptedError
            return func(*args)

        return wrapper

    for max_calls in itertools.count():
        old_rows = collect_tuples(table.read())
        call_budget = iter(range(max_calls))
        new_rows = [("a", max_calls)]
        try:
            with monkeypatch.context() as patched:
                patched.setattr(
                    SparkSession, "sql", inject_failure(SparkSession.sql, call_budget)
                )
                patched.setattr(
                    catalog,
                    "publish_commit",
                    inject_failure(catalog.publish_commit, call_budget),
                )
                table.replace(frame(ITEMS_SCHEMA, new_rows))
            break
        except InterruptedError:
            assert collect_tuples(table.read()) in (old_rows, new_rows)
            table.create()
            assert collect_tuples(table.read()) == collect_tuples(table.read_files())
    assert max_calls > 3 and collect_tuples(table.read()) == new_rows


def test_namespace_validates_name_and_bucket_count(spark, database, tmp_path):
    with pytest.raises(ValueError, match="not a plain SQL name"):
        Namespace(spark, "a; DROP DATABASE b", str(tmp_path))
    Namespace(spark, database, str(tmp_path), buckets=3)
    assert Namespace(spark, database, str(tmp_path)).buckets == 3
    with pytest.raises(ValueError, match="3 buckets"):
        Namespace(spark, database, str(tmp_path), buckets=4)


def test_namespace_rejects_same_table_name_at_different_location(
    spark, database, tmp_path
):
    Namespace(spark, database, str(tmp_path / "here")).create([ITEMS])
    other_namespace = Namespace(spark, database, str(tmp_path / "there"))
    for operation in (other_namespace.create, other_namespace.drop):
        with pytest.raises(ValueError, match="already exists"):
            operation([ITEMS])


def test_lookup_reads_one_bucket_and_returns_rows_in_key_order(spark, frame):
    spec = replace(ITEMS, bucket_by="code", sort_by=ITEMS.key)
    table = Namespace.under(spark, "test", [spec]).table(spec)
    assert lookup(table, {"code": "c7"}).isEmpty()
    table.append(
        frame(
            ITEMS_SCHEMA,
            [(f"c{code}", size) for code in range(50) for size in (3, 1, 2)],
        )
    )
    matched_df = lookup(table, {"code": "c7"})
    assert collect_tuples(matched_df) == [("c7", 1), ("c7", 2), ("c7", 3)]
    assert len(matched_df.inputFiles()) == 1 < len(table.read().inputFiles())
    with pytest.raises(ValueError, match="leading columns"):
        lookup(table, {"size": 1})


def test_quoted_csv_round_trip(spark, frame, tmp_path):
    rows = [(' a "b", c ', 1), (None, None), ("é\0\\", 2)]
    write_quoted_csv(frame(ITEMS_SCHEMA, rows).coalesce(1), str(tmp_path))
    (part_file,) = tmp_path.glob("*.csv")
    assert part_file.read_text().splitlines() == [
        '"code","size"',
        '" a ""b"", c ","1"',
        '"",""',
        '"é\0\\","2"',
    ]
    assert_rows(read_quoted_csv(spark, str(tmp_path), ITEMS.columns), rows)


def test_scratch_uses_checkpoint_dir_and_release_preserves_unrelated_paths(
    spark, frame
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "someone_elses").mkdir()
    (scratch_file,) = scratch.materialize(frame(ITEMS_SCHEMA, [("a", 1)])).inputFiles()
    assert scratch_file.startswith(checkpoint_dir.as_uri())
    scratch.release_scratch()
    assert not filesystem.exists(spark, scratch_file)
    assert (checkpoint_dir / "someone_elses").exists()


def test_scratch_scope_deletes_only_files_created_by_its_threads(spark, frame):
    df = frame(ITEMS_SCHEMA, [("a", 1)])
    unscoped_df = scratch.materialize(df)
    with scratch.scratch_scope(spark):
        ((scoped_file,),) = run_concurrently(
            spark, [lambda: scratch.materialize(df).inputFiles()]
        )
    assert not filesystem.exists(spark, scoped_file) and unscoped_df.count() == 1
    (unscoped_file,) = unscoped_df.inputFiles()
    scratch.drop_materialized(unscoped_df)
    assert not filesystem.exists(spark, unscoped_file)
