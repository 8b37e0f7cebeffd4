"""Tests for load modes on both table types that support merges: versioned and catalog tables."""

from __future__ import annotations

import math
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starwright.operators import loads
from starwright.operators.loads import LoadMode
from starwright.sinks import FolderTable, Namespace, VersionedTable, superseded_folders
from starwright.specs import TableSpec
from tests.comparison import assert_rows

PEOPLE = TableSpec(
    "people", {"id": "int", "name": "string", "level": "string"}, key=("id",)
)
BATCH_SCHEMA = "id int, name string, level string, seen int"
TRACKS = TableSpec(
    "tracks",
    {"id": "string", "seconds": "decimal(4,0)"},
    required=("id",),
    widths={"id": 3},
)


@pytest.fixture(
    params=["versioned", "catalog", "versioned in parts", "catalog in parts"]
)
def people(request, spark):
    spec = replace(PEOPLE, hash_by="id") if request.param.endswith("parts") else PEOPLE
    if request.param.startswith("versioned"):
        return VersionedTable.under(spark, spec)
    bucketed_spec = replace(spec, bucket_by="id")
    return Namespace.under(spark, "test", [bucketed_spec]).table(bucketed_spec)


def test_insert_ignore_keeps_existing_rows_and_first_row_per_new_key(people, frame):
    loads.insert_ignore(
        people,
        frame(BATCH_SCHEMA, [(1, None, None, 5), (None, "keyless", "free", 1)]),
        ["seen"],
    )
    second_batch = frame(
        BATCH_SCHEMA,
        [(1, "Ona", "free", 0), (2, "late", "paid", 2), (2, "soon", "free", 1)],
    )
    loads.insert_ignore(people, second_batch, ["seen"])
    assert_rows(people.read(), [(1, None, None), (2, "soon", "free")])


def test_upsert_columns_updates_only_listed_columns_and_overwrites_with_null(
    people, frame
):
    first_batch = frame(
        BATCH_SCHEMA,
        [(1, "Ona", "free", 1), (1, "Renamed", "paid", 2), (2, "Pim", "paid", 1)],
    )
    second_batch = frame(BATCH_SCHEMA, [(2, "Renamed", None, 3), (3, None, "free", 3)])
    for batch in (first_batch, second_batch, second_batch):
        loads.upsert_columns(people, batch, update=["level"], order=["seen"])
    assert_rows(
        people.read(), [(1, "Ona", "paid"), (2, "Pim", None), (3, None, "free")]
    )


def test_upsert_rows_replaces_entire_row_with_last_write(people, frame):
    loads.upsert_rows(
        people,
        frame(BATCH_SCHEMA, [(1, "Ona", "free", 9), (2, "Pim", "paid", 9)]),
        ["seen"],
    )
    loads.upsert_rows(
        people,
        frame(BATCH_SCHEMA, [(1, "Zed", "paid", 1), (1, None, "paid", 2)]),
        ["seen"],
    )
    assert_rows(people.read(), [(1, None, "paid"), (2, "Pim", "paid")])


@pytest.mark.parametrize(
    "people", ["versioned in parts", "catalog in parts"], indirect=True
)
def test_single_key_batch_rewrites_only_one_hash_partition(people, frame):
    loads.upsert_rows(
        people,
        frame(BATCH_SCHEMA, [(key, "old", "free", 0) for key in range(100)]),
        ["seen"],
    )
    for key in (7, 8, 7):
        files_before = set(people.read().inputFiles())
        loads.upsert_rows(
            people, frame(BATCH_SCHEMA, [(key, "new", "paid", 1)]), ["seen"]
        )
        rewritten = {
            file.rpartition("/")[0]
            for file in files_before.difference(people.read().inputFiles())
        }
        assert len(rewritten) == 1 < len(files_before)
    people.append(
        frame(BATCH_SCHEMA, [(key, "old", "free", 2) for key in range(100, 200)])
    )
    assert_rows(
        people.read().select("id", "name"),
        [(key, "new" if key in (7, 8) else "old") for key in range(200)],
    )
    superseded = [
        folder.removeprefix("file:")
        for folder in superseded_folders(people.spark, people.path)
    ]
    assert superseded and not any(
        f"{folder}/" in file
        for folder in superseded
        for file in people.read().inputFiles()
    )


def test_failed_write_preserves_existing_rows(spark, people, frame):
    people.append(frame(BATCH_SCHEMA, [(1, "Ona", "free", 1)]))
    error_expr = F.when(F.col("id") == 50, F.raise_error("lost")).otherwise("x")
    failing_df = spark.range(99).select(
        F.col("id").cast("int"), error_expr.alias("name"), F.lit("free").alias("level")
    )
    with pytest.raises(PySparkException, match="lost"):
        people.replace(failing_df)
    assert_rows(people.read(), [(1, "Ona", "free")])
    loads.upsert_rows(people, frame(BATCH_SCHEMA, [(2, "Pim", "paid", 1)]), ["seen"])
    assert people.read().count() == 2


@pytest.mark.parametrize(
    ("mode", "ids"),
    [
        (LoadMode.APPEND, [1, 2, 2, 3]),
        (LoadMode.APPEND_NEW, [1, 2, 3]),
        (LoadMode.TRUNCATE, [2, 3]),
    ],
)
def test_dimension_load_modes(people, frame, mode, ids):
    for batch in ((1, 2), (2, 3)):
        loads.load_dimension(
            people, frame(BATCH_SCHEMA, [(key, None, "free", 0) for key in batch]), mode
        )
    assert_rows(people.read().select("id"), list(zip(ids)))


def test_merge_moves_updated_row_and_rewrites_only_affected_partitions(spark, frame):
    spec = replace(
        PEOPLE, columns={**PEOPLE.columns, "seen": "int"}, partition_by=("level",)
    )
    table = VersionedTable.under(spark, spec)
    first_batch = frame(
        BATCH_SCHEMA,
        [(1, "Ona", None, 1), (2, "Pim", "a/b", 5), (3, "Quin", "calm", 1)],
    )
    loads.merge_latest(table, first_batch, ["seen"])
    files_before = set(table.read().inputFiles())
    loads.merge_latest(
        table,
        frame(
            BATCH_SCHEMA,
            [(1, "Ona", "a/b", 2), (2, "stale", "new", 4), (4, "Rue", "calm", 2)],
        ),
        ["seen"],
    )
    calm_partition_rows = [(3, "Quin", "calm", 1), (4, "Rue", "calm", 2)]
    assert_rows(
        table.read(), [(1, "Ona", "a/b", 2), (2, "Pim", "a/b", 5), *calm_partition_rows]
    )
    (unchanged_file,) = files_before.intersection(table.read().inputFiles())
    assert "level=calm" in unchanged_file


def test_generated_ids_continue_from_max_existing_id(spark, frame):
    table = VersionedTable.under(
        spark, TableSpec("facts", {"id": "bigint", "time": "int"}, generated=("id",))
    )
    for batch in ([], [(9,), (8,)], [], [(1,)]):
        loads.append_with_ids(
            table, frame("time int", batch), first_id=100, order=["time"]
        )
    assert_rows(table.read(), [(100, 8), (101, 9), (102, 1)])
    table.replace(frame("id bigint, time int", [(5, 0)]))
    assert loads.next_id(table) == 6


def test_constraint_violations_are_quarantined_with_reason(spark, frame, tmp_path):
    table = FolderTable.under(spark, TRACKS)
    rows = [
        ("é😀 ", 2.5),
        ("", None),
        (None, 1.0),
        ("long", 1.0),
        ("nan", math.nan),
        ("big", 9999.5),
    ]
    loads.insert_by_position(
        table, frame("a string, b double", rows), rejects=str(tmp_path / "rejects")
    )
    assert_rows(table.read(), [("é😀 ", Decimal(3)), ("", None)])
    cast_error = "seconds is not a valid decimal(4,0)"
    assert_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select("id", "reason"),
        [
            (None, "id is required"),
            ("long", "id is over 3 characters"),
            ("nan", cast_error),
            ("big", cast_error),
        ],
    )


def test_strict_insert_writes_nothing_on_invalid_input(spark, frame):
    table = FolderTable.under(spark, TRACKS)
    with pytest.raises(loads.RejectedRowsError, match="id is required"):
        loads.insert_by_position(
            table, frame("a string, b double", [("ok", 1.0), (None, 1.0)])
        )
    with pytest.raises(ValueError, match="expected 2 columns"):
        loads.insert_by_position(table, frame("a string", [("ok",)]))
    assert table.read().isEmpty()
