"""Tests that each data quality check passes on valid data and detects an injected fault."""

from __future__ import annotations

import pytest

from starwright.quality import storage
from starwright.scratch import release_scratch
from starwright.specs import TableSpec
from tests.comparison import assert_rows


@pytest.fixture
def root(frame, tmp_path) -> str:
    root = tmp_path / "the lake"
    df = frame("id int, part string", [(1, "a b"), (2, "c/d")])
    df.write.partitionBy("part").parquet(str(root / "subject/sound"))
    df.coalesce(1).write.parquet(str(root / "subject/hollow"))
    df.limit(0).write.parquet(str(root / "subject/hollow"), "append")
    (root / "other/unloaded").mkdir(parents=True)
    return str(root)


def test_table_report_discovers_tables_and_counts_rows(spark, root):
    expected = [
        ("subject/sound", 2, True),
        ("subject/hollow", 2, True),
        ("other/unloaded", 0, False),
    ]
    assert_rows(storage.table_report(spark, root), expected)


def test_file_report_flags_empty_files_and_tables_without_files(spark, root, tmp_path):
    tables = storage.find_tables(spark, root)
    assert_rows(
        storage.file_report(spark, root, tables, str(tmp_path)),
        [
            ("subject/sound", 2, 0, 2, True),
            ("subject/hollow", 2, 1, 2, False),
            ("other/unloaded", 0, 0, 0, False),
        ],
    )
    ((_, path),) = spark.read.parquet(str(tmp_path / "empty_files")).collect()
    assert "/subject/hollow/part-" in path


def test_schema_report_compares_stored_and_declared_schemas(spark, root):
    spec = TableSpec("any", {"id": "bigint", "part": "string"}, partition_by=("part",))
    report_df = storage.stored_schema_report(
        spark, root, {"subject/sound": spec, "other/unloaded": spec}
    )
    expected = [
        ("id", "type_differs"),
        ("part", "ok"),
        ("id", "missing"),
        ("part", "missing"),
    ]
    assert_rows(report_df.select("column_name", "status"), expected)
