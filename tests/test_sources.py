"""Tests for the raw file readers. The malformed lines used here are synthetic."""

from __future__ import annotations

import datetime as dt
import gzip
import random

import pytest
from pyspark.sql import functions as F

from starwright.quality.profile import profile_json
from starwright.sources import files
from starwright.sources.labels import parse_labels
from starwright.sources.records import with_csv_fields
from starwright.sources.sas import read_sas
from tests.comparison import assert_rows
from tests.samples import csv_line, write_lines

LINES_SCHEMA = "file_path string, line_no bigint, line string"


def test_strict_json_reader_keeps_record_with_one_invalid_value(spark, tmp_path):
    lines = [
        '{"n": "1", "s": "kept"}',
        '{"n": 2.0, "n": 2}',
        '{"n": 3} and more',
        "",
        "[]",
    ]
    folder = write_lines(tmp_path / "in/a.json", lines)
    records_df = files.read_json_strict(
        spark, folder, {"n": "int", "s": "string"}, rejects=str(tmp_path / "out")
    )
    assert_rows(records_df, [("a.json", None, "kept"), ("a.json", 2, None)])
    malformed_df = spark.read.parquet(str(tmp_path / "out/malformed")).drop("load")
    assert_rows(malformed_df, [("a.json", lines[2]), ("a.json", "[]")])


def test_schema_inference_uses_all_rows(spark, tmp_path):
    json_folder = write_lines(
        tmp_path / "json/a.json", ['{"n": 1}'] * 2000 + ['{"n": 1.5, "rare": "7"}']
    )
    assert files.read_json_inferred(spark, json_folder).dtypes == [
        ("n", "double"),
        ("rare", "string"),
    ]
    csv_folder = write_lines(tmp_path / "csv/a.csv", ["a;b;c", "1;1;1", ";2.5;x"])
    inferred_df = files.read_csv(spark, csv_folder, delimiter=";", infer_types=True)
    assert inferred_df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    contents = {
        "long.txt": [f"line {number}" * (number % 3) for number in range(400)],
        "short.txt": ["only"],
    }
    for name, lines in contents.items():
        write_lines(tmp_path / name, lines, line_end="\r\n")
    expected = [
        (name, *numbered)
        for name, lines in contents.items()
        for numbered in enumerate(lines, start=1)
    ]
    assert_rows(files.number_lines(files.read_lines(spark, str(tmp_path))), expected)


def test_read_csv_converts_headers_to_snake_case_and_requires_declared_columns(
    spark, tmp_path
):
    folder = write_lines(
        tmp_path / "a.csv",
        ["State Code,Foreign-born,AverageTemperature", '"a ""b"", c",,""'],
    )
    df = files.read_csv(spark, folder)
    assert df.columns == ["state_code", "foreign_born", "average_temperature"]
    assert_rows(df, [('a "b", c', None, "")])
    with pytest.raises(ValueError, match="lacks the columns race"):
        files.read_csv(spark, folder, ["state_code", "race"])


def test_csv_lines_round_trip(frame):
    rng, characters = random.Random(3), "a \t,\"'\\#é😀\0\uffff"
    records = [
        ["".join(rng.choices(characters, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    lines_df = frame("line string", [(csv_line(record),) for record in records])
    parsed_df = with_csv_fields(lines_df, F.col("line"), ["a", "b", "c"]).drop("line")
    assert_rows(
        parsed_df, [(True, *[field or None for field in record]) for record in records]
    )


def test_csv_line_with_malformed_quotes_or_wrong_field_count_is_invalid(frame):
    lines_df = frame(
        "line string", zip(["", "a", "a,b,c", 'a"b,c', '"a"b,c', '"a,b', ' "a",b'])
    )
    assert (
        with_csv_fields(lines_df, F.col("line"), ["a", "b"])
        .filter("is_record")
        .isEmpty()
    )


def test_parquet_batches_are_unioned_by_column_name(spark, frame, tmp_path):
    frame("b int, a int", [(1, 2)]).write.parquet(str(tmp_path / "may"))
    frame("a int, c string", [(3, "x")]).write.parquet(str(tmp_path / "june"))
    assert_rows(
        files.read_parquet_batches(spark, str(tmp_path)), [(2, 1, None), (3, None, "x")]
    )


def test_parquet_batches_merge_file_schemas_and_keep_partition_columns(
    spark, frame, tmp_path
):
    for schema in ("a int, b int", "a int, c int"):
        frame(schema, [(1, 2)]).write.parquet(str(tmp_path / "2016"), "append")
    frame("a int, c int, d string", [(3, 4, "x/y+")]).write.partitionBy(
        "c", "d"
    ).parquet(str(tmp_path / "2017"))
    expected = [(1, 2, None, None), (1, None, 2, None), (3, None, 4, "x/y+")]
    assert_rows(files.read_parquet_batches(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("read", [files.read_parquet_batches, read_sas])
def test_empty_input_folder_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path))


def test_parse_labels_skips_comments_and_keeps_last_entry_per_code(frame):
    sas_programs = [
        (
            "b",
            "/* value f 9 = 'hidden'; it's */ value f\r\n 1\t=\t' O''Hare; a=b ' /* 2 = 'no' */ ' x ' = '/* y */';",
        ),
        (
            "a",
            "value f 1 = 'older' 3='first' 3 = 'second' ; 4 = 'outside' ; value $g 'A' = '' ;",
        ),
    ]
    expected = [
        ("f", "1", "O'Hare; a=b"),
        ("f", "x", "/* y */"),
        ("f", "3", "second"),
        ("$g", "A", ""),
    ]
    assert_rows(
        parse_labels(frame("file_path string, content string", sas_programs)), expected
    )


def test_parse_labels_handles_block_with_thousands_of_entries(frame):
    sas_program = (
        "value f " + "\n".join(f"{code} = 'label {code}'" for code in range(5000)) + ";"
    )
    assert (
        parse_labels(
            frame("file_path string, content string", [("a", sas_program)])
        ).count()
        == 5000
    )
