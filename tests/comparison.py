"""Helpers for comparing Spark results with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import contextlib
import io
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, in the order Spark returns the rows."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring row order and floating-point rounding."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows(df, expected.fetchall())


def assert_unique_ids(df: DataFrame, column: str, first: int | None = None) -> None:
    """Assert that IDs are non-null and unique and, if ``first`` is given, consecutive from that value."""
    ids = [value for (value,) in collect_tuples(df.select(column))]
    assert None not in ids and len(set(ids)) == len(ids), f"{column} is null or repeats"
    assert first is None or sorted(ids) == list(
        range(first, first + len(ids))
    ), f"{column} has gaps"


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]
