"""Small DataFrames built from literals: lookup tables, file offsets and empty tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starwright.specs import to_ddl


def literal_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from literal rows. They are embedded in the query plan, so Spark knows the exact size."""
    if not rows:
        return (
            spark.range(0)
            .selectExpr(
                *[f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in columns.items()]
            )
            .limit(0)
        )
    values = {
        name: list(column) for name, column in zip(columns, zip(*rows), strict=True)
    }
    return spark.createDataFrame(pa.table(values), to_ddl(columns))
