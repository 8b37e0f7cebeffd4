"""DataFrame helpers for projection, renaming, schema alignment and unions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_DIGEST = "_source_digest"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def project(rows: DataFrame, /, **columns: Column | str) -> DataFrame:
    """Select each expression aliased to its keyword. Strings are treated as column names."""
    return rows.select(
        [
            (F.col(expr) if isinstance(expr, str) else expr).alias(name)
            for name, expr in columns.items()
        ]
    )


def project_distinct(
    rows: DataFrame, with_digest: bool, /, **columns: Column | str
) -> DataFrame:
    """Deduplicate, then :func:`project`. ``with_digest`` adds a source row hash to distinguish identical results."""
    digest_cols = (
        {SOURCE_DIGEST: F.unhex(F.md5(F.to_json(F.struct(*rows.columns))))}
        if with_digest
        else {}
    )
    return project(rows.distinct(), **columns, **digest_cols)


def with_computed(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Spark would inline a plain column expression into every downstream filter. Wrapping it in a generator prevents this.
    """
    for name, expr in columns.items():
        rows = rows.withColumn(name, F.explode_outer(F.array(expr)))
    return rows


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive parsing. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def rename_by_position(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position. Raise ``ValueError`` if the number of names doesn't match the column count."""
    if len(names) != len(rows.columns):
        raise ValueError(
            f"expected {len(names)} columns ({', '.join(names)}), but got {len(rows.columns)}"
        )
    return rows.toDF(*names)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN."""
    return rows.filter(all_of(F.col(name).isNotNull() for name in columns))


def split_by(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into the rows where ``condition`` is true and the rows where it is false or null."""
    return rows.filter(condition), rows.filter(~condition | condition.isNull())


def align_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select only the declared columns and cast them to their types, filling missing columns with nulls."""
    existing_cols = set(rows.columns)
    exprs = {
        name: (F.col(name) if name in existing_cols else F.lit(None)).cast(dtype)
        for name, dtype in columns.items()
    }
    return project(rows, **exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns."""
    # Spark re-analyses the plan on every union, so a balanced tree is cheaper than a linear chain.
    dfs = list(dfs)
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:])) if mid else dfs[0]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, filling missing columns with nulls and sorting columns by name."""
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined_df.select(sorted(combined_df.columns))
