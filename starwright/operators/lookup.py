"""Key lookups and row previews for large tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.reshape import all_of
from starwright.sinks import CatalogTable


def lookup(table: CatalogTable, key: Mapping[str, Any]) -> DataFrame:
    """Return the rows matching a key prefix, sorted by the table key.

    Only the bucket containing the key is read, and its sort order lets Parquet skip most of its data.
    """
    spec = table.spec
    if set(key) != set(spec.key[: len(key)]) or spec.bucket_by not in key:
        raise ValueError(
            f"{spec.name} is looked up by the leading columns of ({', '.join(spec.key)})"
        )
    bucket_df = table.read_bucket(key[spec.bucket_by])
    return bucket_df.filter(
        all_of(F.col(name) == F.lit(value) for name, value in key.items())
    ).orderBy(*spec.key)


def preview(df: DataFrame, size: int = 5) -> DataFrame:
    """Return up to ``size`` arbitrary rows; the scan stops as soon as the limit is reached."""
    return df.limit(size)
