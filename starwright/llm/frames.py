"""DataFrame and Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.scratch import unique_name

KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of an expensive struct as a column, evaluating it once per row despite downstream filters."""
    temp_col = unique_name("fields")
    struct_df = df.withColumn(temp_col, F.explode_outer(F.array(struct_col)))
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. In array functions, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Build a composite key from the id and text hash, to distinguish documents with null or duplicate ids."""
    # Cast to the stored key type. Otherwise, joining to a materialised key would add a cast and another shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE)


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``(key, row)``: the :func:`document_key`, and all columns nested in a struct to avoid name collisions."""
    return documents.select(document_key().alias("key"), F.struct("*").alias("row"))
