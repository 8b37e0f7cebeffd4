"""Raw data profiling. Scans every row instead of sampling, to catch rare values and type drift."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import is_integer, is_numeric
from starwright.functions.text import is_non_empty
from starwright.operators.reshape import project
from starwright.sources.files import (
    JSON_FILES,
    list_files,
    read_csv,
    read_lines,
    find_skipped_files,
)
from starwright.sources.records import with_json_object

_log = logging.getLogger(__name__)

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, row_count)`` for each distinct column value, cast to string and including null."""
    strings_df = project(df, **{name: F.col(name).cast("string") for name in columns})
    unpivoted_df = strings_df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def value_frequencies(
    table_name: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return :func:`value_counts` with the table name and each value's ``share`` of the total row count."""
    share = F.col("row_count") / df.select(F.count("*")).scalar()
    return value_counts(df, columns).select(
        F.lit(table_name).alias("table_name"), "*", share.alias("share")
    )


def infer_column_types(table_name: str, df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each string column and count its missing, integer, decimal and other values."""
    categories = ("missing", "integer", "decimal", "other")

    def classify_value(text: Column) -> Column:
        return (
            F.when(~is_non_empty(F.trim(text)), 0)
            .when(is_integer(text), 1)
            .when(is_numeric(text), 2)
            .otherwise(3)
        )

    def count_by_category(name: str) -> Column:
        category_counts = [
            F.count_if(F.col(name) == code).alias(f"{label}_values")
            for code, label in enumerate(categories)
        ]
        return F.struct(F.lit(name).alias("column_name"), *category_counts)

    classified_df = project(
        df, **{name: classify_value(F.col(name)) for name in df.columns}
    )
    counts_df = classified_df.agg(
        F.array([count_by_category(name) for name in df.columns]).alias("all")
    ).select(F.inline("all"))
    inferred_type = (
        F.when(F.col("other_values") > 0, "string")
        .when(F.col("decimal_values") > 0, "double")
        .when(F.col("integer_values") > 0, "bigint")
        .otherwise("string")
    )
    return counts_df.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        inferred_type.alias("inferred_type"),
        *counts_df.columns[1:],
    )


def profile_csv(
    spark: SparkSession,
    table_name: str,
    path: str,
    delimiter: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Run :func:`infer_column_types` on CSV files that have a header row."""
    return infer_column_types(
        table_name, read_csv(spark, path, delimiter=delimiter, multiline=multiline)
    )


def json_field_types(lines_df: DataFrame) -> DataFrame:
    """Return ``(field, inferred_type, present, non_null)`` for each top-level key in the lines that are JSON objects.

    Fields with incompatible types or only null values are inferred as ``string``.
    """
    # Prefix every JSON string, including keys, with "s" so that "7" and 7 stay distinct when parsed as strings.
    tagged_df = lines_df.select(
        F.regexp_replace("line", _JSON_STRING, '"s$1').alias("line")
    )
    record = F.col("record")
    entries = F.transform(
        F.array_distinct(F.map_keys(record)), lambda key: F.struct(key, record[key])
    )
    entries_df = with_json_object(tagged_df, F.col("line")).select(
        F.inline(entries).alias("key", "value")
    )
    value = F.col("value")
    value_type = (
        F.when(value.startswith("s"), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(~value.contains(".") & value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )
    type_counts_df = entries_df.groupBy("key", value_type.alias("kind")).count()
    observed_types = F.array_sort(F.collect_set("kind"))
    inferred_type = F.when(F.size(observed_types) == 1, F.get(observed_types, 0)).when(
        observed_types == F.lit(["bigint", "double"]), "double"
    )
    return type_counts_df.groupBy(F.substr("key", F.lit(2)).alias("field")).agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        F.sum("count").alias("present"),
        F.sum(F.when(F.col("kind").isNotNull(), F.col("count")).otherwise(0)).alias(
            "non_null"
        ),
    )


def profile_json(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`json_field_types` on the JSON files under ``folder``, logging a warning if other files are skipped."""
    skipped_count, example_path = (
        find_skipped_files(list_files(spark, folder), JSON_FILES)
        .agg(F.count("*"), F.min("file_path"))
        .first()
    )
    if skipped_count:
        _log.warning(
            "%d files under %s are not named as JSON and not profiled, such as %s",
            skipped_count,
            folder,
            example_path,
        )
    return json_field_types(read_lines(spark, folder, JSON_FILES.pattern))
