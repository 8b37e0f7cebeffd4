"""Strict parsing of single JSON and CSV lines.

Spark's file readers are permissive: they ignore trailing text after a JSON object and tolerate unescaped quotes.
Use these functions instead when a load must distinguish valid lines from malformed ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.numbers import to_exact_integer
from starwright.operators.reshape import with_computed
from starwright.specs import to_ddl

INTEGER_TYPES = ("int", "bigint")

# CSV options that make a doubled quote the only escape sequence. Spark's defaults would drop backslashes and NULs.
CSV_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_SENTINEL_FIELD = "_seal"
_NEXT_CSV_FIELD = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def transform_json_object(
    line: Column, fields: Mapping[str, str], transform: Callable[[Column], Column]
) -> Column:
    """Apply ``transform`` to the parsed record, which is null unless the line is exactly one JSON object matching ``fields``.

    The record is a struct of ``fields``, or a string map of all top-level values if ``fields`` is empty. The line is
    parsed as the first element of an array whose second element is a sentinel containing the line's hash. Any
    trailing content either invalidates the array or displaces the sentinel.
    """
    record_type = (
        f"struct<{to_ddl({**fields, _SENTINEL_FIELD: 'string'})}>"
        if fields
        else "map<string,string>"
    )
    line_hash = F.xxhash64(line).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['),
        line,
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        line_hash,
        F.lit('"}]}'),
    )
    parsed = F.array(
        F.from_json(
            wrapped, f"items array<{record_type}>, _error string", _STRICT_JSON_OPTIONS
        )
    )

    def extract_valid_record(wrapper: Column) -> Column:
        items = wrapper["items"]
        return F.when(
            wrapper["_error"].isNull()
            & (F.get(items, 1)[_SENTINEL_FIELD] == line_hash),
            F.get(items, 0),
        )

    # Single-element arrays bind the parsed values to lambda variables, so they are evaluated only once.
    return F.transform(
        F.transform(parsed, extract_valid_record), lambda record: transform(record)
    )[0]


def with_json_object(
    lines: DataFrame, line: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``record`` with all top-level values, or only ``keys``, as strings; see :func:`transform_json_object`."""
    return with_computed(
        lines,
        record=transform_json_object(
            line, dict.fromkeys(keys, "string"), lambda record: record
        ),
    )


def with_json_fields(
    lines: DataFrame, line: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Add a typed column for each top-level key in ``fields``, plus an ``is_object`` flag.

    Numeric columns are null unless the value is a JSON number (a whole number for integer types). A type
    mismatch doesn't affect the line's other values.
    """
    flagged_df = with_json_object(lines, line, list(fields)).withColumn(
        "is_object", F.col("record").isNotNull()
    )
    read_schema = {
        name: "double" if dtype == "int" else dtype for name, dtype in fields.items()
    }
    parsed_df = with_computed(
        flagged_df, record=F.from_json(line, to_ddl(read_schema), _STRICT_JSON_OPTIONS)
    )
    values = {name: F.col("record")[name] for name in fields}
    typed_columns = {
        name: to_exact_integer(value, "int") if fields[name] == "int" else value
        for name, value in values.items()
    }
    return parsed_df.withColumns(typed_columns).drop("record")


def with_csv_fields(
    lines: DataFrame, line: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add a string column for each CSV field (null if empty), plus an ``is_record`` flag.

    A line is a valid record if it has exactly the expected number of fields, each either free of quotes or quoted
    with inner quotes doubled. ``from_csv`` is not used because it corrupts lines containing certain rare characters.
    """
    fields = F.col("_fields")
    tokenized_df = with_computed(
        lines,
        _fields=F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(_NEXT_CSV_FIELD)
        ),
    )
    is_record = (F.size(fields) == len(field_names)) & (
        F.array_join(fields, ",") == line
    )
    values = [
        F.get(fields, index).alias(name) for index, name in enumerate(field_names)
    ]
    unquoted_df = with_computed(
        tokenized_df, _fields=F.when(is_record, F.transform(fields, _unquote))
    )
    return unquoted_df.select(
        *lines.columns, fields.isNotNull().alias("is_record"), *values
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
