"""Readers for folder trees of JSON, CSV, text and Parquet files."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starwright import filesystem
from starwright.functions.text import is_blank
from starwright.operators.reshape import project, split_by
from starwright.scratch import materialize
from starwright.session import get_parallelism
from starwright.sinks.quarantine import set_aside
from starwright.sources.records import CSV_ESCAPE_OPTIONS, with_json_fields
from starwright.specs import to_ddl

# File extensions of the compression codecs that Spark decompresses on read.
_CODECS = ("bz2", "deflate", "gz", "lz4", "snappy", "zst")
_PARTITION_PATTERN = "([^/=]+)=[^/]*/"


class FileFormat(NamedTuple):
    """A file format identified by its extensions, with or without a compression suffix."""

    name: str
    endings: tuple[str, ...]

    @property
    def pattern(self) -> str:
        return f"*.{{{','.join(self.endings)}}}{{,.{',.'.join(_CODECS)}}}"

    def includes(self, path: Column) -> Column:
        return path.rlike(
            rf"\.(?:{'|'.join(self.endings)})(?:\.(?:{'|'.join(_CODECS)}))?\z"
        )


JSON_FILES = FileFormat("JSON", ("json", "jsonl", "ndjson"))
CSV_FILES = FileFormat("CSV", ("csv",))


def _recursive_reader(spark: SparkSession, pattern: str = "*") -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively as ``(file_path, modified)``, excluding hidden and empty files.

    Files that no longer exist when the result is evaluated, such as temporary upload files, are skipped.
    """
    files = _recursive_reader(spark).load(folder, "binaryFile", ignoreMissingFiles=True)
    listing = project(
        files,
        file_path=filesystem.relative_path(spark, folder),
        modified="modificationTime",
    )
    # No files are opened, so each task can handle far more of them than Spark would assign.
    return listing.coalesce(get_parallelism(spark))


def find_skipped_files(listing: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return ``(file_path, reason)`` for the listed files whose extension doesn't match ``file_format``."""
    skipped_files = listing.filter(~file_format.includes(F.col("file_path")))
    return project(
        skipped_files,
        file_path="file_path",
        reason=F.lit(f"not named as a {file_format.name} file"),
    )


def read_json_strict(
    spark: SparkSession,
    folder: str,
    fields: Mapping[str, str],
    rejects: str,
    pattern: str = "*.json",
) -> DataFrame:
    """Read ``file_path`` and ``fields`` from each line that is exactly one JSON object, in a tree of small files.

    A value of the wrong type becomes null without affecting the rest of its record. Blank lines are skipped,
    and malformed lines are quarantined with their file path under ``rejects/malformed``.
    """
    line = F.col("line")
    lines = split_into_lines(read_whole_files(spark, folder, pattern))
    parsed_df = with_json_fields(lines.filter(~is_blank(line)), line, fields)
    records = parsed_df.select(
        "file_path", *fields, F.when(~F.col("is_object"), line).alias("line")
    )
    valid_df, malformed_df = split_by(
        materialize(coalesce_scan(records), "records"), line.isNull()
    )
    set_aside(malformed_df.select("file_path", "line"), f"{rejects}/malformed")
    return valid_df.drop("line")


def coalesce_scan(scan: DataFrame) -> DataFrame:
    """Coalesce a scan's partitions without a shuffle. Spark assigns only a few dozen files per task, however small."""
    return scan.coalesce(get_parallelism(scan.sparkSession))


def read_json_inferred(
    spark: SparkSession, folder: str, pattern: str = JSON_FILES.pattern
) -> DataFrame:
    """Read JSON Lines files, inferring the schema from all records at the cost of an extra pass."""
    return _recursive_reader(spark, pattern).json(folder)


def read_whole_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read small UTF-8 files as ``(file_path, content)``. This has less per-file overhead than a line reader."""
    files = _recursive_reader(spark, pattern).format("binaryFile").load(folder)
    return files.select(
        filesystem.relative_path(spark, folder).alias("file_path"),
        F.col("content").cast("string"),
    )


def read_lines_with_blocks(
    reader: DataFrameReader | DataStreamReader, spark: SparkSession, folder: str
) -> DataFrame:
    """Read text as ``(file_path, block, line)``, stripping LF or CRLF. ``block`` is the input split's start offset."""
    text = F.col("value")
    return reader.text(folder, lineSep="\n").select(
        filesystem.relative_path(spark, folder).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line"),
    )


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read every line under a folder as ``(file_path, block, line)``; see :func:`read_lines_with_blocks`."""
    return read_lines_with_blocks(_recursive_reader(spark, pattern), spark, folder)


def number_lines(
    scan: DataFrame, parse: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Replace ``block`` with a 1-based, per-file ``line_no``. The scan must be unshuffled and cover whole files.

    Large files are still read in parallel. The lines are materialized once, and block offsets are computed
    from the result. ``parse`` may first convert ``line`` to other columns, but must preserve every row.
    """
    scan = with_scan_row_index(scan)
    lines = materialize(parse(scan) if parse else scan, "lines")
    return with_line_numbers(lines, materialize(compute_block_offsets(lines), "shifts"))


def with_scan_row_index(scan: DataFrame) -> DataFrame:
    """Add ``scan_row`` if missing: an index that is consecutive within each block of an unshuffled scan."""
    return (
        scan
        if "scan_row" in scan.columns
        else scan.withColumn("scan_row", F.monotonically_increasing_id())
    )


def compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute ``shift``, the offset from ``scan_row`` to line number, per ``(file_path, block)``. Requires every line."""
    blocks = lines.groupBy("file_path", "block").agg(
        F.count("*").alias("lines"), F.max("scan_row").alias("last_row")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    return blocks.select(
        "file_path", "block", (cumulative_lines - F.col("last_row")).alias("shift")
    )


def with_line_numbers(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Replace ``block`` and ``scan_row`` with ``line_no`` for any subset of the lines used to compute ``offsets``."""
    data_columns = lines.drop("file_path", "block", "scan_row").columns
    line_no = (F.col("scan_row") + F.col("shift")).alias("line_no")
    return lines.join(offsets, ["file_path", "block"]).select(
        "file_path", line_no, *data_columns
    )


def split_into_lines(files: DataFrame) -> DataFrame:
    """Explode ``(file_path, content)`` rows into ``(file_path, line_no, line)``."""
    lines = files.select(
        "file_path", F.posexplode(F.split("content", "\n")).alias("index", "line")
    )
    return lines.select(
        "file_path", (F.col("index") + 1).cast("bigint").alias("line_no"), "line"
    )


def snake_case(heading: str) -> str:
    """``AverageTemperature``, ``State Code`` and ``Foreign-born`` as lower-case words joined by ``_``."""
    return "_".join(
        re.findall(r"[^\W_]+", re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", heading))
    ).lower()


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    delimiter: str = ",",
    multiline: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files with a common header into snake_case columns, as strings by default.

    ``columns`` selects the columns to keep; a missing column or mismatched header raises an error.
    An unquoted empty field is null, while ``""`` is an empty string. ``multiline`` allows newlines inside
    quotes, but prevents splitting a file across tasks. ``infer_types`` takes an extra pass to
    infer the narrowest type that fits all values of each column.
    """
    reader = spark.read.options(
        header=True, nullValue="\0", enforceSchema=False, **CSV_ESCAPE_OPTIONS
    )
    df = reader.csv(path, sep=delimiter, multiLine=multiline, inferSchema=infer_types)
    df = df.toDF(*map(snake_case, df.columns))
    if missing := [name for name in columns or () if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df.select(*columns) if columns else df


def read_quoted_csv(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read fully quoted CSV files with a header, treating ``""`` as null."""
    return spark.read.csv(
        folder, to_ddl(columns), header=True, lineSep="\n", **CSV_ESCAPE_OPTIONS
    )


def read_parquet_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read Parquet files recursively in a single scan, merging their schemas.

    The result has the columns of all files plus any partition columns, sorted by name. Columns missing
    from a file are null in that file's rows.
    """
    path_columns_df = list_files(spark, folder).select(
        F.explode_outer(F.regexp_extract_all("file_path", F.lit(_PARTITION_PATTERN)))
    )
    partition_columns = {name for (name,) in path_columns_df.distinct().collect()}
    if not partition_columns:
        raise FileNotFoundError(f"{folder} holds no delivery")
    df = _recursive_reader(spark).parquet(folder, mergeSchema=True)
    columns = {name: F.col(name) for name in df.columns}
    dtypes = dict(df.dtypes)
    for name in partition_columns - {None}:
        value = _extract_partition_value(filesystem.relative_path(spark, folder), name)
        columns[name] = (
            F.coalesce(name, value.try_cast(dtypes[name])) if name in dtypes else value
        )
    return project(df, **{name: columns[name] for name in sorted(columns)})


def _extract_partition_value(path: Column, name: str) -> Column:
    escaped = F.regexp_extract(path, rf"(?:^|/)\Q{name}\E=([^/]*)/", 1)
    is_null = escaped.isin("", "__HIVE_DEFAULT_PARTITION__")
    return F.when(~is_null, F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B"))))


def read_parquet_if_exists(spark: SparkSession, *folders: str) -> DataFrame | None:
    """Read a Parquet table from one or more folders using the files' schema; return ``None`` if there are no files."""
    try:
        return spark.read.parquet(*folders, recursiveFileLookup=len(folders) > 1)
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        return None
