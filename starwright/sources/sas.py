"""Distributed reader for folders of SAS data sets (``.sas7bdat``), decoded with pandas.

A data set is a header followed by fixed-size pages, the first few of which contain column metadata. The header
and metadata pages plus any range of data pages form a valid file, which allows splitting large files across
tasks. Compressed files store rows differently, so each is streamed in chunks by a single task.
"""

from __future__ import annotations

import io
import struct
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.scratch import materialize
from starwright.specs import to_ddl

# Pickle the decoding functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LAYOUT_COLUMNS = {
    "path": "string",
    "size": "bigint",
    "row_count": "bigint",
    "columns": "map<string,string>",
    "data_start": "bigint",
    "page_size": "bigint",
    "compressed": "boolean",
}
_CHUNK_ROWS = 50_000

# Byte offsets in the file header, and the codes of the two page types that contain uncompressed rows.
_IS_64_BIT_AT = 32
_IS_PADDED_AT = 35
_BYTE_ORDER_AT = 37
_PAGE_SIZE_AT = 200
_DATA_PAGE, _MIXED_PAGE = 0x0100, 0x0200


def read_sas(
    spark: SparkSession,
    folder: str,
    encoding: str | None = None,
    split_bytes: int = 32 << 20,
) -> DataFrame:
    """Read all SAS data sets under ``folder``, merging and sorting columns by lowercase name.

    Numeric values, including dates, are doubles. Missing numbers, blank strings and columns absent from a file are null.
    ``source_file`` holds each row's file path. Each task decodes about ``split_bytes`` of a file. Rows are decoded
    once into a scratch table, and an error is raised if a file's row count doesn't match its header.
    If ``encoding`` is omitted, each file's declared encoding is used, falling back to Latin-1.
    """
    listing = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.sas7bdat"
    )
    layouts = materialize(
        listing.select("path", "length").mapInPandas(
            partial(_read_layouts, encoding), to_ddl(_LAYOUT_COLUMNS)
        )
    )

    page_aligned_size = F.ceil(split_bytes / F.col("page_size")) * F.col("page_size")
    split_size = F.when(F.col("compressed"), F.col("size")).otherwise(page_aligned_size)
    split_offsets = F.sequence(
        "data_start", F.greatest("data_start", F.col("size") - 1), split_size
    )
    distinct_columns = F.array_distinct(
        F.flatten(F.collect_set(F.map_entries("columns")))
    )
    declared_columns, split_count = layouts.select(
        distinct_columns, F.sum(F.size(split_offsets))
    ).first()
    if not declared_columns:
        raise FileNotFoundError(f"{folder} holds no SAS data set")
    columns = dict(sorted(declared_columns))
    if type_conflicts := sorted(
        {name for name, dtype in declared_columns if columns[name] != dtype}
    ):
        raise ValueError(
            f"{', '.join(type_conflicts)}: text in some data sets and numbers in others"
        )

    columns["source_file"] = "string"
    splits = (
        layouts.withColumn("start", F.explode(split_offsets))
        .withColumn("end", F.col("start") + split_size)
        .drop("columns")
    )
    partitioned_splits = splits.repartitionByRange(split_count, "path", "start")
    df = materialize(
        partitioned_splits.mapInArrow(
            partial(_decode, encoding, columns), to_ddl(columns)
        ),
        "sas",
    )
    expected_counts = layouts.where(F.col("row_count") > 0).select("path", "row_count")
    if mismatch := expected_counts.subtract(df.groupBy("source_file").count()).first():
        raise ValueError(
            f"{mismatch.path} does not hold the {mismatch.row_count} rows that it states"
        )
    return df


def _open(path: str) -> pa.NativeFile:
    scheme, _, rest = path.partition(":")
    fs, fs_path = FileSystem.from_uri(
        rest if scheme == "file" else f"{scheme.replace('s3a', 's3')}:{rest}"
    )
    return fs.open_input_file(fs_path)


def _create_reader(file: BinaryIO, encoding: str | None) -> SAS7BDATReader:
    reader = SAS7BDATReader(
        file, convert_dates=False, encoding=encoding or "latin-1", chunksize=_CHUNK_ROWS
    )
    if not encoding and not reader.inferred_encoding.startswith("unknown"):
        reader.encoding = reader.inferred_encoding
    return reader


def _byte_order(header: bytes) -> str:
    return "<" if header[_BYTE_ORDER_AT] == 1 else ">"


def _read_layouts(
    encoding: str | None, listings: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Read each file's schema and page layout from its header and metadata pages."""
    for listing in listings:
        for path, size in zip(listing["path"], listing["length"]):
            with _open(path) as file:
                header = file.read(_PAGE_SIZE_AT + 8)
                reader = _create_reader(file, encoding)
                data_start = file.tell()
            padding = 4 if header[_IS_PADDED_AT] == ord("3") else 0
            (page_size,) = struct.unpack_from(
                f"{_byte_order(header)}I", header, _PAGE_SIZE_AT + padding
            )
            columns = {
                column.name.lower(): "double" if column.ctype == b"d" else "string"
                for column in reader.columns
            }
            yield pd.DataFrame(
                [
                    (
                        path,
                        size,
                        reader.row_count,
                        columns,
                        data_start,
                        page_size,
                        bool(reader.compression),
                    )
                ]
            )


def _decode(
    encoding: str | None, columns: Mapping[str, str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_types = {
        name: pa.float64() if dtype == "double" else pa.string()
        for name, dtype in columns.items()
    }
    for split in (split for batch in batches for split in batch.to_pylist()):
        for chunk in _read_chunks(split, encoding):
            chunk = chunk.rename(columns=str.lower).assign(source_file=split["path"])
            yield pa.record_batch(
                {
                    name: (
                        pa.array(
                            (
                                chunk[name].astype(object)
                                if dtype == pa.string()
                                else chunk[name]
                            ),
                            dtype,
                        )
                        if name in chunk
                        else pa.nulls(len(chunk), dtype)
                    )
                    for name, dtype in arrow_types.items()
                }
            )


def _read_chunks(split: Mapping, encoding: str | None) -> Iterator[pd.DataFrame]:
    """Yield the rows of one split in chunks. Rows on the last metadata page belong to the file's first split."""
    with _open(split["path"]) as file:
        if split["compressed"]:
            yield from _create_reader(file, encoding)
            return
        preamble = file.read_at(split["data_start"], 0)
        pages = file.read_at(
            min(split["end"], split["size"]) - split["start"], split["start"]
        )
    page_size = split["page_size"]
    if len(pages) % page_size:
        raise ValueError(f"{split['path']} is cut off in the middle of a page")
    preamble_row_count = _count_page_rows(preamble, preamble, len(preamble) - page_size)
    split_row_count = sum(
        _count_page_rows(preamble, pages, offset)
        for offset in range(0, len(pages), page_size)
    )
    if preamble_row_count + split_row_count:
        chunk = _create_reader(io.BytesIO(preamble + pages), encoding).read(
            preamble_row_count + split_row_count
        )
        yield (
            chunk
            if split["start"] == split["data_start"]
            else chunk.iloc[preamble_row_count:]
        )


def _count_page_rows(header: bytes, pages: bytes, offset: int) -> int:
    fields_offset = offset + (32 if header[_IS_64_BIT_AT] == ord("3") else 16)
    page_type, block_count, subheader_count = struct.unpack_from(
        f"{_byte_order(header)}3H", pages, fields_offset
    )
    return {_DATA_PAGE: block_count, _MIXED_PAGE: block_count - subheader_count}.get(
        page_type & 0xFF00, 0
    )
