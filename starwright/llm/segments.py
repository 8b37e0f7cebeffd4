"""NumPy helpers for ragged arrays: many short lists (segments) stored as one flat array plus the segment sizes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each segment's start offset in the flat array."""
    return np.cumsum(sizes) - sizes


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(sizes.sum()) - np.repeat(start_offsets(sizes), sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to zero."""
    sums = np.zeros((*values.shape[:-1], len(sizes)), values.dtype)
    if (non_empty := sizes > 0).any():
        sums[..., non_empty] = np.add.reduceat(
            values, start_offsets(sizes)[non_empty], axis=-1
        )
    return sums


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements that are equal in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def chunk_slices(sizes: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``max_elements``. A larger segment gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_elements, "right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list sizes of an Arrow list column, which must not contain nulls."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists), np.int64
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )
