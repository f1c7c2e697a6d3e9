"""Vectorized helpers for processing text batches as flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to binary, replacing nulls with empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the total length."""
    values = as_bytes(texts)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is bytes ``i`` to ``i + 7`` read as a little-endian uint64."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive chunks. A chunk may exceed ``target_size`` by less than its last row's size."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // target_size).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
