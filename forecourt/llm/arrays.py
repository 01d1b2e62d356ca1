"""Moving between Arrow columns of texts or lists and flat NumPy arrays, inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_slices_by_bytes(
    texts: pa.Array, limit: int = 1 << 20, row_bytes: int = 1024
) -> Iterator[slice]:
    """Consecutive ranges of rows with at most `limit` bytes of text; a longer text stands alone.

    Each row counts for `row_bytes` more, so that a slice of tiny texts is bounded too. Workers
    outlive their tasks, so after each slice Arrow hands its spare memory back to the system.
    """
    bounds = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some runs laid end to end starts, and lastly where they all end."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def get_run_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of some runs laid end to end: its run, and its position in that run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's bounds. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The runs of `data` between `bounds`, without a copy of the bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists end to end, and each list's size. Null counts as empty."""
    sizes = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(), sizes.to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """The inverse of `list_values`."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )
