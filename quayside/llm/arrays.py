"""Arrow and NumPy array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use roughly 20 times as much memory as the input text.
PORTION_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the run lengths."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Slice a string or binary array into chunks of about ``PORTION_BYTES`` at value boundaries."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(is_run_start(offsets // PORTION_BYTES)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(values)]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and list lengths of a numeric list array."""
    lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), lengths


def to_list_array(elements: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), elements
    )


def to_binary_array(elements: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split the buffer of ``elements`` into binary values of ``lengths`` elements each."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * elements.itemsize)
    buffers = [None, offsets, pa.py_buffer(elements)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
