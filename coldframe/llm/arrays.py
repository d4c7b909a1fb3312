"""Shared executor-side utilities for ragged NumPy arrays and size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20

Batches = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort keys in the range 0 to 2^31.

    Packing each key and its index into one integer and sorting those is several times faster than an argsort.
    """
    packed = keys.astype(np.int64) << 32
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= 0xFFFFFFFF
    return packed


def find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Binary-search an ascending array and return the index of each value, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values)
    return np.where(sorted_values.take(indices, mode="clip") == values, indices, -1)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    is_nonempty = np.diff(offsets) > 0
    totals = np.zeros(len(is_nonempty))
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an Arrow string or binary array."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists within ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment's unsigned 32-bit integers as base-128 varints, so small values take fewer bytes."""
    remaining = values.astype(np.uint32)
    byte_lengths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_lengths += remaining >= 1 << bits
    starts = lengths_to_offsets(byte_lengths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_continuation = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_continuation.view(np.uint8) << 7
        )
        active_indices = np.flatnonzero(has_continuation)
        remaining = remaining[active_indices] >> 7
        positions = positions[active_indices] + 1
    return to_string_array(data, starts[offsets], pa.binary())


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into the original values and offsets."""
    data, byte_offsets = to_byte_buffers(encoded)
    starts = np.concatenate([[0], np.flatnonzero(data < 128) + 1])[:-1]
    first_bytes = data[starts]
    values = (first_bytes & 127).astype(np.int64)
    active_indices = np.flatnonzero(first_bytes > 127)
    byte_index = 1
    while len(active_indices):
        next_bytes = data[starts[active_indices] + byte_index]
        values[active_indices] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        active_indices = active_indices[next_bytes > 127]
        byte_index = byte_index + 1
    return values, np.searchsorted(starts, byte_offsets)


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Batches:
    """Split batches to about ``max_bytes`` of text each, so working memory is independent of Spark's batch size."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch[column]).to_numpy() + 1, max_bytes
        ):
            yield batch[row_slice]
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by a numeric key so that no group spans batches. Yield each batch and its group offsets."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_offsets = run_offsets(batch[key].to_numpy())
        if len(group_offsets) > 2:
            yield batch[: group_offsets[-2]], group_offsets[:-1]
        pending = [batch[group_offsets[-2] :]] if len(batch) else []
    for batch in pending:
        yield batch, np.array([0, len(batch)])
