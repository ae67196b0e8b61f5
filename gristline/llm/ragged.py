"""Task-local utilities for ragged arrays, stored as a flat values array plus start offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike

_VALUES_PER_STEP = 2**15
_MAX_VARINT_BYTES = 9


def cache_sized_slices(length: int) -> Iterator[slice]:
    """Yield slices that split an array into chunks small enough to fit in the CPU cache."""
    for start in range(0, length, _VALUES_PER_STEP):
        yield slice(start, min(start + _VALUES_PER_STEP, length))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _radix_digits(
    columns: Sequence[np.ndarray], digit_bits: int
) -> Iterator[np.ndarray]:
    """Yield each row's composite key in digits of ``digit_bits`` bits, least significant first."""
    digit, used_bits = 0, 0
    for values in reversed(columns):
        values, remaining_bits = (
            values.astype(np.int64, copy=False),
            int(values.max(initial=0)).bit_length(),
        )
        while remaining_bits > (free_bits := digit_bits - used_bits):
            yield (values & 2**free_bits - 1) << used_bits | digit
            values = values >> free_bits
            remaining_bits = remaining_bits - free_bits
            digit = 0
            used_bits = 0
        digit = values << used_bits | digit
        used_bits = used_bits + remaining_bits
    yield digit


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integer columns, ordered by the first, then the next.

    NumPy's sort is several times faster than its argsort, so this radix sort packs each row's
    position into the low bits of its sort key.
    """
    indices, order = np.arange(len(columns[0])), None
    index_bits = len(indices).bit_length()
    for digit in _radix_digits(columns, 63 - index_bits):
        keys = digit if order is None else digit[order]
        keys <<= index_bits
        keys |= indices
        keys.sort()
        keys &= 2**index_bits - 1
        order = keys if order is None else order[keys]
    return order


def split_by_budget(lengths: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of lists whose total length fits the budget. Oversized lists get their own."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1
        yield start, max(stop, start + 1)
        start = max(stop, start + 1)


def flatten_cells(
    cells: pa.Array | pa.ChunkedArray, dtype: DTypeLike = "u1"
) -> tuple[np.ndarray, ...]:
    """Flatten string or binary cells into values and offsets. Nulls are treated as empty."""
    cells = cells.cast(pa.large_binary()).fill_null(b"")
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    if not len(cells):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(cells) + 1, 8 * cells.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_cells(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each list to a binary cell. Inverse of ``flatten_cells``."""
    byte_offsets = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def compress_cells(cells: pa.Array) -> pa.Array:
    """Compress each binary cell with Zstandard, which shrinks text far more than shuffle compression."""
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, cells.to_pylist()), pa.binary()
    )


def decompress_cells(cells: pa.Array) -> pa.Array:
    """Decompress each binary cell. Inverse of ``compress_cells``."""
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, cells.to_pylist()), pa.binary()
    )


def _varint_bytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the values as varints and return the bytes and each value's byte offset."""
    max_value = int(values.max())
    values = values.astype(np.min_scalar_type(max_value))
    widths = np.ones(len(values), np.uint8)
    byte_planes = []
    for _ in range(0, max(max_value.bit_length(), 1), 7):
        has_continuation = (values > 127).view(np.uint8)
        byte_planes.append(values.astype(np.uint8) | has_continuation * np.uint8(128))
        widths += has_continuation
        values >>= 7
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1] + len(byte_planes), np.uint8)
    # Write the planes in reverse so that bytes past a short varint's end are overwritten by later values.
    for i in reversed(range(len(byte_planes))):
        data[i:][starts[:-1]] = byte_planes[i]
    return data[: starts[-1]], starts


def varint_cells(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``to_binary_cells``, but encode non-negative integers as varints (seven bits per byte)."""
    parts = [np.zeros(0, np.uint8)]
    byte_offsets = np.zeros(len(offsets), np.int64)
    n_bytes = 0
    for chunk in cache_sized_slices(len(values)):
        data, starts = _varint_bytes(values[chunk])
        ends_in_chunk = slice(
            *np.searchsorted(offsets, [chunk.start, chunk.stop], "right")
        )
        byte_offsets[ends_in_chunk] = (
            n_bytes + starts[offsets[ends_in_chunk] - chunk.start]
        )
        parts.append(data)
        n_bytes += len(data)
    return to_binary_cells(np.concatenate(parts), byte_offsets)


def _varint_values(data: np.ndarray) -> np.ndarray:
    """Decode a varint at every byte offset, whether or not one actually starts there."""
    has_continuation, masks = data > 127, []
    mask = has_continuation[:-1]
    while mask.any():
        masks.append(mask)
        mask = mask[:-1] & has_continuation[len(masks) : -1]
    payloads = data & 127
    values = payloads.astype(np.min_scalar_type(128 ** (len(masks) + 1) - 1))
    for i, mask in enumerate(masks, 1):
        values[:-i] |= (payloads[i:] * mask.view(np.uint8)).astype(
            values.dtype
        ) << 7 * i
    return values


def flat_varints(cells: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint cells into values and offsets. Inverse of ``varint_cells``."""
    data, offsets = flatten_cells(cells)
    # The last byte always ends a varint, so the wraparound correctly marks the first byte as a start.
    is_start = np.roll(data < 128, 1)
    values = np.empty(np.count_nonzero(is_start), np.int64)
    value_offsets = np.zeros(len(offsets), np.int64)
    n_values = 0
    for chunk in cache_sized_slices(len(data)):
        starts = np.flatnonzero(is_start[chunk])
        decoded = _varint_values(data[chunk.start : chunk.stop + _MAX_VARINT_BYTES])
        values[n_values : n_values + len(starts)] = decoded.take(starts)
        ends_in_chunk = slice(
            *np.searchsorted(offsets, [chunk.start, chunk.stop], "right")
        )
        value_offsets[ends_in_chunk] = n_values + np.searchsorted(
            starts, offsets[ends_in_chunk] - chunk.start
        )
        n_values += len(starts)
    return values, value_offsets


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its group."""
    group_mins = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, np.ascontiguousarray(values, np.int64))
    return group_mins[group_ids]
