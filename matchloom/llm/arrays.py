"""Flat NumPy views of the Arrow columns passed to a task.

Variable-length rows are stored as one array of values and an array of offsets, ``bounds``: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Strings = pa.Array | pa.ChunkedArray

# Keep slices small: text processing allocates dozens of bytes of temporary arrays per input byte.
_SLICE_BYTES = 1 << 20


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    hashes = left * 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 32
    hashes += right
    hashes *= 0x94D049BB133111EB
    return hashes


def doubling_steps(length: int, target_length: int) -> Iterator[int]:
    """Yield the offsets for repeatedly combining two windows, at most doubling ``length`` up to ``target_length``."""
    while length < target_length:
        step = min(length, target_length - length)
        yield step
        length += step


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive rows to their bounds."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all rows."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row and start."""
    if not len(rows):
        return rows, starts, ends
    row_offsets = rows * (int(ends.max()) + 1)
    order = np.argsort(row_offsets + starts)
    running_max_end = np.maximum.accumulate((row_offsets + ends)[order])
    group_starts = np.flatnonzero(
        np.append(True, (row_offsets + starts)[order][1:] > running_max_end[:-1])
    )
    return (
        rows[order[group_starts]],
        starts[order[group_starts]],
        np.maximum.reduceat(ends[order], group_starts),
    )


def spans_by_document(
    docs: pa.Table, spans: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Merge spans and return their rows, starts and ends, plus a list per document. ``docs`` must be sorted by id."""
    rows = np.searchsorted(docs["doc_id"].to_numpy(), spans["doc_id"].to_numpy())
    rows, starts, ends = merge_spans(
        rows, spans["start"].to_numpy(), spans["end"].to_numpy()
    )
    bounds = np.searchsorted(rows, np.arange(len(docs) + 1))
    span_lists = pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return rows, starts, ends, span_lists


def unpack_binary(
    column: Strings, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a string or binary column, viewed as ``dtype``. Nulls are treated as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row's raw bytes into a binary column, which Spark can transfer without deserializing the values."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize * int(np.prod(values.shape[1:]))).astype(
        np.int64
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def extract_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract possibly overlapping slices of ``data`` into a binary column."""
    raw_bytes = data.tobytes()
    return pa.array(
        [raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def drop_spans(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove spans from the rows of ``data`` and return a binary column. Spans must be sorted and not cross rows."""
    segment_bounds = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), bounds[-1:])
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    removed_before = lengths_to_bounds(ends - starts)[np.searchsorted(starts, bounds)]
    return pack_binary(data[keep_mask], bounds - removed_before)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about a million bytes or list items of ``column``."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        starts = lengths_to_bounds(
            pc.fill_null(length_func(batch[column]), 0).to_numpy()
        )[:-1]
        for start_row, end_row in pairwise(run_bounds(starts // _SLICE_BYTES).tolist()):
            yield batch.slice(start_row, end_row - start_row)
