"""Ragged array utilities. Sequences are stored as flat values plus ``offsets`` marking each start and the final end."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each integer sequence, returning 0 for empty sequences."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def split_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding the last element, is below ``target_weight``."""
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(weights)[:-1] // target_weight)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each window of ``width`` values in O(log width) passes by combining shorter windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def flatten_strings(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def unflatten_strings(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. Inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``target_bytes`` bytes in ``column``. Oversized rows are never split."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            row_bytes = (
                pc.list_value_length(values).to_numpy()
                * values.type.value_type.byte_width
            )
        else:
            row_bytes = pc.binary_length(values).to_numpy()
        yield from (
            batch[row_slice] for row_slice in split_by_weight(row_bytes, target_bytes)
        )


def replace_column(
    batches: Iterable[pa.RecordBatch],
    column: str,
    kernel: Callable[[pa.Array], Sequence],
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to ``column`` in each block, dropping that column and appending the kernel's output columns."""
    for block in split_batches(batches, column):
        yield columns_to_batch(
            *block.drop_columns(column).columns, *kernel(block[column])
        )


def columns_to_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a record batch for ``mapInArrow``, which binds columns by position."""
    return pa.record_batch({str(idx): column for idx, column in enumerate(columns)})
