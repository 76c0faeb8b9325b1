"""Vectorised NumPy helpers for processing batches of variable-length rows within a task."""

from collections.abc import Iterator, Sequence

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment `lengths` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `offsets`. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices covering all rows, each totalling at most `max_size` or containing a single row."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def encode_row_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode non-negative `columns` as one integer key per row, preserving row equality and sort order."""
    keys = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if key_range * base >= 2**63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            key_range = len(unique_keys)
        keys = keys * base + column
        key_range = key_range * base
    return keys


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start
