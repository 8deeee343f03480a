"""NumPy helpers for ragged arrays, stored as a flat array split into n runs by the n + 1 offsets in ``bounds``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def run_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each run along the first axis, using ``fill_value`` for empty runs."""
    result = np.full((len(bounds) - 1, *values.shape[1:]), fill_value, values.dtype)
    nonempty_runs = np.flatnonzero(np.diff(bounds))
    result[nonempty_runs] = ufunc.reduceat(values, bounds[nonempty_runs])
    return result


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``budget``. An oversized element gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of ``width`` 64-bit tokens."""
    num_windows = max(len(tokens) - width + 1, 0)
    hashes = tokens[:num_windows].copy()
    for offset in range(1, width):
        hashes *= HASH_BASE
        hashes += tokens[offset : offset + num_windows]
    return hashes


def complete_windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of windows that fit within a single run, and the bounds that group them by run."""
    window_counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], window_counts), lengths_to_bounds(window_counts)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices, using less memory than ``np.unique``."""
    order = np.argsort(keys)
    keys = keys[order]
    bounds = run_bounds(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = run_indices(bounds)
    return keys[bounds[:-1]], inverse
