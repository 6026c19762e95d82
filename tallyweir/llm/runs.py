"""NumPy helpers for runs: contiguous segments of a flat array, where run `i` is `bounds[i]:bounds[i + 1]`."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to bounds (cumulative offsets starting at 0)."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor. The first is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce each run with `ufunc`, returning 0 for empty runs."""
    non_empty = np.flatnonzero(np.diff(bounds))
    result = np.zeros(len(bounds) - 1, dtype or values.dtype)
    result[non_empty] = ufunc.reduceat(values, bounds[non_empty], dtype=result.dtype)
    return result


def count_within_runs(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each run, their bounds, and each value's count within its run."""
    sorted_values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        sorted_values[start:end].sort()
    is_first = change_mask(sorted_values)
    is_first[bounds[bounds < len(sorted_values)]] = True
    starts = np.flatnonzero(is_first)
    return (
        sorted_values[starts],
        np.searchsorted(starts, bounds),
        np.diff(starts, append=len(sorted_values)),
    )


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of roughly equal total size. A slice exceeds `limit` by at most its last item."""
    offsets = lengths_to_bounds(sizes)
    total = int(offsets[-1]) + 1
    slice_ids = offsets[:-1] * (total // limit + 1) // total
    return (
        slice(*pair)
        for pair in pairwise(
            [*np.flatnonzero(change_mask(slice_ids)).tolist(), len(sizes)]
        )
    )


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert runs to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert runs of bytes to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def byte_runs(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mixed(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the SplitMix64 finaliser, which is bijective."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)
