"""NumPy helpers for hashing and for ragged arrays (variable-length lists stored contiguously in a flat array)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each sequence's running hash with its next value."""
    return mix64(hashes + (values.astype(np.uint64) + np.uint64(1)) * GOLDEN_RATIO_64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def as_rows(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    first_indices = np.flatnonzero(is_first)
    return values[first_indices], np.diff(first_indices, append=len(values))


def find(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in `keys`, or -1 if absent. `keys` must be sorted and non-empty."""
    index = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return np.where(keys[index] == queries, index, -1)


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous chunks. A chunk's total size may exceed `limit`, but by less than its last item."""
    boundaries = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]
