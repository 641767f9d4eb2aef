"""NumPy helpers for ragged arrays stored as flat values: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# For Arrow calls between NumPy steps: NumPy can reuse memory freed by this pool, whereas the default pool retains it.
SYSTEM_MEMORY_POOL = pa.system_memory_pool()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values without collisions."""
    hashes = values.astype(np.uint64)
    hashes *= GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every key array is constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``, e.g. to its sum or maximum. Empty lists produce 0."""
    non_empty = np.diff(offsets) > 0
    results = np.zeros(len(non_empty), values.dtype)
    results[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return results


def count_unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct values in ascending order, their counts, and the new list offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    run_offsets = find_run_offsets(values, get_parent_indices(offsets))
    return (
        values[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` found in the ascending array ``sorted_keys``, and their indices in it."""
    indices = np.searchsorted(sorted_keys, values)
    found = (
        sorted_keys.take(indices, mode="clip") == values
        if len(sorted_keys)
        else np.zeros(values.shape, bool)
    )
    return found, indices[found]


def get_chunk_offsets(sizes: np.ndarray, target_size: int) -> list[int]:
    """Return offsets that split items into chunks, each smaller than ``target_size`` excluding its last item."""
    return find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )
