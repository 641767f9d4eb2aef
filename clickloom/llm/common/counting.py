"""Map-side partial counts of hashed keys, so that only distinct keys are shuffled."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator

import numpy as np
import pyarrow.compute as pc

from clickloom.llm.common.arrays import SYSTEM_MEMORY_POOL, find_run_offsets

# Approximate number of keys a task buffers before flushing their counts.
MAX_BUFFERED_KEYS = 2**22


def iter_partial_counts[G: Hashable](
    batches: (
        Iterable[tuple[G, np.ndarray]] | Iterable[tuple[G, np.ndarray, np.ndarray]]
    ),
    buffer_size: int = MAX_BUFFERED_KEYS,
) -> Iterator[tuple[G, np.ndarray, np.ndarray]]:
    """Count 64-bit keys per group, buffering about ``buffer_size`` keys at a time.

    Batches are either all ``(group, keys)`` or all ``(group, keys, weights)``, where weights are occurrence counts.
    Yields ``(group, unique_keys, counts)`` with the keys as signed integers. The same group and key may be emitted
    more than once, so the partial counts must be summed downstream.
    """
    buffers: dict[G, list[list[np.ndarray]]] = defaultdict(list)
    num_buffered = 0
    for group, keys, *weights in batches:
        buffers[group].append([keys.view(np.int64), *weights])
        num_buffered += len(keys)
        if num_buffered >= buffer_size:
            yield from _flush_counts(buffers)
            num_buffered = 0
    yield from _flush_counts(buffers)


def _flush_counts[G: Hashable](
    buffers: dict[G, list[list[np.ndarray]]],
) -> Iterator[tuple[G, np.ndarray, np.ndarray]]:
    for group in list(buffers):
        yield group, *_count_keys(
            *[np.concatenate(column) for column in zip(*buffers.pop(group))]
        )


def _count_keys(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return unique keys and their counts like ``np.unique``, with optional weights. Sorts ``keys`` in place."""
    if weights is None:
        keys.sort()
        run_offsets = find_run_offsets(keys)
        return keys[run_offsets[:-1]], np.diff(run_offsets)
    # Sorting keys without their weights is much faster, so count each occurrence once and then add ``weight - 1``.
    weighted_indices = np.flatnonzero(weights != 1)
    encoded_keys = pc.dictionary_encode(
        keys.take(weighted_indices), memory_pool=SYSTEM_MEMORY_POOL
    )
    unique_keys, counts = _count_keys(keys)
    key_indices = np.searchsorted(unique_keys, encoded_keys.dictionary.to_numpy())
    np.add.at(
        counts,
        key_indices.take(encoded_keys.indices.to_numpy()),
        weights.take(weighted_indices).astype(np.int64) - 1,
    )
    return unique_keys, counts
