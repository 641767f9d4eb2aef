"""Distributed gradient descent for models with a fixed-size weight table indexed by feature hash.

Uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each task trains a local copy of the weights on its
partition of the examples, and the weight deltas are shuffled and averaged. Tasks are stateless between rounds, so a
failed task can simply be retried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.common.arrays import find_run_offsets
from clickloom.llm.common.tasks import Columns, eager_shuffle_cleanup, map_batches

_ROWS_PER_SLICE = 2**10
_SLICE_SCHEMA = "first int, change binary, evidence binary"


class AdaGradWeights:
    """A table with ``2 ** bits`` rows of ``width`` weights, updated by AdaGrad with a per-row learning rate."""

    def __init__(self, bits: int, width: int) -> None:
        self.bits = bits
        self.values = np.zeros((2**bits, width), np.float32)
        self.squared_gradients = np.zeros(2**bits, np.float32)

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map unsigned 64-bit feature hashes to row indices."""
        return (hashes >> (64 - self.bits)).view(np.int64)

    def ascend(
        self, rows: np.ndarray, gradients: np.ndarray, rate: float, damping: float
    ) -> None:
        """Take one gradient ascent step. ``gradients[j]`` applies to all features ``rows[:, j]`` of example ``j``."""
        unique_rows, grad_sums = _sum_gradients_by_row(rows, gradients)
        self.squared_gradients[unique_rows] += np.einsum(
            "ij,ij->i", grad_sums, grad_sums
        )
        grad_sums *= (rate / np.sqrt(damping + self.squared_gradients[unique_rows]))[
            :, None
        ]
        _add_rows(self.values, unique_rows, grad_sums)


def run_training_round(
    weights: AdaGradWeights,
    examples: DataFrame,
    train_func: Callable[[AdaGradWeights, Iterator[pa.RecordBatch]], None],
) -> None:
    """Run ``train_func`` on a copy of the weights for each partition, then apply the mean delta to ``weights``.

    Each task's delta for a row is weighted by the squared gradients it accumulated for that row, so rare features
    are not diluted by other tasks. Only the weight table is broadcast and collected, regardless of dataset size.
    """
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)
    width = weights.values.shape[1]

    def compute_local_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        initial_weights = broadcast_weights.value
        local_weights = AdaGradWeights(initial_weights.bits, width)
        local_weights.values[:], local_weights.squared_gradients[:] = (
            initial_weights.values,
            initial_weights.squared_gradients,
        )
        train_func(local_weights, batches)
        for start in range(0, len(local_weights.values), _ROWS_PER_SLICE):
            row_slice = slice(start, start + _ROWS_PER_SLICE)
            squared_grads = (
                local_weights.squared_gradients[row_slice]
                - initial_weights.squared_gradients[row_slice]
            )
            if squared_grads.any():
                delta = (
                    local_weights.values[row_slice] - initial_weights.values[row_slice]
                ).astype(np.float16)
                yield [start], [delta.tobytes()], [squared_grads.tobytes()]

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for start, delta, squared_grads in _decode_slices(batches, width):
            weighted_sum, squared_grad_sum = totals.get(start, (0.0, 0.0))
            totals[start] = (
                weighted_sum + delta * squared_grads[:, None],
                squared_grad_sum + squared_grads,
            )
        for start, (weighted_sum, squared_grad_sum) in totals.items():
            mean_delta = (
                weighted_sum
                / np.where(squared_grad_sum > 0, squared_grad_sum, 1)[:, None]
            )
            yield [start], [mean_delta.astype(np.float16).tobytes()], [
                squared_grad_sum.astype(np.float32).tobytes()
            ]

    try:
        with eager_shuffle_cleanup(examples.sparkSession):
            local_deltas = map_batches(
                examples, compute_local_deltas, _SLICE_SCHEMA
            ).repartition("first")
            mean_deltas = map_batches(
                local_deltas, average_deltas, _SLICE_SCHEMA
            ).toArrow()
    finally:
        broadcast_weights.destroy()
    for start, delta, squared_grads in _decode_slices(mean_deltas.to_batches(), width):
        weights.values[start : start + len(squared_grads)] += delta
        weights.squared_gradients[start : start + len(squared_grads)] += squared_grads


def _sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique row indices and each row's total gradient, computed by pairwise summation."""
    keys = np.sort(rows << 32 | np.arange(len(gradients)), axis=None)
    run_offsets = find_run_offsets(keys >> 32)
    partial_sums = gradients.take(keys & 2**32 - 1, axis=0)
    indices = np.arange(len(keys))
    ranks = indices - run_offsets[:-1].repeat(np.diff(run_offsets))
    stride = 1
    while len(pending := np.flatnonzero(ranks > 0)):
        indices = indices.take(pending)
        ranks = ranks.take(pending)
        is_odd = (ranks & 1).astype(bool)
        _add_rows(
            partial_sums,
            indices.compress(is_odd) - stride,
            partial_sums.take(indices.compress(is_odd), axis=0),
        )
        ranks, stride = (ranks >> 1) * ~is_odd, 2 * stride
    return keys[run_offsets[:-1]] >> 32, partial_sums.take(run_offsets[:-1], axis=0)


def _add_rows(table: np.ndarray, unique_rows: np.ndarray, values: np.ndarray) -> None:
    """Compute ``table[unique_rows] += values``, copying each row as one element, which is several times faster."""
    row_dtype = f"V{table.strides[0]}"
    values += table.take(unique_rows, axis=0)
    table.view(row_dtype).put(unique_rows, values.view(row_dtype))


def _decode_slices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start, delta, squared_grads in zip(*batch.to_pydict().values()):
            delta = np.frombuffer(delta, np.float16).reshape(-1, width)
            yield start, delta, np.frombuffer(squared_grads, np.float32).astype(
                np.float64
            )
