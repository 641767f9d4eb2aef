"""Multinomial logistic regression that keeps weights, gradients and optimiser history on the executors.

Spark ML collects a classes-by-terms gradient to the driver on every iteration. Here the examples are partitioned by
row and the weights are sharded by term. One shuffle sends each partition the weights for its terms, and another
sends its gradient back to the shards. Only sums, dot products and the final model are collected.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unwrap_udt

from clickloom.profiles import descent
from clickloom.profiles.descent import StepMetrics
from clickloom.profiles.model import Hyperparameters
from clickloom.workers import distribute_package

# A shard's weights and optimiser history use about 50 MB.
_WEIGHTS_PER_SHARD = 2**18

# Approximate limit on the number of non-zero features a task processes at a time.
_FEATURES_PER_BATCH = 2**18


class _Batch(NamedTuple):
    """Sparse examples: row ``i`` has the next ``sizes[i]`` terms and counts. Term indices are partition-local."""

    labels: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class _ExamplePartition(NamedTuple):
    """One task's examples. Terms are indexed in shard order; ``places`` holds their row indices in each shard."""

    batches: list[_Batch]
    places: list[np.ndarray]


class _Shard(NamedTuple):
    """The shard rows used by each partition, and their standardisation parameters: ``count * scale - centre``.

    The intercept is modelled as an extra term with a count of 0 and a centre of -1.
    """

    places: dict[int, np.ndarray]
    scale: np.ndarray
    centre: np.ndarray


class _ShardState(NamedTuple):
    """A shard's terms-by-classes weights on standardised features, and the gradient excluding the L1 penalty."""

    weights: np.ndarray
    gradient: np.ndarray
    reading: StepMetrics | None = None


class _Step(NamedTuple):
    """A step from the latest point along the direction with basis coefficients ``factors``, or the initialisation."""

    l1: float
    l2: float
    start_intercepts: np.ndarray
    factors: np.ndarray | None = None
    step: float = 0.0


class ShardedExamples(AbstractContextManager):
    """Checkpointed ``label`` and sparse ``features``, cached on the executors until the context exits."""

    def __init__(self, vectors: DataFrame, terms: int, classes: int) -> None:
        distribute_package(vectors.sparkSession)
        self.terms = terms
        self.shard_count = max(2, math.ceil(terms * classes / _WEIGHTS_PER_SHARD))
        features = unwrap_udt("features")
        unwrapped = vectors.select(
            col("label").cast("int"), features["indices"], features["values"]
        )
        serialized = (
            unwrapped.toDF("label", "terms", "counts")
            .mapInArrow(_serialize_batches, "batch binary")
            .rdd
        )
        self.part_count = max(serialized.getNumPartitions(), 1)
        batches = serialized.mapPartitionsWithIndex(_deserialize_batches).partitionBy(
            self.part_count
        )
        self.parts = _zip_partitions(
            partial(_build_partition, terms, self.shard_count), batches
        ).persist(StorageLevel.MEMORY_AND_DISK)
        label_counts = sum(
            self.parts.values().map(partial(_count_labels, classes)).collect()
        )
        self.rows = int(label_counts.sum())
        self.class_rows = label_counts[1:]
        moments = self.parts.flatMap(_compute_moments).partitionBy(self.shard_count)
        self.shards = _zip_partitions(
            partial(_build_shard, terms, self.shard_count, self.rows), moments
        )
        self.shards.persist(StorageLevel.MEMORY_AND_DISK)

    def __exit__(self, *exc_info: object) -> None:
        self.parts.unpersist()
        self.shards.unpersist()


class ShardedFit(AbstractContextManager):
    """A training run on examples with at least two classes. The weights stay cached until the context exits."""

    def __init__(self, examples: ShardedExamples, settings: Hyperparameters) -> None:
        self._examples = examples
        self._settings = settings
        penalty_ratios = (settings.elastic_net, 1 - settings.elastic_net)
        log_priors = np.log1p(examples.class_rows)
        self._start = _Step(
            *(ratio * settings.reg_param for ratio in penalty_ratios),
            log_priors - log_priors.mean(),
        )
        self._points: list[RDD] = []
        self._trial: list[RDD] = []

    def __exit__(self, *exc_info: object) -> None:
        _unpersist_oldest(self._points)
        _unpersist_oldest(self._trial)

    def descend(self) -> list[float]:
        """Fit the weights and return the initial loss followed by the loss after each iteration."""
        line_search = (
            descent.backtracking_search if self._start.l1 else descent.wolfe_search
        )
        metrics = self._accept(self._read(None, 0.0))
        losses = [metrics.loss]
        search_failed = False
        settings = self._settings
        while len(losses) <= settings.max_iter and not descent.has_converged(
            metrics, losses, settings.tolerance
        ):
            try:
                evaluate_step = partial(
                    self._read, descent.compute_search_direction(metrics.products)
                )
                metrics, search_failed = (
                    self._accept(line_search(evaluate_step, metrics, len(losses) == 1)),
                    False,
                )
                losses.append(metrics.loss)
            except descent.LineSearchError:
                if search_failed:
                    break
                # Reset the history and retry once with steepest descent.
                _unpersist_oldest(self._points, keep=1)
                metrics, search_failed = (
                    metrics._replace(products=metrics.products[-1:, -1:]),
                    True,
                )
        return losses

    def coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the unscaled classes-by-terms weights and the intercepts, centred where they are not identifiable."""
        examples = self._examples
        weights = np.zeros((examples.terms + 1, len(examples.class_rows)))
        intercepts = 0
        for shard_id, unscaled, offsets in _zip_partitions(
            _extract_coefficients, examples.shards, self._points[-1]
        ).collect():
            weights[shard_id :: examples.shard_count] = unscaled
            intercepts += offsets
        if not self._settings.reg_param:
            weights -= weights.mean(axis=1, keepdims=True)
        return weights[:-1].T, intercepts - intercepts.mean()

    def accuracy(self, eval_examples: ShardedExamples) -> float | None:
        """Return the accuracy on examples encoded with the training vocabulary, or ``None`` if there are none."""
        inputs = eval_examples.shards, self._examples.shards, self._points[-1]
        weights_rdd = _zip_partitions(
            _scatter_fitted_weights, *inputs, shuffle_to=eval_examples.part_count
        )
        num_correct = sum(
            _zip_partitions(_count_correct, eval_examples.parts, weights_rdd).collect()
        )
        weights_rdd.cleanShuffleDependencies()
        return num_correct / eval_examples.rows if eval_examples.rows else None

    def _read(self, factors: np.ndarray | None, step_size: float) -> StepMetrics:
        examples = self._examples
        move = self._start._replace(factors=factors, step=step_size)
        _unpersist_oldest(self._trial)
        weights_rdd = _zip_partitions(
            partial(_scatter_trial_weights, move),
            examples.shards,
            *self._points,
            shuffle_to=examples.part_count,
        )
        gradients_rdd = _zip_partitions(
            _compute_gradients,
            examples.parts,
            weights_rdd,
            shuffle_to=examples.shard_count,
        )
        point = _zip_partitions(
            partial(_update_shard_state, move, examples.rows),
            examples.shards,
            *self._points,
            gradients_rdd,
        )
        self._trial.append(point.persist(StorageLevel.MEMORY_AND_DISK))
        # Checkpoint so the point survives executor loss without needing the shuffles or earlier points.
        point.checkpoint()
        *sums, dot_products = map(
            sum, zip(*point.map(lambda pair: pair[1].reading).collect())
        )
        gradients_rdd.cleanShuffleDependencies()
        return StepMetrics(*map(float, sums), dot_products)

    def _accept(self, metrics: StepMetrics) -> StepMetrics:
        """Accept the most recently evaluated trial point as the current iterate."""
        self._points.append(self._trial.pop())
        _unpersist_oldest(self._points, keep=descent.HISTORY_SIZE + 1)
        return metrics


def _zip_partitions(
    func: Callable[..., Iterable], *inputs: RDD, shuffle_to: int | None = None
) -> RDD:
    """Apply ``func`` to each partition's index and its values from all inputs, in input order.

    The inputs are co-partitioned, so their union needs no shuffle. Partitioning is preserved unless ``shuffle_to``
    is set, in which case ``func`` must yield pairs keyed by the index of one of ``shuffle_to`` target partitions.
    """

    def process_partition(number: int, pairs: Iterable[tuple]) -> Iterable:
        return func(number, *(value for _, value in pairs))

    results = (
        inputs[0]
        .context.union(list(inputs))
        .mapPartitionsWithIndex(process_partition, preservesPartitioning=not shuffle_to)
    )
    if not shuffle_to:
        return results
    # Use the default serializer so a later union needs no extra pass through a Python worker.
    return RDD(
        results.partitionBy(shuffle_to)._jrdd,
        results.context,
        results.context.serializer,
    )


def _unpersist_oldest(points: list[RDD], keep: int = 0) -> None:
    while len(points) > keep:
        points.pop(0).unpersist()


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = max(
            batch.num_rows * _FEATURES_PER_BATCH // max(len(batch[1].flatten()), 1), 1
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            labels, terms, counts = batch.slice(start, rows_per_slice).columns
            arrays = (
                labels,
                terms.value_lengths(),
                terms.flatten(),
                counts.flatten().cast(pa.int32()),
            )
            serialized = pickle.dumps(_Batch(*(array.to_numpy() for array in arrays)))
            yield pa.record_batch([pa.array([serialized])], ["batch"])


def _deserialize_batches(number: int, rows: Iterable) -> Iterator[tuple[int, _Batch]]:
    return ((number, pickle.loads(row.batch)) for row in rows)


def _build_partition(
    terms: int, shards: int, number: int, *batches: _Batch
) -> Iterator[tuple[int, _ExamplePartition]]:
    term_mask = np.zeros(terms, bool)
    for batch in batches:
        term_mask[batch.terms] = True
    shard_rows = [
        np.flatnonzero(term_mask[shard_id::shards]).astype(np.int32)
        for shard_id in range(shards)
    ]
    local_indices = np.zeros(terms, np.int32)
    local_indices[
        np.concatenate(
            [rows * shards + shard_id for shard_id, rows in enumerate(shard_rows)]
        )
    ] = np.arange(term_mask.sum())
    yield number, _ExamplePartition(
        [batch._replace(terms=local_indices[batch.terms]) for batch in batches],
        shard_rows,
    )


def _count_labels(classes: int, part: _ExamplePartition) -> np.ndarray:
    """Return the row count for the unknown label (-1), followed by the row count for each class."""
    counts = (
        np.bincount(batch.labels + 1, minlength=classes + 1) for batch in part.batches
    )
    return sum(counts, np.zeros(classes + 1, np.int64))


def _compute_moments(numbered: tuple[int, _ExamplePartition]) -> Iterator[tuple]:
    partition_id, part = numbered
    sums = np.zeros((2, sum(map(len, part.places))))
    for batch in part.batches:
        for power in (1, 2):
            np.add.at(sums[power - 1], batch.terms, batch.counts.astype(float) ** power)
    return enumerate(
        (partition_id, *shard_moments)
        for shard_moments in zip(part.places, _split_by_shard(part, sums))
    )


def _build_shard(
    terms: int, shards: int, rows: int, number: int, *moments: tuple
) -> Iterator[tuple[int, _Shard]]:
    term_indices = np.arange(number, terms + 1, shards)
    sums = np.zeros((2, len(term_indices)))
    for _, shard_rows, partial_sums in moments:
        sums[:, shard_rows] += partial_sums
    mean = sums[0] / max(rows, 1)
    stddev = np.sqrt(np.maximum(sums[1] - sums[0] * mean, 0) / max(rows - 1, 1))
    scale = np.divide(1, stddev, out=np.zeros(len(term_indices)), where=stddev > 0)
    centre = np.where(term_indices < terms, mean * scale, -1)
    yield number, _Shard(
        {partition_id: shard_rows for partition_id, shard_rows, _ in moments},
        scale[:, None],
        centre[:, None],
    )


def _split_by_shard(
    part: _ExamplePartition, term_values: np.ndarray
) -> list[np.ndarray]:
    return np.split(
        term_values,
        np.cumsum([len(shard_rows) for shard_rows in part.places[:-1]]),
        axis=1,
    )


def _compute_pseudo_gradient(point: _ShardState, l1: np.ndarray) -> np.ndarray:
    """Return the gradient including the L1 penalty, using the subgradient closest to 0 where a weight is 0."""
    if not l1.any():
        return point.gradient
    return point.gradient + np.where(
        point.weights == 0,
        -np.clip(point.gradient, -l1, l1),
        l1 * np.sign(point.weights),
    )


def _build_basis(points: Sequence[_ShardState], l1: np.ndarray) -> np.ndarray:
    """Build the L-BFGS basis, whose rows are the weight deltas, the gradient deltas and the latest pseudo-gradient."""
    num_steps = len(points) - 1
    basis = np.empty((2 * num_steps + 1, *points[-1].weights.shape))
    for i, (previous, current) in enumerate(pairwise(points)):
        np.subtract(current.weights, previous.weights, out=basis[i])
        np.subtract(current.gradient, previous.gradient, out=basis[num_steps + i])
    basis[-1] = _compute_pseudo_gradient(points[-1], l1)
    return basis.reshape(len(basis), -1)


def _apply_step(
    move: _Step, shard: _Shard, points: Sequence[_ShardState]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a shard's updated weights, its slice of the search direction and its contribution to the initial slope."""
    if not points:
        weights = (shard.centre < 0) * move.start_intercepts
        return weights, np.zeros(weights.size), 0.0
    basis = _build_basis(points, move.l1 * (shard.centre >= 0))
    prev_weights = points[-1].weights.ravel()
    direction = move.factors @ basis
    gradient = basis[-1]
    if move.l1:
        direction *= direction * gradient < 0
    weights = prev_weights + move.step * direction
    if move.l1:
        weights[
            np.sign(weights)
            != np.sign(np.where(prev_weights == 0, -gradient, prev_weights))
        ] = 0
    return weights.reshape(points[-1].weights.shape), direction, direction @ gradient


def _unscale_weights(
    shard: _Shard, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights for raw visit counts and the shard's contribution to the corresponding intercepts."""
    return weights * shard.scale, -shard.centre[:, 0] @ weights


def _scatter_weights(
    number: int, shard: _Shard, weights: np.ndarray, receivers: _Shard
) -> Iterator[tuple]:
    unscaled, offsets = _unscale_weights(shard, weights)
    return (
        (partition_id, (number, unscaled[shard_rows], offsets))
        for partition_id, shard_rows in receivers.places.items()
    )


def _scatter_trial_weights(
    move: _Step, number: int, shard: _Shard, *points: _ShardState
) -> Iterator[tuple]:
    return _scatter_weights(number, shard, _apply_step(move, shard, points)[0], shard)


def _scatter_fitted_weights(
    number: int, receivers: _Shard, shard: _Shard, point: _ShardState
) -> Iterator[tuple]:
    return _scatter_weights(number, shard, point.weights, receivers)


def _extract_coefficients(
    number: int, shard: _Shard, point: _ShardState
) -> Iterator[tuple]:
    yield number, *_unscale_weights(shard, point.weights)


def _compute_margins(
    part: _ExamplePartition, received: Sequence[tuple]
) -> Iterator[tuple[_Batch, np.ndarray, np.ndarray]]:
    """Yield each batch with the row index of each feature and the classes-by-rows margins."""
    _, weights, offsets = zip(*sorted(received, key=itemgetter(0)))
    weights_by_class = np.ascontiguousarray(np.concatenate(weights).T)
    intercepts = sum(offsets)[:, None]
    for labels, sizes, terms, counts in part.batches:
        row_indices, terms, counts = (
            np.arange(len(labels)).repeat(sizes),
            terms.astype(np.intp),
            counts.astype(float),
        )
        sums = [
            np.bincount(row_indices, term_weights[terms] * counts, len(labels))
            for term_weights in weights_by_class
        ]
        yield _Batch(labels, sizes, terms, counts), row_indices, sums + intercepts


def _count_correct(_: int, part: _ExamplePartition, *received: tuple) -> Iterator[int]:
    yield sum(
        int((margins.argmax(axis=0) == batch.labels).sum())
        for batch, _, margins in _compute_margins(part, received)
    )


def _compute_gradients(
    number: int, part: _ExamplePartition, *received: tuple
) -> Iterator[tuple]:
    """Yield the partition's weight and intercept gradient sums for each shard. Only shard 0 receives the loss."""
    loss = 0.0
    intercept_grad = np.zeros_like(received[0][-1])
    weight_grad = np.zeros((len(intercept_grad), sum(map(len, part.places))))
    for batch, row_indices, margins in _compute_margins(part, received):
        margins -= margins.max(axis=0)
        exp_margins = np.exp(margins)
        label_positions = (batch.labels, np.arange(len(batch.labels)))
        exp_sums = exp_margins.sum(axis=0)
        loss += (np.log(exp_sums) - margins[label_positions]).sum()
        residuals = exp_margins / exp_sums
        residuals[label_positions] -= 1
        intercept_grad += residuals.sum(axis=1)
        for class_grad, class_residuals in zip(weight_grad, residuals):
            np.add.at(
                class_grad, batch.terms, class_residuals[row_indices] * batch.counts
            )
    for shard_id, shard_grad in enumerate(_split_by_shard(part, weight_grad)):
        yield shard_id, (number, shard_grad, intercept_grad, 0.0 if shard_id else loss)


def _update_shard_state(
    move: _Step, rows: int, number: int, shard: _Shard, *inputs: tuple
) -> Iterator[tuple[int, _ShardState]]:
    """Yield the shard's state after the step. Partitions are summed in a fixed order for bitwise reproducibility."""
    points = [item for item in inputs if isinstance(item, _ShardState)]
    weights, direction, start_slope = _apply_step(move, shard, points)
    weight_grad = np.zeros(weights.shape)
    intercept_grad = 0
    loss = 0
    for (
        partition_id,
        partial_weight_grad,
        partial_intercept_grad,
        partial_loss,
    ) in sorted(inputs[len(points) :], key=itemgetter(0)):
        weight_grad[shard.places[partition_id]] += partial_weight_grad.T
        intercept_grad = intercept_grad + partial_intercept_grad
        loss = loss + partial_loss

    l1 = move.l1 * (shard.centre >= 0)
    l2 = move.l2 * (shard.centre >= 0)
    point = _ShardState(
        weights,
        (weight_grad * shard.scale - intercept_grad * shard.centre) / rows
        + l2 * weights,
    )
    smooth_loss = loss / rows + (l2 * weights**2).sum() / 2
    basis = _build_basis([*points[-descent.HISTORY_SIZE :], point], l1)
    metrics = StepMetrics(
        smooth_loss=smooth_loss,
        loss=smooth_loss + (l1 * np.abs(weights)).sum(),
        start_slope=start_slope,
        slope=direction @ basis[-1],
        squared_gradient=(point.gradient**2).sum(),
        products=basis @ basis.T,
    )
    yield number, point._replace(reading=metrics)
