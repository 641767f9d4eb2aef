"""Vector-free L-BFGS and OWL-QN control logic, using only sums and dot products (Chen et al., 2014).

The vectors themselves stay on the executors. Line searches and convergence criteria match Spark ML's, so a fit
takes the same steps regardless of where its weights are stored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Number of past steps used to compute the search direction.
HISTORY_SIZE = 10

# Wolfe condition constants (sufficient decrease and curvature) and the minimum step size.
_DECREASE, _CURVATURE, _TINY = 1e-4, 0.9, 1e-10

_WOLFE_TRIES = 10
_BACKTRACKING_TRIES = 20
_LOSSES_COMPARED = 20


class LineSearchError(ArithmeticError):
    """No acceptable step was found."""


class StepMetrics(NamedTuple):
    """Metrics evaluated at the point reached by a step. Every field is summed over the shards.

    The slopes are the directional derivatives at the start and end of the step. ``products`` is the Gram matrix of
    the stored steps, their gradient differences (both oldest first) and the penalised gradient at the point.
    """

    smooth_loss: float
    loss: float
    start_slope: float
    slope: float
    squared_gradient: float
    products: np.ndarray


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float


def compute_search_direction(gram: np.ndarray) -> np.ndarray:
    """Run the two-loop recursion and return the search direction as coefficients of the Gram matrix's vectors."""
    m = len(gram) // 2
    coeffs = np.append(np.zeros(2 * m), -1)
    curvatures = gram.diagonal(m)[:m]
    alphas = np.zeros(m)
    if not m:
        return coeffs
    if not (curvatures.all() and curvatures[-1] > 0):
        raise LineSearchError
    for i in reversed(range(m)):
        alphas[i] = gram[i] @ coeffs / curvatures[i]
        coeffs[m + i] -= alphas[i]
    coeffs *= curvatures[-1] / gram[-2, -2]
    for i in range(m):
        coeffs[i] += alphas[i] - gram[m + i] @ coeffs / curvatures[i]
    return coeffs


def wolfe_search(
    read: Callable[[float], StepMetrics], start: StepMetrics, first: bool
) -> StepMetrics:
    """Run a line search for a step that satisfies the strong Wolfe conditions. Used without an L1 penalty."""
    grad_norm = math.sqrt(start.squared_gradient)
    step = 1 / grad_norm if first else 1.0
    attempts = 0
    metrics = read(step)
    low = _LineSearchPoint(0, start.loss, metrics.start_slope)
    high = None
    while metrics.start_slope <= 0:
        trial = _LineSearchPoint(step, metrics.loss, metrics.slope)
        attempts = attempts + 1
        bracketed = high is not None
        no_improvement = trial.loss >= low.loss and (bracketed or attempts > 1)
        if (
            no_improvement
            or trial.loss > start.loss + _DECREASE * step * metrics.start_slope
        ):
            high = trial
        elif abs(trial.slope) <= _CURVATURE * -metrics.start_slope:
            if step * grad_norm < _TINY:
                break
            return metrics
        else:
            overshot = trial.slope * (high.step - low.step if bracketed else 1) >= 0
            low, high = trial, low if overshot else high
        if high and not bracketed:
            attempts = 0
        step = _interpolate_cubic(*sorted((low, high))) if high else 1.5 * step
        if attempts == _WOLFE_TRIES or math.isnan(step):
            break
        metrics = read(step)
    raise LineSearchError


def backtracking_search(
    read: Callable[[float], StepMetrics], start: StepMetrics, first: bool
) -> StepMetrics:
    """Shrink or grow the step size until the Wolfe conditions are satisfied. Used with an L1 penalty."""
    step, shrink_factor = (
        (0.5 / math.sqrt(start.squared_gradient), 0.1) if first else (1.0, 0.5)
    )
    for attempt in range(_BACKTRACKING_TRIES):
        if not _TINY <= step <= 1 / _TINY:
            raise LineSearchError
        metrics = read(step)
        # As in Spark ML, the first attempt is checked using the starting loss without the L1 penalty.
        if (
            metrics.loss if attempt else start.smooth_loss
        ) > start.loss + _DECREASE * step * metrics.start_slope:
            step *= shrink_factor
        elif metrics.slope < _CURVATURE * metrics.start_slope:
            step *= 2.1
        elif metrics.slope > _CURVATURE * -metrics.start_slope:
            step *= shrink_factor
        else:
            break
    return metrics


def has_converged(
    metrics: StepMetrics, losses: Sequence[float], tolerance: float
) -> bool:
    """Return whether the gradient norm is within tolerance or ``losses``, the full loss history, has plateaued."""
    if (
        len(losses) > _LOSSES_COMPARED
        and max(losses[-_LOSSES_COMPARED:]) - metrics.loss <= tolerance * losses[0]
    ):
        return True
    return math.sqrt(metrics.products[-1, -1]) <= max(tolerance * metrics.loss, 1e-8)


def _interpolate_cubic(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the minimiser of the cubic interpolating two trial points, clamped away from both endpoints."""
    width = np.float64(right.step - left.step)
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        step = right.step - width * (right.slope + d2 - d1) / (
            right.slope - left.slope + 2 * d2
        )
    return float(np.clip(step, left.step + 0.1 * width, left.step + 0.9 * width))
