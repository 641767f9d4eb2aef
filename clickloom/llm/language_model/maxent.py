"""Next-output prediction using hashed n-gram and skip-gram features with a class-factored softmax.

Outputs are binned by frequency into classes of equal size, and P(output) = P(class) * P(output | class). Both
factors are maximum-entropy models, so a token costs two small softmaxes instead of one over all outputs. Each context
feature is hashed to one weight row for the classes and, combined with the class, to another for that class's members.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from clickloom.llm.common.arrays import GOLDEN_GAMMA, mix64
from clickloom.llm.common.training import AdaGradWeights

# Number of tokens per scoring batch and per gradient step.
_BATCH_TOKENS = 2048

# Minimum mass, to avoid log(0) for outputs that no token maps to.
_MASS_EPSILON = 1e-30


class FactoredSoftmax:
    """The non-trainable part of the model. With zero weights, output probabilities are proportional to ``masses``.

    Each entry in ``contexts`` is a feature template, given as distances back from the predicted token: ``(1, 2)`` is
    a trigram history, and ``(2,)`` skips one token.
    """

    def __init__(self, masses: np.ndarray, contexts: Sequence[Sequence[int]]) -> None:
        self._contexts = contexts
        class_size = math.isqrt(len(masses))
        frequency_order = np.argsort(-masses, stable=True)
        self._classes, self._members = np.divmod(
            np.argsort(frequency_order), class_size
        )
        mass_matrix = np.maximum(masses[frequency_order], _MASS_EPSILON).reshape(
            class_size, class_size
        )

        # Column 0 gives the class logits, and column c + 1 gives the logits for the members of class c.
        prior_masses = np.column_stack([mass_matrix.sum(1), mass_matrix.T])
        self._priors = np.log(prior_masses / prior_masses.sum(0)).T.astype(
            np.float32, order="C"
        )

    def log_probabilities(
        self, weights: AdaGradWeights, output_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each output, for texts delimited by ``offsets``."""
        features = self._features(output_ids, offsets)
        log_probs = np.zeros(len(output_ids))
        for batch in _get_batch_slices(len(output_ids)):
            _, logits, targets = self._logits(
                weights, features[:, batch], output_ids[batch]
            )
            factor_log_probs = logits[targets, np.arange(len(targets))] - np.log(
                np.exp(logits).sum(0)
            )
            log_probs[batch] = factor_log_probs.reshape(2, -1).sum(0)
        return log_probs

    def learn(
        self,
        weights: AdaGradWeights,
        output_ids: np.ndarray,
        offsets: np.ndarray,
        learning_rate: float,
        damping: float,
    ) -> None:
        """Update ``weights`` with one gradient ascent step on the log-likelihood per batch."""
        features = self._features(output_ids, offsets)
        for batch in _get_batch_slices(len(output_ids)):
            weight_rows, logits, targets = self._logits(
                weights, features[:, batch], output_ids[batch]
            )
            gradients = np.exp(logits, out=logits)
            gradients /= -gradients.sum(0)
            gradients[targets, np.arange(len(targets))] += 1
            weights.ascend(weight_rows, gradients.T.copy(), learning_rate, damping)

    def _features(self, output_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of feature hashes per context. Positions before the start of a text use a padding symbol."""
        positions = np.arange(len(output_ids)) - offsets[:-1].repeat(np.diff(offsets))
        output_hashes = mix64(output_ids + 1)
        features = np.zeros((len(self._contexts), len(output_ids)), np.uint64)
        for hashes, seed, context in zip(
            features, mix64(-1 - np.arange(len(features))), self._contexts
        ):
            hashes += seed
            for distance in context:
                hashes *= GOLDEN_GAMMA
                hashes += np.roll(output_hashes, distance) * (positions >= distance)
        return features

    def _logits(
        self, weights: AdaGradWeights, features: np.ndarray, output_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return weight row indices, logit columns and targets: first for each token's class, then for its class member."""
        classes = self._classes[output_ids]
        factor_ids = np.concatenate([np.zeros_like(classes), classes + 1])
        weight_rows = weights.rows_of(
            (np.tile(features, 2) + factor_ids.view(np.uint64)) * GOLDEN_GAMMA
        )
        raw_logits = self._priors.take(factor_ids, axis=0)
        for feature_rows in weight_rows:
            raw_logits += weights.values.take(feature_rows, axis=0)
        logits = raw_logits.T.copy()
        logits -= logits.max(0)
        return weight_rows, logits, np.concatenate([classes, self._members[output_ids]])


def _get_batch_slices(n_tokens: int) -> list[slice]:
    return [
        slice(start, start + _BATCH_TOKENS)
        for start in range(0, n_tokens, _BATCH_TOKENS)
    ]
