"""Batched forward-backward inference for a linear-chain model with binary tags (0 and 1)."""

from __future__ import annotations

import numpy as np

# Row ``START_TAG`` of the transition matrix scores the first tag of a sequence.
START_TAG = 2

# Scores are clipped to this magnitude so that products of potentials cannot overflow or underflow.
_MAX_SCORE = 30


def compute_pair_marginals(
    emissions: np.ndarray, transitions: np.ndarray, sequence_starts: np.ndarray
) -> np.ndarray:
    """Compute ``result[a, b, t]``, the probability that token ``t - 1`` has tag ``a`` and token ``t`` has tag ``b``.

    ``emissions[t]`` is the score for assigning tag 1 to token ``t``, and ``transitions[a, b]`` is the score for tag
    ``b`` following ``a``. ``sequence_starts`` holds the index of each text's first token and must include 0; these
    tokens do not depend on the preceding token. Summing over the first axis gives the per-token marginals.
    """
    transition_potentials = np.exp(transitions.astype(np.float64))
    potentials = np.repeat(
        transition_potentials[:START_TAG, :, None], len(emissions), axis=2
    )
    potentials[:, :, sequence_starts] = transition_potentials[START_TAG, :, None]
    potentials[:, 1] *= np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))

    forward = _messages(potentials)
    backward = _messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
    potentials *= forward[:, None]
    potentials *= backward
    potentials /= potentials.sum((0, 1))
    return potentials


def _messages(potentials: np.ndarray) -> np.ndarray:
    """Compute messages, where column ``t`` is proportional to (1, 1) times the product of the matrices before ``t``.

    Uses a prefix scan: multiplying adjacent matrices in pairs halves the chain, so n tokens take O(log n) array
    operations.
    """
    length = potentials.shape[2]
    messages = np.ones((2, length))
    if length > 1:
        even = potentials[:, :, 0:-1:2]
        odd = potentials[:, :, 1::2]
        pair_products = np.ones((2, 2, (length + 1) // 2))
        pair_products[:, :, : length // 2] = even[:, :1] * odd[0] + even[:, 1:] * odd[1]
        pair_products /= pair_products.sum((0, 1))
        messages[:, 0::2] = _messages(pair_products)
        odd_messages = messages[0, 0:-1:2] * even[0] + messages[1, 0:-1:2] * even[1]
        messages[:, 1::2] = odd_messages / odd_messages.sum(0)
    return messages
