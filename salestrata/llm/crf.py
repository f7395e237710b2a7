"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one chain whose state resets at each sequence start. The forward
and backward passes run as a parallel prefix scan over the step matrices, so they take a few dozen
array operations regardless of how long or uneven the sequences are.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd

_MAX_EMISSION_SCORE = 30.0
_MOMENTUM = 0.8
_TOKENS_PER_CHUNK = 1 << 16


def _forward_messages(steps: np.ndarray, initial: np.ndarray) -> np.ndarray:
    """Return the scaled message into each of the 2 x 2 x n ``steps``, starting from ``initial``."""
    count = steps.shape[-1]
    messages = initial[:, None].repeat(count, axis=1)
    if count > 1:
        evens = steps[..., 0 : count - 1 : 2]
        odds = steps[..., 1::2]
        products = np.ones((2, 2, (count + 1) // 2))
        products[..., : count // 2] = evens[:, :1] * odds[0] + evens[:, 1:] * odds[1]
        messages[:, ::2] = _forward_messages(
            products / products.sum(axis=(0, 1)), initial
        )
        incoming = messages[:, 0 : count - 1 : 2]
        outgoing = incoming[0] * evens[0] + incoming[1] * evens[1]
        messages[:, 1::2] = outgoing / outgoing.sum(axis=0)
    return messages


def _backward_messages(steps: np.ndarray, final: np.ndarray) -> np.ndarray:
    return _forward_messages(steps.transpose(1, 0, 2)[..., ::-1], final)[:, ::-1]


def _build_step_matrices(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    odds = np.exp(emissions.clip(-_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE))
    steps = np.exp(transitions)[:, :, None] * np.array([np.ones_like(odds), odds])
    steps[1][:, is_start] = steps[0][:, is_start]
    return steps


def pair_marginals(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the marginals of (previous tag, current tag) at each token, as a 2 x 2 x n array.

    ``emissions`` holds each token's score for tag 1. ``is_start`` marks the first token of each
    sequence, which is scored as if preceded by tag 0; only its current-tag marginal is meaningful.
    """
    steps = _build_step_matrices(emissions, transitions, is_start)
    steps *= _forward_messages(steps, np.ones(2))[:, None] * _backward_messages(
        steps, np.ones(2)
    )
    return steps / steps.sum(axis=(0, 1))


def tag_marginals(
    emissions: np.ndarray,
    transitions: np.ndarray,
    is_start: np.ndarray,
    chunk_size: int = _TOKENS_PER_CHUNK,
) -> np.ndarray:
    """Return each token's marginal probability of tag 1, for the same chain as ``pair_marginals``.

    Both passes run in chunks and carry their message across chunk boundaries. The result matches
    that of the full chain, but only one chunk of step matrices is in memory at a time.
    """
    chunks = [
        slice(start, start + chunk_size)
        for start in range(0, len(emissions), chunk_size)
    ]
    belief = np.empty((2, len(emissions)))
    message = np.ones(2)
    for chunk in chunks:
        steps = _build_step_matrices(emissions[chunk], transitions, is_start[chunk])
        forward = _forward_messages(steps, message / message.sum())
        belief[:, chunk] = forward[0] * steps[0] + forward[1] * steps[1]
        message = belief[:, chunk][:, -1]
    message = np.ones(2)
    for chunk in reversed(chunks):
        steps = _build_step_matrices(emissions[chunk], transitions, is_start[chunk])
        backward = _backward_messages(steps, message / message.sum())
        belief[:, chunk] *= backward
        message = steps[..., 0] @ backward[:, 0]
    return belief[1] / belief.sum(axis=0)


@dataclass(frozen=True)
class ChainCrf:
    """Weights for 64-bit features and tag transitions. Unknown features use a trailing 0 weight."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def slots(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's index into ``weights``."""
        return self._index.get_indexer(features.ravel()).reshape(features.shape) % len(
            self.weights
        )

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score for tag 1, given one column of features per token."""
        return self.weights[self.slots(features)].sum(axis=0)

    def marginals(self, emissions: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's probability of tag 1, given its whole sequence's emission scores."""
        return tag_marginals(emissions, self.transitions, is_start)


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_start: np.ndarray,
    *,
    penalty: float = 0.1,
    iterations: int = 50,
) -> ChainCrf:
    """Fit a CRF by maximising the conditional likelihood of boolean tags with an L2 ``penalty``.

    Each update divides the gradient by a diagonal Hessian estimate, scaled by the number of active
    weights per token, and adds momentum. Features that occur only once are dropped. If no token
    has tag 1, the model assigns that tag near-zero probability.
    """
    vocabulary, counts = np.unique(features, return_counts=True)
    vocabulary = vocabulary[counts > 1]
    model = ChainCrf(vocabulary, np.zeros(len(vocabulary) + 1), np.zeros((2, 2)))
    if not tags.any():
        return replace(model, transitions=np.array([[0, -_MAX_EMISSION_SCORE]] * 2))
    slots = model.slots(features)
    weights = model.weights
    transitions = model.transitions
    previous_tags = np.roll(tags, 1) & ~is_start
    pair_counts = np.bincount(2 * previous_tags + tags, minlength=4).reshape(2, 2)
    weight_velocity = np.zeros_like(weights)
    transition_velocity = np.zeros_like(transitions)

    def update(
        params: np.ndarray,
        velocity: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> None:
        step = (gradient - penalty * params) / ((len(features) + 1) * hessian + penalty)
        velocity[:] = (_MOMENTUM * velocity + step).clip(-1, 1)
        params += velocity

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return sum(np.bincount(row, values, len(weights)) for row in slots)

    for _ in range(iterations):
        pair_probs = pair_marginals(weights[slots].sum(axis=0), transitions, is_start)
        pair_probs[0][:, is_start] += pair_probs[1][:, is_start]
        pair_probs[1][:, is_start] = 0
        probs = pair_probs[:, 1].sum(axis=0)
        gradient, hessian = sum_by_feature(tags - probs), sum_by_feature(
            probs * (1 - probs)
        )
        update(weights, weight_velocity, gradient, hessian)
        weights[-1] = 0
        pair_hessian = 2 * (pair_probs * (1 - pair_probs)).sum(axis=2)
        update(
            transitions,
            transition_velocity,
            pair_counts - pair_probs.sum(axis=2),
            pair_hessian,
        )
    return ChainCrf(vocabulary, weights, transitions)
