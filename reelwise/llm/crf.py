"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging (Lafferty et al., 2001)."""

from collections.abc import Sequence

import numpy as np

from reelwise.llm.batches import concat_ranges

OUTSIDE, BEGIN, INSIDE = range(3)

_LOG_ZERO = -60.0
_MINIBATCH_SIZE = 64
_LEARNING_RATE = 0.3


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tags for (tag, token) scores, assuming ``OUTSIDE`` before the first token and after the last.

    The Viterbi recursion is a max-plus product of one matrix per token, and that product is associative. Adjacent
    matrices are therefore multiplied in a tree reduction, and the path is recovered by backtracking down the tree. This
    takes O(n) work in O(log n) vectorized steps for a sequence of any length.
    """
    num_tokens = emissions.shape[1]
    end_transitions = (transitions + np.array([0, -np.inf, -np.inf], emissions.dtype))[
        :, :, None
    ]
    level = np.concatenate(
        [transitions[:, :, None] + emissions, end_transitions], axis=2
    )
    levels = []
    while level.shape[2] > 1:
        if level.shape[2] % 2:
            level = np.concatenate([level, end_transitions], axis=2)
        left = level[:, :, 0::2].copy()
        right = level[:, :, 1::2].copy()
        levels.append((left, right))
        level = (left[:, :, None] + right).max(axis=1)
    tags = np.full(2, OUTSIDE)
    for left, right in reversed(levels):
        indices = np.arange(left.shape[2])
        boundary_tags = tags[: len(indices) + 1]
        tags = np.empty(2 * len(indices) + 1, tags.dtype)
        tags[0::2], tags[1::2] = boundary_tags, (
            left[boundary_tags[:-1], :, indices]
            + right[:, boundary_tags[1:], indices].T
        ).argmax(axis=1)
    return tags[1 : num_tokens + 1]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on (position, sequence, tag) scores. Return tag marginals and expected transition counts."""
    potentials = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    transition_potentials = np.exp(transitions.astype(float))
    forward = np.zeros((len(potentials) + 1, *potentials.shape[1:]))
    backward = np.ones_like(potentials)
    forward[0, :, OUTSIDE] = 1
    for pos in range(len(potentials)):
        incoming = forward[pos] @ transition_potentials
        potentials[pos] /= (incoming * potentials[pos]).sum(axis=1, keepdims=True)
        forward[pos + 1] = incoming * potentials[pos]
    for pos in range(len(potentials) - 1, 0, -1):
        backward[pos - 1] = (backward[pos] * potentials[pos]) @ transition_potentials.T
    return forward[1:] * backward, transition_potentials * np.einsum(
        "psa,psb->ab", forward[:-1], backward * potentials
    )


class LinearChainCrf:
    """A CRF with per-feature weights for ``BEGIN`` and ``INSIDE``, relative to ``OUTSIDE``, and transition weights."""

    def __init__(self, feature_count: int):
        self.weights = np.zeros((feature_count, 2), np.float32)
        self.transitions = np.zeros((3, 3), np.float32)
        self.transitions[OUTSIDE, INSIDE] = _LOG_ZERO

    def _emissions(
        self, features: Sequence[np.ndarray], outside_mask: np.ndarray
    ) -> np.ndarray:
        emissions = np.zeros((3, len(outside_mask)), np.float32)
        emissions[1:] = sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in features
        ).T
        emissions[1:, outside_mask] = _LOG_ZERO
        return emissions

    def decode(
        self, features: Sequence[np.ndarray], outside_mask: np.ndarray
    ) -> np.ndarray:
        """Return the best tags, given one array of feature ids per template and a mask of forced ``OUTSIDE`` tokens."""
        return viterbi(self._emissions(features, outside_mask), self.transitions)

    def _gradients(
        self,
        features: np.ndarray,
        outside_mask: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple:
        """Return expected minus observed counts for concatenated sequences that each end in an ``OUTSIDE`` token."""
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
        emissions = np.tile([0, _LOG_ZERO, _LOG_ZERO], (lengths.max(), len(lengths), 1))
        emissions[positions, sequence_ids] = self._emissions(features, outside_mask).T
        marginals, transition_gradients = forward_backward(emissions, self.transitions)
        np.subtract.at(transition_gradients, (np.roll(tags, 1), tags), 1)
        transition_gradients[OUTSIDE, OUTSIDE] -= lengths.max() * len(lengths) - len(
            tags
        )
        errors = np.tile(
            (marginals[positions, sequence_ids] - np.eye(3)[tags]).T, len(features)
        )
        weight_gradients = [
            np.bincount(features.ravel(), errors[tag], len(self.weights))
            for tag in (BEGIN, INSIDE)
        ]
        return np.stack(weight_gradients, axis=1), transition_gradients

    def fit(
        self,
        features: np.ndarray,
        outside_mask: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        epochs: int,
    ):
        """Maximize the conditional likelihood of the sequences ``offsets[i]:offsets[i + 1]`` with minibatch AdaGrad."""
        parameters = (self.weights, self.transitions)
        rng = np.random.default_rng(0)
        accumulators = [np.full(param.shape, 0.1) for param in parameters]
        for _ in range(epochs):
            order = rng.permutation(len(offsets) - 1)
            for batch_start in range(0, len(order), _MINIBATCH_SIZE):
                batch = order[batch_start : batch_start + _MINIBATCH_SIZE]
                token_indices = concat_ranges(
                    offsets[batch], lengths := np.diff(offsets)[batch]
                )
                gradients = self._gradients(
                    features[:, token_indices],
                    outside_mask[token_indices],
                    tags[token_indices],
                    lengths,
                )
                for param, accumulator, gradient in zip(
                    parameters, accumulators, gradients
                ):
                    accumulator += gradient**2
                    param -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
