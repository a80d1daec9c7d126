"""A linear-chain conditional random field over batches of sequences.

See Lafferty et al., "Conditional Random Fields" (2001). The tokens of all sequences are
concatenated, and each time step is vectorized across all sequences that are long enough.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, ranges


@dataclass(frozen=True)
class ChainModel:
    """A CRF with ``weights[feature, label]`` and ``transitions[previous label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: list[np.ndarray],
        labels: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
        iterations: int = 60,
        l2_penalty: float = 0.1,
    ) -> "ChainModel":
        """Maximize the L2-regularized likelihood with RMSProp; ``shape`` is the weights' shape."""
        model = cls(
            np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32)
        )
        parameters = model.weights, model.transitions
        mean_squares = [np.ones_like(param) for param in parameters]
        for _ in range(iterations):
            gradients = model.gradients(features, labels, lengths)
            for param, gradient, mean_square in zip(
                parameters, gradients, mean_squares
            ):
                gradient += l2_penalty * param
                mean_square += 0.2 * (gradient**2 - mean_square)
                param -= 0.1 * gradient / np.sqrt(mean_square + 0.01)
        return model

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Score each token and label. Each array in ``features`` holds one feature id per token."""
        return sum(self.weights.take(column, axis=0) for column in features)

    def decode(self, features: Iterable[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Return the most probable labels for sequences of the given lengths, using Viterbi."""
        order, steps = _time_major_order(lengths)
        scores = np.ascontiguousarray(self.emissions(features).take(order, axis=0).T)
        transitions = self.transitions[:, :, None]
        for prev, curr in steps:
            scores[:, curr] += (scores[:, None, prev] + transitions).max(axis=0)
        path = scores.argmax(axis=0)
        for prev, curr in reversed(steps):
            path[prev] = (scores[:, prev] + self.transitions[:, path[curr]]).argmax(
                axis=0
            )
        labels = np.empty_like(path)
        labels[order] = path
        return labels

    def gradients(
        self, features: list[np.ndarray], labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the weight and transition gradients using forward-backward.

        Each gradient is the expected count minus the observed count.
        """
        order, steps = _time_major_order(lengths)
        scores = self.emissions(features)[order].astype(np.float64)
        exp_emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions)
        alpha = _normalize_rows(exp_emit)
        beta = np.ones_like(exp_emit)
        for prev, curr in steps:
            alpha[curr] = _normalize_rows(alpha[prev] @ exp_trans * exp_emit[curr])
        observed = np.eye(len(exp_trans))[labels[order]]
        trans_grad = np.zeros(exp_trans.shape)
        for prev, curr in reversed(steps):
            message = exp_emit[curr] * beta[curr]
            message /= (alpha[prev] @ exp_trans * message).sum(axis=1, keepdims=True)
            beta[prev] = message @ exp_trans.T
            trans_grad += (
                alpha[prev].T @ message * exp_trans - observed[prev].T @ observed[curr]
            )

        errors = np.empty_like(exp_emit)
        errors[order] = alpha * beta - observed
        weight_grads = [
            sum(np.bincount(column, error, len(self.weights)) for column in features)
            for error in np.ascontiguousarray(errors.T)
        ]
        return np.column_stack(weight_grads).astype(np.float64), trans_grad


def _time_major_order(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Order tokens by position in their sequence, longest sequence first.

    Returns the permutation and, for each time step after the first, a pair of slices into it that
    select the preceding tokens and the current tokens.
    """
    starts = lengths_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = lengths_to_offsets(batch_sizes).tolist()
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
    ]
    return starts[ranges(0, batch_sizes)] + lengths_to_segment_ids(batch_sizes), steps


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
