"""A factorization machine for binary labels (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent vector, and the interaction of two features is the dot
product of their vectors. The sum over all pairs is half of (square of the sum - sum of the
squares), so scoring a row takes time linear in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_heads,
    segment_sums,
)

_BATCH_ROWS = 32
_MIN_STEPS = 400


class SparseRows(NamedTuple):
    """Feature ``indices`` and ``values`` in CSR format. Indices are distinct within each row."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.indices[entries], self.values[entries], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one ``parameters`` row per feature: its linear weight, then its latent vector.

    A feature that is 1 in every row serves as the bias.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int = 7,
        epochs: int = 3,
        learning_rate: float = 0.1,
        l2_penalty: float = 1e-3,
        seed: int = 0,
    ) -> "FactorizationMachine":
        """Minimize the logistic loss with Adagrad. Parameters of unseen features remain zero."""
        rng = np.random.default_rng(seed)
        seen_features = np.unique(rows.indices)
        model = cls(np.zeros((n_features, 1 + rank), np.float32))
        model.parameters[seen_features, 1:] = rng.normal(
            0, 0.01, (len(seen_features), rank)
        )
        grad_sq_sums = np.full_like(model.parameters, 1e-3)
        n_samples = (
            max(epochs * len(labels), _MIN_STEPS * _BATCH_ROWS) if len(labels) else 0
        )
        for batch in rng.integers(
            max(len(labels), 1), size=(n_samples // _BATCH_ROWS, _BATCH_ROWS)
        ):
            feature_ids, gradient = model.gradient(rows.take(batch), labels[batch])
            gradient += l2_penalty * model.parameters[feature_ids]
            grad_sq_sums[feature_ids] += gradient**2
            model.parameters[feature_ids] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sums[feature_ids])
            )
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.logits(rows).astype(np.float64))

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature ids present in ``rows`` and the gradient of the mean loss for each."""
        logits, terms, sums = self._forward(rows)
        row_indices = lengths_to_segment_ids(np.diff(rows.offsets))
        grads = sums[row_indices] - terms
        grads[:, 0] = 1
        grads *= ((_sigmoid(logits) - labels)[row_indices] * rows.values / len(labels))[
            :, None
        ]
        order = np.argsort(rows.indices)
        run_starts = np.flatnonzero(run_heads(rows.indices[order]))
        return rows.indices[order[run_starts]], np.add.reduceat(
            grads[order], run_starts
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.indices, axis=0) * rows.values[:, None]
        sums = segment_sums(terms, rows.offsets)
        sum_squares = segment_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
        )
        return (
            sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2,
            terms,
            sums,
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
