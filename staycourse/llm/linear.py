"""Logistic regression on probabilistic labels, with a few dense features and many sparse features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from staycourse.llm.arrays import logistic, row_sums

TRAINING_ITERATIONS = 12
DENSE_PENALTY, SPARSE_PENALTY = 0.1, 2.0


class Features(NamedTuple):
    """A dense feature matrix, plus sparse features for the same rows in CSR format (`columns`, `values`, `offsets`)."""

    dense: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LinearClassifier:
    dense_weights: np.ndarray
    sparse_weights: np.ndarray

    @classmethod
    def fit(
        cls, features: Features, targets: np.ndarray, n_sparse: int
    ) -> "LinearClassifier":
        """Minimise the expected log loss under `targets`, with L2 regularisation.

        Each iteration takes a Newton step for the dense weights, then one for the sparse weights using a
        diagonal upper bound on their Hessian. Rare-word and count features differ so much in scale that a
        joint quasi-Newton method would need hundreds of passes.
        """
        dense, columns, values, offsets = features
        dense_weights = np.zeros(dense.shape[1])
        sparse_weights = np.zeros(n_sparse, np.float32)
        sparse_margins = np.zeros(len(dense))
        row_norms = row_sums(np.abs(values), offsets)

        def sum_by_column(row_weights: np.ndarray, entries: np.ndarray) -> np.ndarray:
            return np.bincount(
                columns,
                entries * np.repeat(row_weights.astype(np.float32), np.diff(offsets)),
                n_sparse,
            )

        for _ in range(TRAINING_ITERATIONS):
            probs = logistic(dense @ dense_weights + sparse_margins)
            hessian = (
                dense.T * (probs * (1 - probs))
            ) @ dense + DENSE_PENALTY * np.eye(dense.shape[1])
            dense_weights += np.linalg.solve(
                hessian, dense.T @ (targets - probs) - DENSE_PENALTY * dense_weights
            )

            probs = logistic(dense @ dense_weights + sparse_margins)
            curvature = (
                sum_by_column(probs * (1 - probs) * row_norms, np.abs(values))
                + SPARSE_PENALTY
            )
            sparse_weights += (
                sum_by_column(targets - probs, values) - SPARSE_PENALTY * sparse_weights
            ) / curvature
            sparse_margins = row_sums(values * sparse_weights[columns], offsets)
        return cls(dense_weights, sparse_weights)

    def probability(self, features: Features) -> np.ndarray:
        sparse_margins = row_sums(
            features.values * self.sparse_weights[features.columns], features.offsets
        )
        return logistic(features.dense @ self.dense_weights + sparse_margins)
