"""Multinomial logistic regression on sparse binary features, for training sets of bounded size."""

from collections.abc import Collection, Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class SparseRows:
    """A sparse binary matrix built from each row's feature indices, with ``features`` columns plus an intercept."""

    def __init__(self, rows: Sequence[Collection[int]], features: int):
        self._rows = len(rows)
        self._features = features + 1
        self._feature = np.array(
            [feature for row in rows for feature in (*row, features)], np.int64
        )
        self._row = np.repeat(np.arange(len(rows)), [len(row) + 1 for row in rows])

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits per row and class. ``weights`` has a row per feature and a column per class."""
        return np.stack(
            [
                np.bincount(self._row, column[self._feature], self._rows)
                for column in weights.T
            ],
            axis=1,
        )

    def fit(
        self,
        counts: np.ndarray,
        penalty: float,
        prior: np.ndarray | float = 0.0,
        steps: int = 150,
    ) -> np.ndarray:
        """Fit weights with AdaGrad, given the observation ``counts`` per row and class.

        ``penalty`` is the strength of the L2 regularization towards the ``prior`` weights.
        """
        squared_grad_sum = np.ones((self._features, counts.shape[1]))
        weights = prior * squared_grad_sum
        for _ in range(steps):
            errors = (
                softmax(self.logits(weights)) * counts.sum(axis=1, keepdims=True)
                - counts
            )
            grad = np.stack(
                [
                    np.bincount(self._feature, column[self._row], self._features)
                    for column in errors.T
                ],
                1,
            )
            grad = grad + penalty * (weights - prior)
            squared_grad_sum += grad**2
            weights -= grad / np.sqrt(squared_grad_sum)
        return weights
