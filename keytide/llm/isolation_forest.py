"""Isolation forest for anomaly detection: points isolated by fewer random splits are more anomalous.

The trees are trained on inliers only. A standard isolation tree cannot distinguish a point far outside the training
range from the most extreme training point, so each node stores the range of its split feature. A point outside that
range is isolated at the node with the probability that a random split would have fallen into the gap.
"""

import math
from dataclasses import dataclass

import numpy as np

# Features are fractions in [0, 1]. Each range is widened by this amount, so that a tiny value of a feature that is
# zero for all inliers is not enough to isolate a point.
_TOLERANCE = 0.05
_POINTS_PER_BATCH = 512


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as parallel node arrays. Children are at ``child`` and ``child + 1``; a leaf points to itself."""

    trees: int
    depth: int
    feature: np.ndarray
    low: np.ndarray
    split: np.ndarray
    high: np.ndarray
    child: np.ndarray
    size: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, rows_per_tree: int, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample of ``points``, which must have at least one row."""
        rng = np.random.default_rng(seed)
        max_depth = math.ceil(math.log2(rows_per_tree))
        sample_size = min(rows_per_tree, len(points))
        queue = [
            (points[rng.choice(len(points), sample_size, replace=False)], 0)
            for _ in range(trees)
        ]
        nodes = []
        for node_idx, (samples, depth) in enumerate(queue):
            if depth == max_depth or len(samples) <= 1:
                nodes.append((0, -np.inf, np.inf, np.inf, node_idx, len(samples)))
                continue
            feature = rng.integers(points.shape[1])
            values = samples[:, feature]
            low, high = values.min(), values.max()
            split = rng.uniform(low, high)
            nodes.append((feature, low, split, high, len(queue), len(samples)))
            queue += [
                (samples[values <= split], depth + 1),
                (samples[values > split], depth + 1),
            ]
        return cls(trees, max_depth, *map(np.array, zip(*nodes, strict=True)))

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score: about 0.5 or less for inliers, and near 1 for clear outliers."""
        batches = np.array_split(points, len(points) // _POINTS_PER_BATCH + 1)
        path_lengths = np.concatenate([self._path_lengths(batch) for batch in batches])
        return 2 ** (-path_lengths / max(1, _average_path_length(self.size[0])))

    def _path_lengths(self, points: np.ndarray) -> np.ndarray:
        node = np.tile(np.arange(self.trees), (len(points), 1))
        path_length = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        for _ in range(self.depth):
            values = np.take_along_axis(points, self.feature[node], axis=1)
            low = self.low[node]
            high = self.high[node]
            path_length += survival_prob * (self.child[node] != node)
            gap = np.maximum(0, np.maximum(low - values, values - high))
            survival_prob *= 1 - gap / (gap + high - low + _TOLERANCE)
            node = self.child[node] + (values > self.split[node])
        return (
            path_length + survival_prob * _average_path_length(self.size[node])
        ).mean(axis=1)


def _average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected path length in a fully grown tree of ``size`` points."""
    n = np.maximum(size, 2)
    return np.where(
        size > 2, 2 * (np.log(n - 1) + np.euler_gamma - 1 + 1 / n), size == 2
    )
