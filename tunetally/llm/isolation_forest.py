"""Isolation forest anomaly detection, from Liu, Ting and Zhou (ICDM 2008).

Outliers take fewer random splits to isolate than inliers, so a short mean path length indicates an anomaly.
"""

from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """An ensemble of perfect binary trees, one per row of each array. The root is 1; node n has children 2n and 2n + 1.

    A branch that terminates early is padded with infinite split thresholds, routing every point to its leftmost leaf.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_path_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent subsample of ``points``, which must have at least two rows."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        max_depth = (sample_size - 1).bit_length()
        shape = (trees, 2**max_depth)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            _mean_path_length(sample_size),
        )

        def build_subtree(tree: int, node: int, samples: np.ndarray) -> None:
            depth = node.bit_length() - 1
            splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == max_depth or not len(splittable_features):
                leaf = (node << (max_depth - depth)) - 2**max_depth
                forest.path_lengths[tree, leaf] = depth + _mean_path_length(
                    len(samples)
                )
                return
            forest.features[tree, node] = rng.choice(splittable_features)
            values = samples[:, forest.features[tree, node]]
            forest.cuts[tree, node] = threshold = rng.uniform(
                values.min(), values.max()
            )
            build_subtree(tree, 2 * node, samples[values <= threshold])
            build_subtree(tree, 2 * node + 1, samples[values > threshold])

        for tree in range(trees):
            build_subtree(tree, 1, rng.choice(points, sample_size, replace=False))
        return forest

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row. Inliers score below 0.5 and anomalies closer to 1."""
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(len(thresholds).bit_length() - 1):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - len(thresholds)]
        return 2 ** (-total_path_length / len(self.cuts) / self.usual_path_length)


def _mean_path_length(n_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one point among ``n_points``."""
    return 2 * sum(1 / n for n in range(2, n_points + 1))
