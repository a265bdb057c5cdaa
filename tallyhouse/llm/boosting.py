"""Gradient-boosted trees for yes/no labels, as plain arrays that tasks can evaluate beside their text."""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.logistic import sigmoid

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    split_features: np.ndarray
    split_values: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """The log odds for each row of ``features``."""
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for columns, values, leaves in zip(
            self.split_features, self.split_values, self.leaves
        ):
            nodes = np.zeros(len(features), int)
            for _ in range(len(columns).bit_length()):
                nodes = 2 * nodes + 1 + (features[rows, columns[nodes]] > values[nodes])
            total += leaves[nodes - len(columns)]
        return total


def _bin_edges(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    if len(distinct) > _BINS:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, _BINS)))
    between = (distinct[1:] + distinct[:-1]) / 2
    return np.pad(between, (0, _BINS - len(between)), constant_values=np.inf)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 5,
    rate: float = 0.3,
    ridge: float = 1.0,
) -> BoostedTrees:
    """Fit trees to the gradient and curvature of the log loss, choosing splits from histograms."""
    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.array(
        [np.searchsorted(edge, column) for edge, column in zip(edges, features.T)]
    )
    inner = 2**depth - 1
    trees = BoostedTrees(
        np.zeros((n_trees, inner), int),
        np.zeros((n_trees, inner)),
        np.zeros((n_trees, inner + 1)),
    )
    rows = np.arange(len(labels))
    margins = np.zeros(len(labels))

    def left_sums(values: np.ndarray, nodes: np.ndarray, width: int) -> np.ndarray:
        """Sums by node, feature and last bin that goes left."""
        sums = [
            np.bincount(nodes * _BINS + column, values, width * _BINS).reshape(
                width, _BINS
            )
            for column in bins
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)

    for tree in range(n_trees):
        predicted = sigmoid(margins)
        gradient = labels - predicted
        curvature = predicted * (1 - predicted)
        nodes = np.zeros(len(labels), int)
        for width in (2**level for level in range(depth)):
            pull = left_sums(gradient, nodes, width)
            mass = left_sums(curvature, nodes, width)
            gain = pull**2 / (mass + ridge) + (pull[..., -1:] - pull) ** 2 / (
                mass[..., -1:] - mass + ridge
            )
            columns, last_bins = np.divmod(
                gain.reshape(width, -1).argmax(axis=1), _BINS
            )
            trees.split_features[tree, width - 1 : 2 * width - 1] = columns
            trees.split_values[tree, width - 1 : 2 * width - 1] = edges[
                columns, last_bins
            ]
            nodes = 2 * nodes + (bins[columns[nodes], rows] > last_bins[nodes])
        pull = np.bincount(nodes, gradient, inner + 1)
        mass = np.bincount(nodes, curvature, inner + 1)
        trees.leaves[tree] = rate * pull / (mass + ridge)
        margins += trees.leaves[tree, nodes]
    return trees
