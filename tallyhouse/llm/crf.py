"""A linear-chain conditional random field (CRF) for sequences of items with named binary features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Items = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCrf:
    """Emission (feature x label) and transition weights. The last transition row holds the start weights."""

    feature_numbers: dict[str, int]
    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, items: Items) -> np.ndarray:
        """Return the emission score for each item and label. Unknown features are ignored."""
        indicators = np.zeros((len(items), len(self.emissions) + 1), np.float32)
        for row, features in zip(indicators, items):
            row[[self.feature_numbers.get(feature, -1) for feature in features]] = 1
        return indicators[:, :-1] @ self.emissions

    def decode(self, items: Items) -> list[int]:
        """Return the most likely label sequence using the Viterbi algorithm."""
        if not items:
            return []
        scores = self.scores(items)
        best_scores = self.transitions[-1] + scores[0]
        backpointers = []
        for score in scores[1:]:
            path_scores = best_scores[:, None] + self.transitions[:-1]
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + score
        labels = [int(best_scores.argmax())]
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


def expected_counts(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute label marginals and expected transition counts with the scaled forward-backward algorithm.

    ``scores`` is indexed by position, sequence and label. ``mask`` is false at padded positions.
    """

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    factors = np.exp(scores - scores.max(axis=2, keepdims=True))
    transition_factors = np.exp(transitions)
    forward = np.empty_like(factors)
    backward = np.ones_like(factors)
    counts = np.zeros_like(transition_factors)
    forward[0] = normalize(transition_factors[-1] * factors[0])
    for position in range(1, len(factors)):
        forward[position] = normalize(
            forward[position - 1] @ transition_factors[:-1] * factors[position]
        )
    for position in range(len(factors) - 1, 0, -1):
        active = mask[position]
        weighted_beta = (factors[position] * backward[position])[active]
        prev_alpha = forward[position - 1, active]
        prev_beta = weighted_beta @ transition_factors[:-1].T
        counts[:-1] += (
            (prev_alpha / (prev_alpha * prev_beta).sum(axis=1, keepdims=True)).T
            @ weighted_beta
            * transition_factors[:-1]
        )
        backward[position - 1, active] = normalize(prev_beta)
    marginals = normalize(forward * backward)
    counts[-1] = marginals[0].sum(axis=0)
    return marginals, counts


def fit_chain_crf(
    sequences: Sequence[Items],
    labels: Sequence[Sequence[int]],
    n_labels: int,
    steps: int = 100,
    l2: float = 0.5,
) -> ChainCrf:
    """Fit a CRF to non-empty labelled sequences, maximizing the L2-regularized conditional likelihood with Adam."""
    feature_names = sorted(
        {feature for sequence in sequences for item in sequence for feature in item}
    )
    feature_index = {name: index for index, name in enumerate(feature_names)}
    lengths = np.array([len(sequence) for sequence in sequences])
    mask = np.arange(lengths.max()) < lengths[:, None]
    design_matrix = np.zeros((lengths.sum(), len(feature_names)), np.float32)
    for row, item in zip(
        design_matrix, (item for sequence in sequences for item in sequence)
    ):
        row[[feature_index[feature] for feature in item]] = 1
    one_hot_labels = np.eye(n_labels, dtype=np.float32)[np.concatenate(labels)]
    observed_transitions = np.zeros((n_labels + 1, n_labels))
    for sequence in labels:
        np.add.at(observed_transitions, ([n_labels, *sequence[:-1]], sequence), 1)

    weights = np.zeros((len(feature_names) + n_labels + 1, n_labels))
    emissions = weights[: len(feature_names)]
    transitions = weights[len(feature_names) :]
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    scores = np.zeros((*mask.shape, n_labels))
    for step in range(1, steps + 1):
        scores[mask] = design_matrix @ emissions.astype(np.float32)
        marginals, expected_transitions = expected_counts(
            scores.swapaxes(0, 1), mask.T, transitions
        )
        residuals = one_hot_labels - marginals.swapaxes(0, 1)[mask].astype(np.float32)
        gradient = (
            np.vstack(
                (
                    design_matrix.T @ residuals,
                    observed_transitions - expected_transitions,
                )
            )
            - l2 * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights += (
            0.2
            * (1 - step / (steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return ChainCrf(feature_index, emissions, transitions)
