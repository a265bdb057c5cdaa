"""Logistic regression on a bounded sample, with a few dense features or many sparse ones."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the negative log likelihood of each label."""
    return np.logaddexp(0, margins) - labels * margins


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights with damped Newton steps. ``ridge`` keeps them finite on separable data."""
    design_matrix = np.column_stack((np.ones(len(labels)), features))
    weights = np.zeros(design_matrix.shape[1])

    def compute_loss(trial_weights: np.ndarray) -> float:
        return (
            log_loss(design_matrix @ trial_weights, labels).sum()
            + ridge * trial_weights @ trial_weights / 2
        )

    for _ in range(50):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities) - ridge * weights
        )
        if np.abs(step).max() < 1e-5:
            break
        weights = min(
            (weights + step * step_size for step_size in (1, 1 / 2, 1 / 8, 1 / 64)),
            key=compute_loss,
        )
    return float(weights[0]), weights[1:]


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum. The first weight is the intercept."""
        return weights[0] + np.bincount(
            self.rows, self.values * weights[1:][self.columns], self.shape[0]
        )

    def totals(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the sum of ``row_weights``, followed by its dot product with each column raised to ``power``."""
        return np.append(
            row_weights.sum(),
            np.bincount(
                self.columns, self.values**power * row_weights[self.rows], self.shape[1]
            ),
        )

    def where(self, column_mask: np.ndarray) -> "SparseMatrix":
        """Select the columns where ``column_mask`` is true."""
        entry_mask = column_mask[self.columns]
        columns = (np.cumsum(column_mask) - 1)[self.columns[entry_mask]]
        return SparseMatrix(
            self.rows[entry_mask],
            columns,
            self.values[entry_mask],
            (self.shape[0], int(column_mask.sum())),
        )

    def beside(self, other: "SparseMatrix") -> "SparseMatrix":
        """Stack this matrix and ``other`` horizontally."""
        return SparseMatrix(
            np.append(self.rows, other.rows),
            np.append(self.columns, other.columns + self.shape[1]),
            np.append(self.values, other.values),
            (self.shape[0], self.shape[1] + other.shape[1]),
        )


def _newton_step(
    features: SparseMatrix, variances: np.ndarray, gradient: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for the Newton step with preconditioned conjugate gradients, which avoids building the Hessian."""
    diagonal = features.totals(variances, power=2) + ridge
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient / diagonal
    error = residual @ direction
    tolerance = max(1e-6 * error, 1e-20)
    while error > tolerance:
        hessian_product = (
            features.totals(variances * features.margins(direction)) + ridge * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return step


def fit_sparse_logistic(
    features: SparseMatrix, labels: np.ndarray, ridge: float, weights: np.ndarray
) -> np.ndarray:
    """Fit like ``fit_logistic``, warm-starting from ``weights``. The intercept comes first in the input and result."""

    def compute_loss(trial_weights: np.ndarray) -> float:
        return (
            log_loss(features.margins(trial_weights), labels).sum()
            + ridge * trial_weights @ trial_weights / 2
        )

    best_loss = compute_loss(weights)
    while True:
        probabilities = sigmoid(features.margins(weights))
        gradient = features.totals(labels - probabilities) - ridge * weights
        step = _newton_step(
            features, probabilities * (1 - probabilities), gradient, ridge
        )
        while (exceeds_tolerance := np.abs(step).max() >= 1e-5) and (
            trial_loss := compute_loss(weights + step)
        ) >= best_loss:
            step = step / 2
        if not exceeds_tolerance:
            return weights
        weights, best_loss = weights + step, trial_loss
