"""Linear classifiers trained on a bounded sample of sparse rows."""

from collections import deque
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    penalties: np.ndarray,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Fit logistic regression to target probabilities with a per-column L2 penalty, running L-BFGS to convergence."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.times(weights)
        gradient_terms = (sigmoid(margins) - targets)[features.rows] * features.values
        loss = (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalties @ weights**2 / 2
        return (
            loss,
            np.bincount(features.columns, gradient_terms, len(weights))
            + penalties * weights,
        )

    weights, history = np.zeros(len(penalties)), deque(maxlen=10)
    loss, gradient = objective(weights)
    while True:
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= tolerance * max(loss, 1):
            return weights + step
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction


def fit_hinge(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Fit a linear SVM on `(columns, values)` rows with labels -1 and 1. Columns must be unique within a row.

    Uses dual coordinate descent (Hsieh et al., 2008): each step solves for one row's multiplier in `[0, cost]` and
    updates the weights. Rows whose multiplier stays at a bound leave the active set until the rest converge
    (shrinking). Training stops when a full pass finds no projected gradient above `tolerance`.
    """
    weights = np.zeros(n_features)
    multipliers = [0.0] * len(rows)
    squared_norms = [float(values @ values) for _, values in rows]
    nonzero_rows = [
        row for row, squared_norm in enumerate(squared_norms) if squared_norm
    ]
    rng = np.random.default_rng(0)
    active_rows = nonzero_rows
    while True:
        max_gradient, updated_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            columns, values = rows[row]
            gradient = labels[row] * (weights[columns] @ values) - 1
            new_multiplier = min(
                max(multipliers[row] - gradient / squared_norms[row], 0.0), cost
            )
            if new_multiplier != multipliers[row]:
                weights[columns] += (
                    (new_multiplier - multipliers[row]) * labels[row] * values
                )
                multipliers[row], max_gradient = new_multiplier, max(
                    max_gradient, abs(gradient)
                )
                updated_rows.append(row)
        if max_gradient <= tolerance and active_rows is nonzero_rows:
            return weights
        active_rows = nonzero_rows if max_gradient <= tolerance else updated_rows
