"""Logistic regression on a bounded sample, penalizing the score changes caused by given edits."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_NEWTON_STEPS = 100
_MAX_CONJUGATE_STEPS = 50


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def column_sums(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the row-weighted sum of each column, after raising its entries to ``power``."""
        return np.bincount(
            self.columns, self.values**power * weights[self.rows], self.shape[1]
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system by preconditioned conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    initial_rho = rho = residual @ direction
    for _ in range(_MAX_CONJUGATE_STEPS):
        if rho <= 1e-3 * initial_rho:
            break
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        previous_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / previous_rho * direction
    return solution


def fit(
    examples: SparseRows, labels: np.ndarray, edits: SparseRows, ridge: float
) -> np.ndarray:
    """Fit ``w`` to minimize ``log loss + (|edits w|^2 + ridge |w|^2) / 2`` with Newton's method."""

    def objective(weights: np.ndarray) -> float:
        logits = examples.times(weights)
        logit_deltas = edits.times(weights)
        penalty = (logit_deltas @ logit_deltas + ridge * weights @ weights) / 2
        return np.logaddexp(0, logits).sum() - labels @ logits + penalty

    def penalty_matvec(vector: np.ndarray) -> np.ndarray:
        return edits.column_sums(edits.times(vector)) + ridge * vector

    def compute_newton_step(weights: np.ndarray) -> tuple[np.ndarray, float]:
        probabilities = (1 + np.tanh(examples.times(weights) / 2)) / 2
        curvature = probabilities * (1 - probabilities)
        gradient = examples.column_sums(probabilities - labels) + penalty_matvec(
            weights
        )
        step = _solve_conjugate_gradient(
            lambda x: examples.column_sums(curvature * examples.times(x))
            + penalty_matvec(x),
            examples.column_sums(curvature, 2) + penalty_diagonal,
            gradient,
        )
        return step, gradient @ step

    penalty_diagonal = edits.column_sums(np.ones(edits.shape[0]), 2) + ridge
    weights = np.zeros(examples.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        step, expected_decrease = compute_newton_step(weights)
        loss = objective(weights)
        if expected_decrease <= 1e-6 * (1 + loss):
            break
        while objective(weights - step) > loss - 1e-4 * expected_decrease:
            step, expected_decrease = step / 2, expected_decrease / 2
        weights -= step
    return weights
