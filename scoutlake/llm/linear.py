"""Logistic regression for small, sparse training sets. Data preparation and scoring run in Spark."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 60
_CONJUGATE_GRADIENT_STEPS = 50


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.shape[0]
        ).astype(float, copy=False)

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return a new matrix with the columns of ``dense`` appended on the right."""
        rows, columns = np.nonzero(dense)
        return SparseMatrix(
            np.append(self.rows, rows),
            np.append(self.columns, columns + self.shape[1]),
            np.append(self.values, dense[rows, columns]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Return the weights that minimize the weighted log loss plus ``l2_penalty / 2`` times their squared L2 norm.

    Targets are probabilities, and ``sample_weights`` may contain zeros. Uses Newton's method with a conjugate
    gradient solver and a backtracking line search that halves the step while it would increase the loss.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return np.sum(
            sample_weights * (np.logaddexp(0, logits) - targets * logits)
        ) + l2_penalty / 2 * np.sum(weights**2)

    features_t, weights = features.transposed(), np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features.times(weights))
        current_loss = compute_loss(weights)
        gradient = (
            features_t.times(sample_weights * (probabilities - targets))
            + l2_penalty * weights
        )
        if np.abs(gradient).max(initial=0) < 1e-4:
            break
        curvature = sample_weights * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: features_t.times(curvature * features.times(v)) + l2_penalty * v,
            gradient,
        )
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    residual_sq = initial_residual_sq = np.sum(residual**2)
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        product = matvec(direction)
        step_size = residual_sq / np.sum(direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        residual_sq, prev_residual_sq = np.sum(residual**2), residual_sq
        if residual_sq < 1e-4 * initial_residual_sq:
            break
        direction = residual + residual_sq / prev_residual_sq * direction
    return solution
