"""Fit logistic regression on a bounded sample of sparse rows with a truncated Newton method."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MAX_NEWTON_STEPS = 50
MAX_INNER_STEPS = 50
# Stop when the gradient norm falls to this fraction of its initial value.
TOLERANCE = 1e-5
INNER_TOLERANCE = 0.1


def fit_sparse_logistic(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return weights and intercept minimising total log loss plus ``penalty / 2 * ||weights||^2``.

    Features are given in sparse coordinate (COO) format. The intercept is not penalised.
    """
    penalties = np.append(np.full(n_features, penalty), 1e-9)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_indices, values * weights[col_indices], len(labels))
            + weights[-1]
        )

    def sum_by_feature(
        row_weights: np.ndarray, entries: np.ndarray = values
    ) -> np.ndarray:
        return np.append(
            np.bincount(col_indices, entries * row_weights[row_indices], n_features),
            row_weights.sum(),
        )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * compute_margins(weights)).sum()
            + penalties @ weights**2 / 2
        )

    def compute_newton_step(p: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        curvature = p * (1 - p)
        hessian_diagonal = sum_by_feature(curvature, values**2) + penalties
        return _solve_conjugate_gradient(
            lambda v: sum_by_feature(curvature * compute_margins(v)) + penalties * v,
            hessian_diagonal,
            gradient,
        )

    weights, gradient_tolerance = np.zeros(n_features + 1), TOLERANCE * np.linalg.norm(
        sum_by_feature(0.5 - labels)
    )
    for _ in range(MAX_NEWTON_STEPS):
        p = sigmoid(compute_margins(weights))
        gradient = sum_by_feature(p - labels) + penalties * weights
        if np.linalg.norm(gradient) <= gradient_tolerance:
            break
        step = compute_newton_step(p, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights[:-1], float(weights[-1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` with the preconditioned conjugate gradient method."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(MAX_INNER_STEPS):
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        if norm_sq <= INNER_TOLERANCE**2 * initial_norm_sq:
            break
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution
