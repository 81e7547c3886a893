"""Simple, unoptimized reference solvers for validating fitted models."""

import numpy as np


def solve_logistic_regression(
    x: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Return the L2-regularized weights, then the unpenalized intercept, using Newton's method."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ coefs))
        gradient = penalty @ coefs + c * design.T @ (p - labels)
        coefs -= np.linalg.solve(
            penalty + c * (design.T * p * (1 - p)) @ design, gradient
        )
    return coefs


def hinge_objective(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray, bias: float
) -> float:
    return (
        weights @ weights / 2
        + np.maximum(0, 1 - (2 * labels - 1) * (x @ weights + bias)).sum()
    )


def hinge_lower_bound(x: np.ndarray, labels: np.ndarray) -> float:
    """Return a dual lower bound on the hinge objective using sequential minimal optimization."""
    y = 2.0 * labels - 1
    dual_coefs = np.zeros(len(x))
    weights = np.zeros(x.shape[1])
    for _ in range(200_000):
        gradient = y - x @ weights
        max_increase = np.maximum(y, 0) - dual_coefs
        max_decrease = dual_coefs - np.minimum(y, 0)
        i = np.argmax(np.where(max_increase > 0, gradient, -np.inf))
        j = np.argmin(np.where(max_decrease > 0, gradient, np.inf))
        if gradient[i] - gradient[j] < 1e-3:
            break
        direction = x[i] - x[j]
        unclipped_step = (gradient[i] - gradient[j]) / max(direction @ direction, 1e-12)
        step = min(unclipped_step, max_increase[i], max_decrease[j])
        dual_coefs[[i, j]] += step, -step
        weights += step * direction
    return dual_coefs @ y - weights @ weights / 2
