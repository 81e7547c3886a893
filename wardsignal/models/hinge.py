"""A hinge loss solver that needs few passes over the data.

Spark ML's ``LinearSVC`` takes hundreds of passes and can stall well above the optimum on separable
data. This solver applies Newton's method to a hyperbolic smoothing of the hinge, reducing the
smoothing as the fit improves. It stops based on the duality gap, usually within twenty passes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardsignal.models.encoding import TrainingSet
from wardsignal.models.families import ConvergenceError

_STEP_SIZES = 0.5 ** np.arange(20)

# Decay the smoothing width by this factor once the predicted improvement from a Newton step falls
# below _MIN_GAIN times the smoothing error.
_SMOOTHING_DECAY = 0.4
_MIN_GAIN = 0.03

# Stop decaying once the smoothing error is at most this fraction of the allowed error.
_SMOOTHING_SHARE = 0.7


class _PassStats(NamedTuple):
    """Aggregates from one data pass, evaluated at the end of a step and scaled by ``c``."""

    hinge: float
    smoothing_error: float
    smoothed_by_step_size: np.ndarray
    pull: np.ndarray
    pull_per_width: np.ndarray
    curvature: np.ndarray


def minimize_hinge(
    training: TrainingSet, c: float, tolerance: float, max_passes: int
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize ``||weights||^2 / 2 + c * hinge loss``.

    Raises ``ConvergenceError`` if the objective is not within a relative ``tolerance`` of its
    minimum after ``max_passes``.
    """
    penalty_mask = np.append(np.ones(training.width), 0)
    coefs = step = np.zeros(len(penalty_mask))
    smoothing = 1.0
    for _ in range(max_passes):
        stats = _compute_pass_stats(training, c, coefs, step, smoothing)
        trial_coefs = coefs + np.outer(_STEP_SIZES, step)
        best_idx = (
            np.argmin(trial_coefs**2 @ penalty_mask / 2 + stats.smoothed_by_step_size)
            if step.any()
            else 0
        )
        coefs, step = trial_coefs[best_idx], np.zeros(len(coefs))
        if best_idx > 0:
            # The stats apply to the full step, which overshot, so recompute them.
            continue

        gradient = penalty_mask * coefs - stats.pull
        allowed_error = tolerance * (coefs**2 @ penalty_mask / 2 + stats.hinge)
        optimization_error = gradient**2 @ penalty_mask / 2 + abs(gradient[-1]) * (
            abs(coefs[-1]) + 1
        )
        if stats.smoothing_error + optimization_error <= allowed_error:
            return coefs[:-1], float(coefs[-1])
        hessian = np.diag(penalty_mask) + stats.curvature
        step = -np.linalg.solve(hessian, gradient)
        if stats.smoothing_error > max(
            -gradient @ step / _MIN_GAIN, _SMOOTHING_SHARE * allowed_error
        ):
            # Correct the step for the shift in the optimum caused by reducing the smoothing.
            step += np.linalg.solve(
                hessian, stats.pull_per_width * smoothing * (_SMOOTHING_DECAY - 1)
            )
            smoothing *= _SMOOTHING_DECAY
    raise ConvergenceError(
        f"the hinge loss had not converged after {max_passes} passes"
    )


def _compute_pass_stats(
    training: TrainingSet,
    c: float,
    coefs: np.ndarray,
    step: np.ndarray,
    smoothing: float,
) -> _PassStats:
    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        label_signs = 2 * batch[:, -1:] - 1
        signed_features = np.hstack([batch[:, :-1] * label_signs, label_signs])
        slacks = (
            1 - signed_features @ coefs - np.outer(_STEP_SIZES, signed_features @ step)
        )
        norms = np.hypot(slacks, smoothing)
        slack, norm = slacks[0], norms[0]
        hinge_loss = np.maximum(slack, 0).sum()
        derivative = (1 + slack / norm) / 2
        return np.concatenate(
            [
                [hinge_loss, hinge_loss - derivative @ slack],
                (slacks + norms).sum(axis=1) / 2,
                derivative @ signed_features,
                -slack * smoothing / (2 * norm**3) @ signed_features,
                (
                    signed_features.T * (smoothing**2 / (2 * norm**3)) @ signed_features
                ).ravel(),
            ]
        )

    scalars, smoothed_losses, derivative_sums = np.split(
        c * training.sum_of(aggregate_batch), [2, 2 + len(_STEP_SIZES)]
    )
    neg_gradient, neg_gradient_per_width, *hessian_rows = derivative_sums.reshape(
        -1, len(coefs)
    )
    return _PassStats(
        *scalars,
        smoothed_losses,
        neg_gradient,
        neg_gradient_per_width,
        np.array(hessian_rows),
    )
