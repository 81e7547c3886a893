"""Logistic regression over a regularization path, with all penalties fitted together.

Fitting them separately with Spark ML takes a hundred data passes each. With a few dozen features,
Newton's method takes about ten passes, and all penalties can share them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.models.encoding import TrainingSet
from wardsignal.models.families import ConvergenceError, FittedModel, Hyperplane

# A fit has converged when the predicted improvement is at most this fraction of its objective.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticPath:
    """``Logistic`` for each c in ``penalties``. Scores each row once per ``candidate`` index."""

    penalties: Sequence[float]
    max_passes: int = 100

    def fit(self, training: TrainingSet) -> FittedModel:
        hyperplanes = self.solve(training)
        margins_sql = ", ".join(
            hyperplane.margin_sql("_values") for hyperplane in hyperplanes
        )

        def score(encoded_df: DataFrame) -> DataFrame:
            return (
                encoded_df.withColumn("_values", vector_to_array(F.col("features")))
                .selectExpr(
                    "*", f"posexplode(array({margins_sql})) AS (candidate, margin)"
                )
                .selectExpr(
                    "* EXCEPT (_values)", "1 / (1 + exp(-margin)) AS probability"
                )
            )

        return FittedModel(hyperplanes, score)

    def solve(self, training: TrainingSet) -> list[Hyperplane]:
        penalty_mask = np.append(np.ones(training.width), 0)
        coefs, steps = np.zeros((2, len(self.penalties), len(penalty_mask)))
        objectives = np.full(len(self.penalties), np.inf)
        unconverged = set(range(len(self.penalties)))
        for _ in range(self.max_passes):
            indexes = sorted(unconverged)
            trial_coefs = (coefs + steps)[indexes]
            for i, coef, sums in zip(
                indexes,
                trial_coefs,
                _compute_log_loss_sums(training, trial_coefs),
                strict=True,
            ):
                [loss], loss_gradient, loss_hessian = np.split(
                    self.penalties[i] * sums, [1, 1 + len(coef)]
                )
                objective = coef**2 @ penalty_mask / 2 + loss
                if objective > objectives[i]:
                    steps[i] /= 2
                    continue
                gradient = penalty_mask * coef + loss_gradient
                hessian = np.diag(penalty_mask) + loss_hessian.reshape(len(coef), -1)
                coefs[i], objectives[i] = coef, objective
                steps[i] = -np.linalg.solve(hessian, gradient)
                if -gradient @ steps[i] <= _TOLERANCE * objective:
                    unconverged.remove(i)
            if not unconverged:
                return [Hyperplane(coef[:-1], float(coef[-1])) for coef in coefs]
        failed_penalties = [self.penalties[i] for i in sorted(unconverged)]
        raise ConvergenceError(
            f"c = {failed_penalties} had not converged after {self.max_passes} passes"
        )


def _compute_log_loss_sums(training: TrainingSet, coefs: np.ndarray) -> np.ndarray:
    """Return the total log loss, gradient and flattened Hessian for each row of ``coefs``."""

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        label_signs = 2 * batch[:, -1:] - 1
        signed_features = np.hstack([batch[:, :-1] * label_signs, label_signs])
        sums = []
        for margins in coefs @ signed_features.T:
            error_prob = (1 - np.tanh(margins / 2)) / 2
            hessian = (
                signed_features.T * (error_prob * (1 - error_prob)) @ signed_features
            )
            sums += [
                [np.logaddexp(0, -margins).sum()],
                -error_prob @ signed_features,
                hessian.ravel(),
            ]
        return np.concatenate(sums)

    return training.sum_of(aggregate_batch).reshape(len(coefs), -1)
