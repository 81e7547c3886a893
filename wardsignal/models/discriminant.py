"""Linear discriminant analysis from moments aggregated in Spark."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from wardsignal.models.encoding import TrainingSet
from wardsignal.models.families import FittedModel, Hyperplane, fit_constant_model

# Variances below this fraction of the largest variance are treated as zero.
_MIN_VARIANCE = 1e-10


@dataclass(frozen=True)
class LinearDiscriminant:
    """A binary Gaussian classifier with pooled covariance. Adds ``margin`` and ``shrinkage``.

    With ``shrink``, the covariance is shrunk toward its diagonal using the shrinkage intensity of
    Ledoit and Wolf (2004).
    """

    shrink: bool = False

    def fit(self, training: TrainingSet) -> FittedModel:
        if training.has_both_labels:
            hyperplane, shrinkage = self._solve(training)
            model, score = hyperplane.fitted()
        else:
            (model, score), shrinkage = fit_constant_model(training), 0.0
        return FittedModel(
            model, lambda rows: score(rows).withColumn("shrinkage", F.lit(shrinkage))
        )

    def _solve(self, training: TrainingSet) -> tuple[Hyperplane, float]:
        def sum_by_class(batch: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [(batch[:, -1] == label) @ batch[:, :-1] for label in (0, 1)]
            )

        class_counts = np.array([training.size - training.cases, training.cases])
        means = training.sum_of(sum_by_class).reshape(2, -1) / class_counts[:, None]

        def sum_residual_products(batch: np.ndarray) -> np.ndarray:
            residuals = batch[:, :-1] - means[batch[:, -1].astype(int)]
            return np.concatenate(
                [(x.T @ x).ravel() for x in (residuals, residuals**2)]
            )

        products = training.sum_of(sum_residual_products).reshape(2, training.width, -1)
        covariance, fourth_moments = products / training.size
        shrinkage = (
            ledoit_wolf_shrinkage(covariance, fourth_moments, training.size)
            if self.shrink
            else 0.0
        )
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(
            np.diag(covariance)
        )
        weights = np.linalg.pinv(covariance, _MIN_VARIANCE, hermitian=True) @ (
            means[1] - means[0]
        )
        intercept = math.log(class_counts[1] / class_counts[0]) - weights @ means.mean(
            axis=0
        )
        return Hyperplane(weights, intercept), shrinkage


def ledoit_wolf_shrinkage(
    covariance: np.ndarray, fourth_moments: np.ndarray, num_rows: int
) -> float:
    """Return the ratio of the correlations' sampling error to their distance from zero, at most 1.

    ``fourth_moments`` holds the mean squares of the residual products that ``covariance`` averages.
    """
    variances = np.diag(covariance)
    non_constant = np.flatnonzero(variances > variances.max() * _MIN_VARIANCE)
    indices = np.ix_(non_constant, non_constant)
    scale = np.outer(variances[non_constant], variances[non_constant])
    correlations = covariance[indices] / np.sqrt(scale)
    distance = ((correlations - np.eye(len(non_constant))) ** 2).sum()
    error = (fourth_moments[indices] / scale - correlations**2).sum() / num_rows
    return float(np.clip(error / distance, 0, 1)) if distance > 0 else 0.0
