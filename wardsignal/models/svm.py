"""Support vector classifiers (linear, RBF and cubic) that scale linearly with the row count."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsignal.functions.values import seeded_uniform
from wardsignal.models.encoding import TrainingSet
from wardsignal.models.families import (
    FittedModel,
    Hyperplane,
    Logistic,
    fit_constant_model,
)
from wardsignal.models.hinge import minimize_hinge
from wardsignal.models.sums import CELLS_PER_BATCH
from wardsignal.operators.model_input import DEFAULT_SEED
from wardsignal.sources.workspace import checkpointed

Kernel = Callable[[np.ndarray, np.ndarray], np.ndarray]
FeatureMap = Callable[[np.ndarray], np.ndarray]

# Light regularization keeps the coefficients finite when the margins perfectly separate the labels.
_PLATT_CALIBRATOR = Logistic(c=10.0, tolerance=1e-6)


@dataclass(frozen=True)
class LinearSvm:
    """Linear SVM that minimizes half the squared weight norm plus ``c`` times the total hinge loss.

    Scoring adds a ``margin`` column. Probabilities come from Platt scaling (Platt 1999), which
    fits a non-decreasing sigmoid to the training margins.
    """

    c: float = 1.0
    tolerance: float = 0.005
    max_passes: int = 100

    def fit(self, training: TrainingSet) -> FittedModel:
        if not training.has_both_labels:
            return fit_constant_model(training)
        return _apply_platt_scaling(self.solve(training), training)

    def solve(self, training: TrainingSet) -> Hyperplane:
        return Hyperplane(
            *minimize_hinge(training, self.c, self.tolerance, self.max_passes)
        )


def _apply_platt_scaling(hyperplane: Hyperplane, training: TrainingSet) -> FittedModel:
    margins = hyperplane.with_margin(training.vectors).select(
        "label", array_to_vector(F.array("margin")).alias("features")
    )
    sigmoid, _ = _PLATT_CALIBRATOR.solve(replace(training, vectors=margins, width=1))
    return hyperplane.fitted(max(sigmoid.weights[0], 0.0), sigmoid.intercept)


@dataclass(frozen=True)
class _MappedTrainingSet(TrainingSet):
    """Training set whose ``width`` features are recomputed by the feature map ``lift`` each pass."""

    lift: FeatureMap

    def sum_of(self, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        feature_map = self.lift
        batch_size = _rows_per_batch(self.width)

        def measure_mapped(rows: np.ndarray) -> np.ndarray:
            batches = (
                rows[i : i + batch_size] for i in range(0, len(rows), batch_size)
            )
            return sum(
                measure(np.hstack([feature_map(b[:, :-1]), b[:, -1:]])) for b in batches
            )

        return super().sum_of(measure_mapped)


@dataclass(frozen=True)
class KernelSvm:
    """Kernel SVM, trained as a linear SVM on kernel values against randomly sampled landmark rows.

    An exact solver needs the full pairwise kernel matrix. This uses the Nystroem approximation
    (Williams and Seeger 2001), which is exact when the row count does not exceed ``landmarks``.

    Kernel features are much wider than the input, so they are computed on the fly in small
    batches and are never persisted or transferred between Spark and Python.
    """

    kernel: str = "rbf"
    c: float = 1.0
    landmarks: int = 400
    seed: int = DEFAULT_SEED

    def fit(self, training: TrainingSet) -> FittedModel:
        kernel = get_kernel(self.kernel)
        if not training.has_both_labels:
            return fit_constant_model(training)
        sample_key = seeded_uniform("anchor_id", self.seed, "landmark")
        sample = (
            training.vectors.orderBy(sample_key, "anchor_id")
            .limit(self.landmarks)
            .collect()
        )
        landmarks = np.array([row.features.toArray() for row in sample])
        fields = vars(training) | {
            "width": len(landmarks),
            "lift": _build_nystroem_map(kernel, landmarks),
        }
        hyperplane = LinearSvm(self.c).solve(_MappedTrainingSet(**fields))

        projection = kernel_features(kernel, landmarks, along=hyperplane.weights)
        projected = checkpointed(training.vectors.withColumn("features", projection))
        hyperplane_1d = Hyperplane(np.ones(1), hyperplane.intercept)
        model = _apply_platt_scaling(
            hyperplane_1d, replace(training, vectors=projected, width=1)
        )

        def score(vectors: DataFrame) -> DataFrame:
            return model.score(vectors.withColumn("features", projection))

        return FittedModel(hyperplane, score)


def get_kernel(name: str) -> Kernel:
    """Return the named pairwise kernel function, with gamma set to 1 / number of features."""

    def rbf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        squared_distances = (
            (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)
        )
        return np.exp(-np.maximum(squared_distances, 0) / a.shape[1])

    def cubic(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        products = a @ b.T / a.shape[1]
        return products * products * products

    kernels = {"rbf": rbf, "cubic": cubic}
    if name not in kernels:
        raise ValueError(f"kernel must be one of {list(kernels)}")
    return kernels[name]


def kernel_features(
    kernel: Kernel, landmarks: np.ndarray, along: np.ndarray | None = None
) -> Column:
    """Map the ``features`` column to vectors whose dot products approximate the kernel.

    If ``along`` is given, each vector is reduced to one element: its dot product with ``along``.
    """
    feature_map = _build_nystroem_map(kernel, landmarks)
    batch_size = _rows_per_batch(len(landmarks))
    width = len(landmarks) if along is None else 1

    @F.arrow_udf("array<double>")
    def project(rows: pa.Array) -> pa.Array:
        inputs = rows.flatten().to_numpy().reshape(len(rows), landmarks.shape[1])
        mapped = np.empty((len(rows), width))
        for i in range(0, len(rows), batch_size):
            batch = feature_map(inputs[i : i + batch_size])
            mapped[i : i + batch_size] = (
                batch if along is None else (batch * along).sum(axis=1)[:, None]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * width, mapped.ravel()
        )

    return array_to_vector(project(vector_to_array(F.col("features"))))


def _build_nystroem_map(kernel: Kernel, landmarks: np.ndarray) -> FeatureMap:
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks, landmarks))
    above_cutoff = eigenvalues > max(eigenvalues[-1], 0) * 1e-10
    whitening = eigenvectors / np.sqrt(np.where(above_cutoff, eigenvalues, np.inf))
    return lambda rows: kernel(rows, landmarks) @ whitening


def _rows_per_batch(width: int) -> int:
    return max(CELLS_PER_BATCH // width, 1)
