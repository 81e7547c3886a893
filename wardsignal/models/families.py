"""Spark ML model families with a common interface for fitting and scoring."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.functions.sql_text import double_sql
from wardsignal.models.encoding import TrainingSet
from wardsignal.operators.joins import union_all
from wardsignal.operators.model_input import DEFAULT_SEED


class FittedModel(NamedTuple):
    """A fitted model. ``score`` adds the ``probability`` of label 1 to encoded rows."""

    model: Any
    score: Callable[[DataFrame], DataFrame]


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


class ModelFamily(Protocol):
    def fit(self, training: TrainingSet) -> FittedModel: ...


class Hyperplane(NamedTuple):
    """A linear decision function whose positive values favor label 1."""

    weights: np.ndarray
    intercept: float

    def terms(self, features: Sequence[str]) -> list[tuple[str, float]]:
        return [
            *zip(features, self.weights, strict=True),
            ("intercept", self.intercept),
        ]

    def margin_sql(self, values_sql: str) -> str:
        weights_sql = ", ".join(map(double_sql, self.weights))
        products_sql = f"zip_with({values_sql}, array({weights_sql}), (value, weight) -> value * weight)"
        return (
            f"aggregate({products_sql}, {double_sql(self.intercept)}, (a, b) -> a + b)"
        )

    def with_margin(self, encoded_df: DataFrame) -> DataFrame:
        array_df = encoded_df.withColumn("_values", vector_to_array(F.col("features")))
        return array_df.selectExpr(
            *encoded_df.columns, f"{self.margin_sql('_values')} AS margin"
        )

    def fitted(self, slope: float = 1.0, offset: float = 0.0) -> FittedModel:
        """Return a model that adds ``margin`` and uses ``slope * margin + offset`` as log odds."""
        log_odds_sql = f"{double_sql(slope)} * margin + {double_sql(offset)}"
        probability_sql = f"1 / (1 + exp(-({log_odds_sql}))) AS probability"
        return FittedModel(
            self, lambda df: self.with_margin(df).selectExpr("*", probability_sql)
        )


def with_probability(model: Model, encoded_df: DataFrame) -> DataFrame:
    disabled_outputs = {model.rawPredictionCol: "", model.predictionCol: ""}
    scored_df = model.transform(encoded_df, disabled_outputs)
    return scored_df.withColumn("probability", vector_to_array(F.col("probability"))[1])


def fit_constant_model(training: TrainingSet) -> FittedModel:
    """Return a model that always predicts the label of a single-class training set."""
    outputs = {
        "margin": 1.0 if training.cases else -1.0,
        "probability": float(training.cases > 0),
    }
    return FittedModel(
        None, lambda df: df.withColumns({c: F.lit(v) for c, v in outputs.items()})
    )


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression. Scoring also adds a ``margin`` column.

    Minimizes half the squared norm of the weights plus ``c`` times the total log loss.
    """

    c: float = 1.0
    max_iterations: int = 500
    tolerance: float = 1e-8

    def fit(self, training: TrainingSet) -> FittedModel:
        if not training.has_both_labels:
            return fit_constant_model(training)
        hyperplane, iterations = self.solve(training)
        if iterations >= self.max_iterations:
            raise ConvergenceError(
                f"the log loss had not converged after {iterations} iterations"
            )
        return hyperplane.fitted()

    def solve(self, training: TrainingSet) -> tuple[Hyperplane, int]:
        """Fit the model and return its log-odds hyperplane and iteration count."""
        model = LogisticRegression(
            regParam=1 / (self.c * training.size),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(training.vectors)
        hyperplane = Hyperplane(model.coefficients.toArray(), model.intercept)
        return hyperplane, model.summary.totalIterations


@dataclass(frozen=True)
class RandomForest:
    """A random forest on bootstrap samples, grown to Spark's maximum depth by default.

    Deep trees grow with the row count and must all fit in one process, so training uses a seeded
    sample of at most ``max_rows`` rows. Each feature has up to ``max_bins`` - 1 split thresholds.
    Spark also stops growing a branch when none of its sampled features gives a valid split.
    """

    trees: int = 10
    impurity: str = "gini"
    max_depth: int = 30
    min_leaf_rows: int = 1
    max_bins: int = 256
    max_rows: int = 50_000
    seed: int = DEFAULT_SEED

    def fit(self, training: TrainingSet) -> FittedModel:
        model = RandomForestClassifier(
            numTrees=self.trees,
            impurity=self.impurity,
            featureSubsetStrategy="sqrt",
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            cacheNodeIds=True,
            seed=self.seed,
        ).fit(training.at_most(self.max_rows, self.seed))
        return FittedModel(model, lambda df: with_probability(model, df))


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with log loss. Defaults to the risk model's hyperparameters.

    Each feature has up to ``max_bins`` - 1 split thresholds, taken from its quantiles.
    """

    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 3
    min_leaf_rows: int = 2
    subsample: float = 0.75
    split_features: str = "all"
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    def classifier(
        self, estimator_cls: type[GBTClassifier] = GBTClassifier
    ) -> GBTClassifier:
        return estimator_cls(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=self.split_features,
            maxBins=self.max_bins,
            seed=self.seed,
        )

    def fit(self, training: TrainingSet) -> FittedModel:
        model = self.classifier().fit(training.vectors)
        return FittedModel(model, lambda df: with_probability(model, df))


@dataclass(frozen=True)
class BoostedPath:
    """Boosted-tree candidates that differ only in tree count.

    A shorter ensemble is a prefix of a longer one, so only the longest is fitted. Each row is
    scored once per candidate, with its key from ``candidates`` in the ``candidate`` column.
    """

    candidates: Mapping[int, BoostedTrees]

    @property
    def longest(self) -> BoostedTrees:
        return max(self.candidates.values(), key=lambda c: c.trees)

    def fit(self, training: TrainingSet) -> FittedModel:
        full_model, _ = self.longest.fit(training)
        models = {
            candidate_id: _truncate_ensemble(full_model, c.trees)
            for candidate_id, c in self.candidates.items()
        }

        def score(encoded_df: DataFrame) -> DataFrame:
            return union_all(
                with_probability(model, encoded_df).withColumn(
                    "candidate", F.lit(candidate_id)
                )
                for candidate_id, model in models.items()
            )

        return FittedModel(models, score)


def _truncate_ensemble(
    model: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    if count == model.getNumTrees:
        return model
    # The constructor that takes trees and weights is public in Scala, but PySpark does not wrap it.
    java_cls = (
        SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    )
    java_model = model._java_obj
    truncated = java_cls(
        model.uid, java_model.trees()[:count], java_model.treeWeights()[:count]
    )
    return GBTClassificationModel(truncated)
