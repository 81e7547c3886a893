"""A Spark ML pipeline for imputation, vector assembly and gradient boosting.

The fitted pipeline contains only built-in Spark stages, so ``PipelineModel.load`` can read it
without this package. It scores unimputed rows, selecting features by column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Imputer, ImputerModel, VectorAssembler
from pyspark.sql import DataFrame

from wardsignal.models.families import BoostedTrees
from wardsignal.operators.impute import compute_column_moments
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.workspace import checkpointed


class MeanImputer(Imputer):
    """A mean imputer that falls back to 0 for all-null columns, on which ``Imputer`` fails."""

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        moments = compute_column_moments(dataset, self.getInputCols())
        means = [stats.mean or 0.0 for stats in moments.values()]
        schema = ", ".join(f"`{name}` double" for name in moments)
        return super()._fit(
            create_local_dataframe(dataset.sparkSession, [means], schema)
        )


class CheckpointingTrees(GBTClassifier):
    """A classifier that trains on checkpointed labels and features, keeping partitions and order.

    Each level of each tree is a Spark job. Truncating the lineage avoids sending the upstream
    stages' plan with every task.
    """

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        return super()._fit(
            checkpointed(dataset.select(self.getLabelCol(), self.getFeaturesCol()))
        )


def build_risk_pipeline(features: Sequence[str], settings: BoostedTrees) -> Pipeline:
    """Build a pipeline from nullable double features and ``label`` to a ``probability`` vector."""
    imputed_cols = [f"_filled_{name}" for name in features]
    classifier = settings.classifier(CheckpointingTrees).setFeaturesCol("_features")
    return Pipeline(
        stages=[
            MeanImputer(inputCols=list(features), outputCols=imputed_cols),
            VectorAssembler(inputCols=imputed_cols, outputCol="_features"),
            classifier.setRawPredictionCol("").setPredictionCol(""),
        ]
    )
