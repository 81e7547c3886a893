"""Calibrate the risk model's raw probability, only a ranking score, to the observed call rate."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.functions.values import seeded_uniform
from wardsignal.models.risk_model import RiskModel
from wardsignal.sources import files, outputs
from wardsignal.sources.workspace import stage

_RAW_COLUMN = "model_probability_of_rrt"
_CALIBRATED_COLUMN = "calibrated_probability"
_LEVELS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing calibration ``curve`` for one model; the curve is None if fit on no rows."""

    model_id: str
    curve: IsotonicRegressionModel | None

    @classmethod
    def fit(cls, scored: DataFrame, model_id: str) -> Calibration:
        """Fit an isotonic regression that minimizes the squared error against ``label``.

        The curve is linear between observed probabilities and constant outside their range. Rows
        are first aggregated into one weighted point per distinct probability. Spark ML then pools
        ranges of points in parallel, and only the pool boundaries are collected to the driver.
        """
        aggregated = stage(
            scored.groupBy(_RAW_COLUMN).agg(F.avg("label").alias("label"), F.count("*"))
        )
        num_points = aggregated.count()
        if num_points == 0:
            return cls(model_id, None)
        regression = IsotonicRegression(
            featuresCol=_RAW_COLUMN, weightCol="n", predictionCol=_CALIBRATED_COLUMN
        )
        points = aggregated.toDF(_RAW_COLUMN, "label", "n").repartition(
            math.ceil(num_points / _LEVELS_PER_TASK)
        )
        return cls(model_id, regression.fit(points))

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add ``calibrated_probability``, which is null if there is no curve."""
        if self.curve is None:
            return scored.withColumn(_CALIBRATED_COLUMN, F.lit(None).cast("double"))
        return self.curve.transform(scored)

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically replace the calibration at ``path``, keeping the previous one on failure."""
        if files.list_dir(spark, path) and outputs.read_metadata(spark, path) is None:
            raise FileExistsError(f"will not replace {path}: it holds no saved mapping")
        metadata = {"model_id": self.model_id, "has_curve": self.curve is not None}
        with outputs.replacing(spark, path, metadata) as staging_dir:
            if self.curve is not None:
                self.curve.save(staging_dir)

    @classmethod
    def load(cls, spark: SparkSession, path: str, model_id: str) -> Calibration:
        """Load the calibration at ``path``, validating that it belongs to ``model_id``."""
        metadata = outputs.read_metadata(spark, path)
        if metadata is None:
            raise FileNotFoundError(f"there is no saved mapping at {path}")
        if metadata["model_id"] != model_id:
            raise ValueError(f"the mapping at {path} belongs to another model")
        read_path = outputs.resolve_read_path(spark, path)
        return cls(
            model_id,
            IsotonicRegressionModel.load(read_path) if metadata["has_curve"] else None,
        )


def with_calibration_split(rows: DataFrame, model: RiskModel, seed: int) -> DataFrame:
    """Add each stay's ``part``: train, or the calibration or test half of the model's holdout."""
    is_calibration = seeded_uniform("encntr_id", seed, "calibration") < 0.5
    split = (
        F.when(~F.col("is_test"), "train")
        .when(is_calibration, "calibration")
        .otherwise("test")
    )
    return model.with_split(rows).withColumn("part", split).drop("is_test")


def brier_scores(calibrated: DataFrame) -> DataFrame:
    """Return one row with the Brier score (mean squared error) before and after calibration."""
    return calibrated.selectExpr(
        "count(*) AS hours",
        f"avg(pow({_RAW_COLUMN} - label, 2)) AS brier_before",
        f"avg(pow({_CALIBRATED_COLUMN} - label, 2)) AS brier_after",
    )


def reliability_table(calibrated: DataFrame) -> DataFrame:
    """Return the mean calibrated probability and fraction of pre-call hours for each ``score``."""
    return calibrated.groupBy("score").agg(
        F.count("*").alias("hours"),
        F.avg(_CALIBRATED_COLUMN).alias("mean_calibrated_probability"),
        F.avg("label").alias("call_share"),
    )
