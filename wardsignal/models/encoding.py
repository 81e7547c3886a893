"""Encode feature columns as vectors, using statistics from the training data only."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.functions.sql_text import double_sql
from wardsignal.functions.values import seeded_uniform
from wardsignal.models.sums import sum_over_rows
from wardsignal.operators.impute import (
    Moments,
    compute_column_moments,
    standard_score_sql,
)
from wardsignal.sources.workspace import checkpointed

# Fitting takes hundreds of passes, so tasks should amortize scheduling overhead yet fit in memory.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class FeatureEncoder:
    """Selects features by name, imputes nulls with training means and optionally standardizes."""

    moments: Mapping[str, Moments]
    scaled: bool = False

    def values(self) -> Column:
        """Return the encoded features as an array column."""
        feature_exprs = (
            (
                standard_score_sql(name, stats)
                if self.scaled
                else fill_null_sql(name, stats.mean or 0.0)
            )
            for name, stats in self.moments.items()
        )
        return F.expr(f"array({', '.join(feature_exprs)})")

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the vector column ``features``."""
        metadata = {"ml_attr": {"num_attrs": len(self.moments)}}
        return rows.select(
            "*", array_to_vector(self.values()).alias("features", metadata=metadata)
        )


def fill_null_sql(column: str, fill_value: float) -> str:
    return f"coalesce(double(`{column}`), {double_sql(fill_value)})"


def binary_label() -> Column:
    """Return ``label`` with Spark ML metadata declaring two classes, even if only one occurs."""
    return F.col("label").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training rows, with ``anchor_id``, ``label`` and ``features``, and their counts."""

    encoder: FeatureEncoder
    vectors: DataFrame
    size: int
    cases: int
    width: int

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.cases < self.size

    def sum_of(self, batch_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``batch_fn`` over batch matrices in one pass. The label is the last column."""
        values = F.array_append(
            vector_to_array(F.col("features")), F.col("label").cast("double")
        )
        return sum_over_rows(self.vectors, values, batch_fn)

    def at_most(self, rows: int, seed: int) -> DataFrame:
        """Return the vectors, or a seeded sample of size ``rows`` if there are more."""
        if self.size <= rows:
            return self.vectors
        sample_key = seeded_uniform("anchor_id", seed, "fit")
        return sort_and_checkpoint(
            self.vectors.orderBy(sample_key, "anchor_id").limit(rows), rows
        )


def training_set(
    rows: DataFrame, features: Sequence[str], *, scaled: bool = False
) -> TrainingSet:
    """Fit the encoder on staged ``rows`` and checkpoint the vectors for iterative training."""
    size, num_positives = rows.selectExpr("count(*)", "count_if(label = 1)").first()
    encoder = FeatureEncoder(compute_column_moments(rows, features), scaled)
    vectors = sort_and_checkpoint(
        encoder.encode(rows).select("anchor_id", binary_label(), "features"), size
    )
    return TrainingSet(encoder, vectors, size, num_positives, len(features))


def sort_and_checkpoint(vectors: DataFrame, size: int) -> DataFrame:
    """Repartition and sort the rows deterministically, then checkpoint them.

    Spark ML subsamples by row position, so a fixed order makes the model reproducible for a given
    seed, even after executor loss.
    """
    num_partitions = training_task_count(vectors.sparkSession, size)
    return checkpointed(
        vectors.repartition(num_partitions, "anchor_id").sortWithinPartitions(
            "anchor_id"
        )
    )


def training_task_count(spark: SparkSession, size: int) -> int:
    """Return the number of tasks to use for each training pass over ``size`` rows."""
    return max(
        min(
            math.ceil(size / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
        ),
        math.ceil(size / _MAX_ROWS_PER_TASK),
        1,
    )
