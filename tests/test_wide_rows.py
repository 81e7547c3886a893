"""Wide rows are passed to NumPy in small batches to limit the memory used by array copies."""

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from wardsignal.models.sums import sum_over_rows
from wardsignal.models.svm import kernel_features


def test_all_wide_rows_are_summed_in_small_batches(spark):
    def summarize_batch(matrix):
        return np.array([matrix.sum(), matrix.nbytes > 4e6])

    sums = sum_over_rows(
        spark.range(0, 5000, 1, 1), F.array_repeat(F.lit(1.0), 400), summarize_batch
    )
    assert sums.tolist() == [5000 * 400, 0]


def test_kernel_is_computed_in_small_batches(spark):
    def equality_kernel(a, b):
        if len(a) * len(b) > 500_000:
            raise MemoryError
        return (a == b.T).astype(float)

    df = spark.range(0, 5000, 1, 1).withColumn(
        "features", array_to_vector(F.array("id"))
    )
    mapped_features = vector_to_array(
        kernel_features(equality_kernel, np.arange(0.0, 4000, 10)[:, None])
    )
    squared_norm = F.aggregate(mapped_features, F.lit(0.0), lambda acc, x: acc + x * x)
    actual = dict(df.select("id", squared_norm).collect())
    assert actual == {
        row_id: float(row_id < 4000 and row_id % 10 == 0) for row_id in range(5000)
    }
