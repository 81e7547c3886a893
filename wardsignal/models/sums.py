"""Distributed NumPy operations on row batches. Several models need only these sums to train."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELLS_PER_CHUNK = 4096

# Caps memory use: Spark limits batches by row count, not width, and NumPy makes several copies.
CELLS_PER_BATCH = 400_000


def sum_over_rows(
    rows: DataFrame, values: Column, measure: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``measure`` over batches of the array column ``values``, each passed as a matrix.

    ``measure`` must return a flat, fixed-length array. Each partition emits one partial sum, split
    into chunks so that the final aggregation also runs in parallel. ``measure`` is serialized to
    the executors by value, so it should be a local function that depends only on NumPy.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            b[0].flatten().to_numpy().reshape(len(b), -1) for b in batches if len(b)
        )
        blocks = (
            p
            for m in matrices
            for p in np.array_split(m, math.ceil(m.size / CELLS_PER_BATCH))
        )
        total = sum(map(measure, blocks))
        if np.ndim(total):
            starts = range(0, len(total), _CELLS_PER_CHUNK)
            chunks = [
                total[start : start + _CELLS_PER_CHUNK].astype(float)
                for start in starts
            ]
            yield pa.record_batch({"start": list(starts), "cells": chunks})

    chunks = (
        rows.select(values.alias("values"))
        .mapInArrow(sum_partition, "start long, cells array<double>")
        .groupBy("start")
        .agg(Summarizer.sum(array_to_vector(F.col("cells"))).alias("cells"))
        .collect()
    )
    return np.concatenate([chunk.cells.toArray() for chunk in sorted(chunks)])


def map_over_rows(
    rows: DataFrame,
    values: Column,
    func: Callable[[np.ndarray], np.ndarray],
    output_col: str,
) -> DataFrame:
    """Add the array column ``output_col`` by applying ``func`` to batches of ``values``.

    ``func`` takes a matrix and returns one row per input row. It is serialized to the executors
    as in ``sum_over_rows``.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            result = func(
                batch[output_col].flatten().to_numpy().reshape(len(batch), -1)
            )
            offsets = np.arange(len(batch) + 1) * result.shape[1]
            column = pa.ListArray.from_arrays(offsets, result.ravel())
            yield batch.drop_columns(output_col).append_column(output_col, column)

    input_df = rows.select("*", values.alias(output_col))
    return input_df.mapInArrow(map_partition, input_df.schema.toNullable())
