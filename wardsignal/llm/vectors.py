"""Embedding input utilities for the similarity and compression operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardsignal.llm.batches import Batches
from wardsignal.llm.tables import deduplicate_by_id

# Both predicates filter out null vectors and, through IS_FINITE, vectors with a null component.
IS_FINITE = "forall(embedding, x -> abs(x) < double('Infinity'))"
IS_FINITE_NONZERO = f"{IS_FINITE} AND exists(embedding, x -> x != 0)"


def get_vector_rows(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``vec_id`` with ``embedding`` and ``extra_cols``, without upcasting floats."""
    element_type = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"cast(embedding AS array<{element_type}>) AS embedding",
        *extra_cols,
    )
    return deduplicate_by_id(rows, "vec_id", "embedding")


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``lists_to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, nonzero vectors in double precision, avoiding overflow."""
    matrix = lists_to_matrix(vectors).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def split_by_dimension(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches by embedding ``width`` and yield each sub-batch with its unit vectors."""
    for batch in batches:
        for width in batch["width"].unique():
            sub_batch = batch.filter(pc.equal(batch["width"], width))
            yield sub_batch, to_unit_vectors(sub_batch["embedding"])
