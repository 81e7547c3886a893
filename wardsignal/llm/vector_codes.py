"""Product quantization of embeddings (Jegou et al., 2011) with equal-average search.

Each vector is split into subvectors, and each subvector is stored as the index of the nearest
centroid in its own codebook. If the sums of two subvectors of width w differ by g, their squared
distance is at least g * g / w. Centroids are therefore visited in order of increasing sum
difference, and the search stops as soon as this lower bound exceeds the best distance (Guan and
Kamel, 1992). All arithmetic uses integers, so the result does not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.llm.batches import Batches, to_binary_array
from wardsignal.llm.tables import keeps_only_result, materialize
from wardsignal.llm.vectors import IS_FINITE, matrix_to_lists, get_vector_rows
from wardsignal.sources.outputs import read_metadata
from wardsignal.sources.sinks import read_dataset, store_parquet
from wardsignal.sources.workspace import scratch_scope

_INT64_MAX = 2**63 - 1


@dataclass(frozen=True)
class Codebooks:
    """Codebook ``entries``, indexed by (subvector, centroid, component), in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    def cut(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Scale finite vectors to integers, zero-pad, and reshape to (subvector, row, component)."""
        parts, _, width = self.entries.shape
        lengths = pc.list_value_length(embeddings).to_numpy()
        values = np.floor(
            pc.list_flatten(embeddings).to_numpy().astype(float) * self.scale
        )
        if lengths.max(initial=0) > parts * width:
            raise ValueError(
                f"a vector is longer than the {parts * width} of the codebooks"
            )
        if (
            np.abs(values).max(initial=0)
            >= (_INT64_MAX / (width * max(parts, width))) ** 0.5 / 2
        ):
            raise ValueError(
                "squared distances would not fit in 64 bits; lower the scale"
            )
        padded = np.zeros((len(lengths), parts * width), np.int64)
        padded[np.arange(parts * width) < lengths[:, None]] = values
        return padded.reshape(-1, parts, width).swapaxes(0, 1)


def fit_codebooks(
    embeddings: DataFrame,
    *,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit codebooks on all vectors with k-means, mapping each component x to floor(``scale`` * x).

    Centroids are initialized from the vectors with the smallest ids, so ``entries`` is capped at
    the number of vectors. Each iteration updates every centroid to the mean of its assigned
    subvectors, rounded down; centroids of empty clusters are unchanged. Input rows are handled as
    in ``encode_vectors``. Vectors are zero-padded to the maximum dimension, rounded up to a
    multiple of ``parts``.
    """
    if min(parts, entries, scale) < 1 or entries > 256 or rounds < 0:
        raise ValueError("the settings must be positive, and entries at most 256")
    with scratch_scope(embeddings.sparkSession):
        vectors = materialize(get_vector_rows(embeddings).filter(IS_FINITE))
        max_dim = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
        books = Codebooks(np.zeros((parts, 0, -(-max_dim // parts)), np.int64), scale)
        seed_vectors = vectors.orderBy("vec_id").limit(entries).toArrow()
        books = replace(books, entries=books.cut(seed_vectors["embedding"]))
        for _ in range(rounds):
            books = _update_centroids(vectors, books)
    return books


@keeps_only_result
def encode_vectors(embeddings: DataFrame, books: Codebooks, *more: str) -> DataFrame:
    """Encode each vector as one byte per subvector.

    Returns ``vec_id``, ``code``, the squared ``error`` and the extra columns in ``more``.

    Ties between centroids resolve to the lowest index. Rows with a null id, a null vector, or a
    null or non-finite component are dropped. Duplicate ids keep the maximum vector. Short or empty
    vectors are zero-padded. Other columns are ignored, and empty input produces empty output.
    """

    def encode(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            results = map(
                equal_average_search, books.cut(batch["embedding"]), books.entries
            )
            indices, distances = np.stack(list(results), axis=-1)
            offsets = np.arange(len(batch) + 1) * len(books.entries)
            codes = to_binary_array(indices.astype(np.uint8).ravel(), offsets)
            encoded_batch = batch.drop_columns("embedding").append_column("code", codes)
            yield encoded_batch.append_column("error", pa.array(distances.sum(axis=1)))

    vectors = get_vector_rows(embeddings, *more).filter(IS_FINITE)
    schema = vectors.drop("embedding").schema.toNullable()
    encoded = vectors.mapInArrow(
        encode, schema.add("code", "binary").add("error", "long")
    )
    return encoded.select("vec_id", "code", "error", *more)


def decode_vectors(codes: DataFrame, books: Codebooks) -> DataFrame:
    """Reconstruct the ``embedding`` for each ``vec_id`` from the output of ``encode_vectors``."""

    def decode(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            indices = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8)
            subvectors = books.entries[
                np.arange(len(books.entries)), indices.reshape(len(batch), -1)
            ]
            vectors = matrix_to_lists(subvectors.reshape(len(batch), -1) / books.scale)
            yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": vectors})

    return codes.select("vec_id", "code").mapInArrow(
        decode, "vec_id long, embedding array<double>"
    )


def write_codes(codes: DataFrame, books: Codebooks, path: str) -> None:
    """Atomically overwrite the codes and codebooks at ``path`` so they always stay consistent."""
    metadata = {
        "scale": books.scale,
        "shape": books.entries.shape,
        "entries": books.entries.tolist(),
    }
    store_parquet(codes, path, about=metadata)


def read_codes(spark: SparkSession, path: str) -> tuple[DataFrame, Codebooks]:
    """Read the output of ``write_codes``. The codebooks decode these codes and encode new vectors."""
    metadata = read_metadata(spark, path)
    if metadata is None or "entries" not in metadata:
        raise FileNotFoundError(f"there are no stored codes at {path}")
    entries = np.array(metadata["entries"], np.int64).reshape(metadata["shape"])
    return read_dataset(spark, path), Codebooks(entries, metadata["scale"])


def equal_average_search(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid's index and squared distance for each integer point.

    Ties resolve to the lowest index. The search is vectorized: at each step, every point checks
    the unvisited centroid whose sum is closest to its own.
    """
    width = entries.shape[1]
    point_sums = points.sum(axis=1)
    sort_order = np.argsort(entries.sum(axis=1), kind="stable")
    # Sentinels after the last centroid and, via index -1, before the first keep the search in bounds.
    sorted_sums = np.append(
        entries[sort_order].sum(axis=1), [_INT64_MAX // 2, -_INT64_MAX // 2]
    )
    nearest = np.zeros_like(point_sums)
    best_dist = np.full_like(point_sums, _INT64_MAX // width)
    rows = np.arange(len(point_sums))
    upper = np.searchsorted(sorted_sums[:-1], point_sums)
    for step in range(len(entries)):
        lower = upper - step - 1
        use_upper = (
            sorted_sums[upper] - point_sums[rows]
            < point_sums[rows] - sorted_sums[lower]
        )
        position = np.where(use_upper, upper, lower)
        is_active = (
            sorted_sums[position] - point_sums[rows]
        ) ** 2 <= width * best_dist[rows]
        rows = rows[is_active]
        index = sort_order[position[is_active]]
        upper = (upper + use_upper)[is_active]
        distance = _squared_distances(points[rows], entries[index])
        is_better = (distance < best_dist[rows]) | (distance == best_dist[rows]) & (
            index < nearest[rows]
        )
        nearest[rows[is_better]], best_dist[rows[is_better]] = (
            index[is_better],
            distance[is_better],
        )
    return nearest, best_dist


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.square(left - right).sum(axis=1)


def _update_centroids(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Run one k-means iteration. Only per-centroid sums and counts are shuffled, not vectors."""
    parts, entries, width = books.entries.shape
    shape = parts, entries, width + 1

    def compute_partial_sums(batches: Batches) -> Batches:
        totals = np.zeros(shape, np.int64)
        for batch in filter(len, batches):
            for part, points in enumerate(books.cut(batch["embedding"])):
                nearest, _ = equal_average_search(points, books.entries[part])
                np.add.at(totals[part], nearest, np.insert(points, width, 1, axis=1))
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.flat[cells]})

    partial_sums = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "cell long, total long"
    )
    totals = np.zeros(shape, np.int64)
    for cell, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        totals.flat[cell] = total
    sums = totals[..., :width]
    counts = totals[..., width:]
    return replace(
        books, entries=np.where(counts > 0, sums // counts.clip(1), books.entries)
    )
