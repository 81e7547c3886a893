"""Quality classifier using a factorization machine over word, structural and metadata features.

Pairwise feature interactions capture patterns that a linear model cannot, such as a layout that
indicates low quality in one source but is normal in another.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardsignal.llm.batches import (
    Batches,
    lengths_to_offsets,
    find_run_starts,
    split_batches,
    hash_words,
)
from wardsignal.llm.factorization import (
    FactorizationMachine,
    CsrMatrix,
    TrainingConfig,
    fit_factorization_machine,
)
from wardsignal.llm.tables import get_document_texts, materialize
from wardsignal.sources.workspace import scratch_scope

MAX_ROWS = 10_000
MAX_BYTES = 128 * 2**20

_SAMPLE_SCHEMA = "doc_id long, label double, slots array<int>, values array<float>"
_BYTES_PER_FEATURE = 8
_SLICE_BYTES = 2**20

# The fraction of a text's bytes in each of these classes is a structural feature.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"|",
    b"#$%&*+=@^_~\\",
    b"()[]{}<>/",
    bytes(range(128, 256)),
)
_QUANTIZATION_LEVELS = 16

_WORD_SLOTS = 2**15
_METADATA_SLOTS = 2**14
_STRUCTURE_SLOTS = 2**9
_TOTAL_SLOTS = _WORD_SLOTS + _METADATA_SLOTS + _STRUCTURE_SLOTS


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and the metadata columns it uses alongside ``text``."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a classifier on ``documents`` using the ``quality`` (0 or 1) per ``doc_id`` in ``labels``.

    Labelled documents are sampled without truncation, in id hash order, up to ``max_rows`` rows and
    ``max_bytes`` of features. Only the sampled features are collected to the driver. Null and
    invalid labels are ignored, and a document with both labels gets a target of 0.5. If there are
    no labels, every text scores 0.5.

    ``metadata`` lists additional feature columns. Numeric columns are bucketed by order of
    magnitude, other columns are treated as categorical, and null is a separate category.
    """
    inputs_df = _prepare_inputs(documents, metadata)
    sampled_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("(min(quality) + max(quality)) / 2 AS label"))
        .join(inputs_df, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )

    def featurize_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            offsets, slots, values = _extract_features(batch)
            arrays = {
                "slots": slots.astype(np.int32),
                "values": values.astype(np.float32),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"]}
                | {
                    name: pa.ListArray.from_arrays(offsets, array)
                    for name, array in arrays.items()
                }
            )

    features_df = inputs_df.join(F.broadcast(sampled_labels_df), "doc_id").mapInArrow(
        featurize_batches, _SAMPLE_SCHEMA
    )
    with scratch_scope(documents.sparkSession):
        sample = (
            _limit_by_bytes(materialize(features_df), max_bytes)
            .toArrow()
            .sort_by("doc_id")
        )
    slots, values = (sample[name].combine_chunks() for name in ("slots", "values"))
    feature_matrix = CsrMatrix(
        lengths_to_offsets(slots.value_lengths().to_numpy()),
        slots.flatten().to_numpy().astype(np.uint16),
        values.flatten().to_numpy(),
    )
    machine = fit_factorization_machine(
        feature_matrix, sample["label"].to_numpy(), _TOTAL_SLOTS, training
    )
    return QualityModel(machine, tuple(metadata))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return a ``score`` per ``doc_id``: the predicted probability of label 1 for its full text.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the
    maximum text. Columns that the model does not use are ignored, and empty input returns an empty
    result.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            scores = model.machine.probabilities(_extract_features(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return _prepare_inputs(documents, model.metadata).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _limit_by_bytes(features_df: DataFrame, max_bytes: int) -> DataFrame:
    """Take staged rows in id hash order, up to ``max_bytes`` of features. Only sizes are sorted."""
    sizes_df = features_df.select(
        "doc_id", (F.size("slots") * _BYTES_PER_FEATURE).alias("bytes")
    )
    cumulative_bytes = F.expr("sum(bytes) OVER (ORDER BY xxhash64(doc_id))")
    within_limit_df = sizes_df.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= max_bytes
    )
    return features_df.join(F.broadcast(within_limit_df), "doc_id", "left_semi")


def _prepare_inputs(documents: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return each document's ``text`` with its ``metadata`` columns hashed to feature slots."""
    slots = []
    for name in metadata:
        value = F.col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.signum(value) * F.ceil(F.log2(1 + F.abs(value.cast("double"))))
        hashed = F.xxhash64(F.lit(name), value.cast("string"))
        slots.append(_WORD_SLOTS + F.pmod(hashed, F.lit(_METADATA_SLOTS)))
    return get_document_texts(
        documents, F.array(*slots).cast("array<long>").alias("metadata")
    )


def _extract_features(batch: pa.RecordBatch) -> CsrMatrix:
    """Build the sparse feature matrix for a batch.

    Words are weighted by the square root of their relative term frequency. Each structural
    statistic is encoded as both a continuous value and a quantized level.
    """
    num_rows = len(batch)
    row_indices, hashes = hash_words(batch["text"])
    word_counts = np.bincount(row_indices, minlength=num_rows)
    flat_indices = np.sort(
        row_indices * _WORD_SLOTS + (hashes % _WORD_SLOTS).astype(np.int64)
    )
    run_starts = find_run_starts(flat_indices)
    row_indices, word_slots = np.divmod(flat_indices[run_starts], _WORD_SLOTS)
    term_freqs = (
        np.diff(run_starts, append=len(flat_indices)) / word_counts[row_indices]
    )

    distinct_counts = np.bincount(row_indices, minlength=num_rows)
    concentration = np.bincount(row_indices, term_freqs**2, minlength=num_rows)
    statistics = _structural_features(
        batch["text"], word_counts, distinct_counts, concentration
    )
    base_slots = (
        _WORD_SLOTS
        + _METADATA_SLOTS
        + (_QUANTIZATION_LEVELS + 2) * np.arange(statistics.shape[1])
    )
    level_slots = base_slots + 1 + (statistics * _QUANTIZATION_LEVELS).astype(np.int64)
    metadata = batch["metadata"].flatten().to_numpy()
    categorical_slots = np.hstack(
        [level_slots, metadata.reshape(num_rows, len(metadata) // num_rows)]
    )
    slots = np.hstack(
        [np.broadcast_to(base_slots, statistics.shape), categorical_slots]
    )
    values = np.hstack([statistics, np.full(categorical_slots.shape, 0.5)])

    insert_positions = np.repeat(
        lengths_to_offsets(distinct_counts)[:-1], slots.shape[1]
    )
    return CsrMatrix(
        lengths_to_offsets(distinct_counts + slots.shape[1]),
        np.insert(word_slots, insert_positions, slots.ravel()),
        np.insert(np.sqrt(term_freqs), insert_positions, values.ravel()),
    )


def _structural_features(
    texts: pa.Array,
    words: np.ndarray,
    distinct_counts: np.ndarray,
    concentration: np.ndarray,
) -> np.ndarray:
    """Return one row of statistics in [0, 1] per text. The first is the bias term, always 1."""
    histograms = np.zeros((len(texts), 256))
    duplicate_line_ratios = np.zeros(len(texts))
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        histograms[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lines = text.split(b"\n")
        duplicate_line_ratios[row] = 1 - len(set(lines)) / len(lines)
    byte_counts = histograms.sum(axis=1).clip(1)
    clipped_word_counts = words.clip(1)
    columns = [
        np.ones(len(texts)),
        *(
            np.sqrt(histograms[:, list(byte_class)].sum(axis=1) / byte_counts)
            for byte_class in _BYTE_CLASSES
        ),
        np.log2(1 + words) / 20,
        byte_counts / clipped_word_counts / 16,
        distinct_counts / clipped_word_counts,
        np.sqrt(concentration),
        duplicate_line_ratios,
    ]
    return np.column_stack(columns).clip(0, 1)
