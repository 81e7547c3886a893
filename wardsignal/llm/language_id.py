"""Language identification with string kernels (Ionescu, Popescu and Cahill, 2016).

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share. It is normalized so that a text's kernel with itself is 1. One ridge regression per
language is fitted on the kernel values against a few landmark texts (the Nystroem method).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.llm.batches import Batches
from wardsignal.llm.tables import get_document_texts, materialize
from wardsignal.models.sums import sum_over_rows
from wardsignal.sources.workspace import scratch_scope

UNDETERMINED = "und"

_TEXTS_PER_BATCH = 64
_CHARS_PER_CHUNK = 2**16
_SLOTS_PER_CHUNK = 8192
_MIN_LANDMARKS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Added to the diagonal because duplicate landmarks would make the regression singular.
_JITTER = 1e-6


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased n-grams of 1 to ``longest`` characters into ``2**bits`` slots."""

    longest: int = 4
    bits: int = 17

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean matrix with one row per text, marking the slots of its n-grams."""
        is_present = np.zeros((len(texts), 2**self.bits), bool)
        for row, text in zip(is_present, texts, strict=True):
            padded = f" {text.lower()} "
            for start in range(0, len(padded), _CHARS_PER_CHUNK):
                chunk = padded[start : start + _CHARS_PER_CHUNK + self.longest - 1]
                code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
                hashes = np.full(len(code_points) + 1, _HASH_MULTIPLIER)
                for offset in range(min(self.longest, len(code_points))):
                    hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
                    row[(hashes >> (32 - self.bits)).astype(np.intp)] = True
        return is_present

    def features(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots used by any of ``texts`` and L2-normalized rows over those slots."""
        is_present = self.presence(texts)
        slots = np.flatnonzero(is_present.any(axis=0))
        return slots, _l2_normalize_rows(is_present.take(slots, axis=1))


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier with one column of ``weights`` per language.

    ``weights`` is the product of the landmark features and their ridge coefficients. Multiplying a
    text's features by it gives the weighted sum of its landmark kernels in one matrix product.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    spectrum: CharNgramHasher

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its share of the positive regression outputs."""
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        slots, features = self.spectrum.features(texts)
        outputs = features @ self.weights[slots]
        positive_outputs = outputs.clip(0)
        scores = positive_outputs.max(axis=1) / positive_outputs.sum(axis=1).clip(
            np.finfo(float).tiny
        )
        predictions = np.array(self.languages)[outputs.argmax(axis=1)]
        # Summation order depends on the batch, so round off the floating-point differences.
        return np.where(has_letter, predictions, UNDETERMINED), (
            scores * has_letter
        ).round(9)


def fit_language_model(
    documents: DataFrame,
    *,
    rows_per_language: int = 5000,
    landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: CharNgramHasher = CharNgramHasher(),
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, on labelled documents containing a letter.

    Languages with more than ``rows_per_language`` documents are downsampled to roughly that many
    by hashing ``doc_id``. The ``landmarks`` are split evenly across languages, with a minimum of
    four each regardless of the number of languages. If there are no usable documents, the model
    predicts undetermined for every text.
    """
    labelled = get_document_texts(documents, F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel((UNDETERMINED,), np.zeros((2**spectrum.bits, 1)), spectrum)

    languages = sorted(counts)
    label_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    class_size = F.get(F.lit([counts[language] for language in languages]), label_index)
    # Roughly n documents per language have a sampling key below n.
    sampling_key = (
        F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(2**40))
        / 2**40
        * class_size
    )
    with_sampling_key = labelled.withColumns(
        {"target": label_index, "draw": sampling_key}
    )
    with scratch_scope(documents.sparkSession):
        sample = materialize(
            with_sampling_key.filter(F.col("draw") < rows_per_language)
        )
        landmark_features = _select_landmarks(
            sample, max(landmarks // len(languages), _MIN_LANDMARKS), spectrum
        )
        coefficients = _solve_ridge(
            sample, landmark_features, len(languages), ridge, spectrum
        )
    weights = np.concatenate(
        [np.float32(block @ coefficients) for block in landmark_features.blocks()]
    )
    return LanguageModel(tuple(languages), weights, spectrum)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``lang_pred`` and a ``score`` in [0, 1] for each ``doc_id``, using its full ``text``.

    Text that is null or has no letters is ``und`` with score 0. Ties go to the language that sorts
    first. Rows with a null id are dropped, and duplicate ids keep their greatest text. Other
    columns are ignored, and empty input produces an empty result.
    """

    def predict(batches: Batches) -> Batches:
        for batch, texts in _iter_text_batches(batches):
            languages, scores = model.predict(texts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    schema = "doc_id long, lang_pred string, score double"
    return get_document_texts(documents).mapInArrow(predict, schema)


class _LandmarkFeatures:
    """Bit-packed landmark features, with one row per slot and one column per landmark."""

    def __init__(self, is_present: np.ndarray) -> None:
        self._bits = np.packbits(is_present, axis=0).T.copy()
        self._scale = 1 / np.sqrt(is_present.sum(axis=1))

    def __len__(self) -> int:
        return len(self._scale)

    def __getitem__(self, slots: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self._bits[slots], axis=1, count=len(self)) * self._scale

    def blocks(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, _iter_slot_ranges(len(self._bits)))

    def kernels(self, slots: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Compute the text-by-landmark kernel matrix from ``CharNgramHasher.features`` output."""
        return sum(
            features[:, chunk] @ self[slots[chunk]]
            for chunk in _iter_slot_ranges(len(slots))
        )


def _iter_slot_ranges(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _SLOTS_PER_CHUNK)
        for start in range(0, count, _SLOTS_PER_CHUNK)
    )


def _select_landmarks(
    sample: DataFrame, per_language: int, spectrum: CharNgramHasher
) -> _LandmarkFeatures:
    """Select the texts with the lowest sampling keys in each language as landmarks.

    Only ids with a key below a small cutoff are collected and ranked.
    """

    def pack_features(batches: Batches) -> Batches:
        for _, texts in _iter_text_batches(batches):
            rows = np.packbits(spectrum.presence(texts), axis=1)
            yield pa.record_batch({"bits": [row.tobytes() for row in rows]})

    candidates = sample.filter(F.col("draw") < 2 * per_language + 32).select(
        "target", "draw", "doc_id"
    )
    by_language = groupby(sorted(candidates.collect()), itemgetter(0))
    landmark_ids = [
        row.doc_id for _, group in by_language for row in islice(group, per_language)
    ]
    texts = sample.filter(F.col("doc_id").isin(landmark_ids)).select("text")
    packed_rows = texts.mapInArrow(pack_features, "bits binary").collect()
    rows = np.array([np.frombuffer(row.bits, np.uint8) for row in sorted(packed_rows)])
    return _LandmarkFeatures(np.unpackbits(rows, axis=1))


def _solve_ridge(
    sample: DataFrame,
    landmark_features: _LandmarkFeatures,
    n_languages: int,
    ridge: float,
    spectrum: CharNgramHasher,
) -> np.ndarray:
    """Solve (K'K + ridge M) A = K'Y, where M is the landmark-by-landmark kernel matrix."""

    def compute_kernel_rows(batches: Batches) -> Batches:
        for batch, texts in _iter_text_batches(batches):
            slots, features = spectrum.features(texts)
            targets = np.eye(n_languages)[batch["target"].to_numpy()]
            yield pa.record_batch(
                {"row": list(np.hstack([features @ landmark_features[slots], targets]))}
            )

    rows = sample.mapInArrow(compute_kernel_rows, "row array<double>")
    n_landmarks = len(landmark_features)
    products = sum_over_rows(
        rows, rows.row, lambda block: (block[:, :n_landmarks].T @ block).ravel()
    )
    gram, moments = np.hsplit(products.reshape(n_landmarks, -1), [n_landmarks])
    landmark_kernel = sum(block.T @ block for block in landmark_features.blocks())
    return np.linalg.solve(
        gram + ridge * landmark_kernel + _JITTER * np.eye(n_landmarks), moments
    )


def _iter_text_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            chunk = batch.slice(start, _TEXTS_PER_BATCH)
            encoded = chunk["text"].cast(pa.binary()).to_pylist()
            yield chunk, [text.decode(errors="replace") for text in encoded]


def _l2_normalize_rows(is_present: np.ndarray) -> np.ndarray:
    nonzero_counts = np.array([np.count_nonzero(row) for row in is_present])
    return is_present * (1 / np.sqrt(nonzero_counts))[:, None]
