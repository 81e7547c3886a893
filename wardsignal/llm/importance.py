"""Importance resampling toward a target distribution (Xie et al., 2023).

Each text is represented as a bag of hashed word n-grams. A bucket's gain is the log ratio of its
smoothed relative frequencies in the target and the corpus, and a document's weight is the mean gain
of its n-grams. Adding Gumbel noise and taking the top k samples documents without replacement, in
proportion to the exponential of their weights. Gains, weights and scores are fixed-point integers
(thousandths), so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import mul
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.llm.batches import Batches, split_batches
from wardsignal.llm.tables import (
    get_document_texts,
    keeps_only_result,
    stage_lookup_table,
    materialize,
    deduplicate_by_id,
)
from wardsignal.operators.ordered import with_running_totals, sum_of

# Lowercases A-Z and maps non-alphanumeric ASCII to spaces. Non-ASCII bytes are word characters.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_BYTES_AT_ONCE = 2**20


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``longest`` words, hashed into buckets with CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if min(self.longest, self.buckets) < 1:
            raise ValueError("longest and buckets must be positive")

    def count(self, text: bytes, counts: Counter[int]) -> int:
        """Add a UTF-8 text's n-grams to the per-bucket ``counts`` and return its word count."""
        n_words, overlap = 0, []
        for chunk in _iter_word_chunks(text):
            words = overlap + chunk
            hashes = list(map(crc32, words))
            for offset in range(self.longest):
                if offset:
                    # Seeding the next word's CRC with an n-gram's CRC gives the (n+1)-gram's CRC.
                    hashes = list(
                        map(crc32, (b" " + word for word in words[offset:]), hashes)
                    )
                n_already_counted = max(len(overlap) - offset, 0)
                counts.update(
                    [value % self.buckets for value in hashes[n_already_counted:]]
                )
            n_words += len(chunk)
            overlap = words[max(len(words) - self.longest + 1, 0) :]
        return n_words


@dataclass(frozen=True)
class ImportanceModel:
    """The gain (log ratio) of each ``ngrams`` bucket, in thousandths."""

    ngrams: HashedNgrams
    gains: tuple[int, ...]

    def weigh(self, text: bytes) -> tuple[int, int, int]:
        """Return a text's word count, n-gram count and floored mean gain (0 if no n-grams)."""
        counts: Counter[int] = Counter()
        n_words = self.ngrams.count(text, counts)
        n_features = counts.total()
        total_gain = sum(map(mul, map(self.gains.__getitem__, counts), counts.values()))
        return n_words, n_features, total_gain // max(n_features, 1)


def fit_importance_model(
    documents: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit per-bucket gains from the n-grams in the ``text`` of ``documents`` and ``target``.

    Add-one smoothing is applied, so an empty corpus or target has a uniform distribution. Null
    text is treated as empty. Documents are deduplicated by ``doc_id``, keeping the greatest text;
    the target needs no ids and is not deduplicated.
    """
    corpus_counts = _count_ngrams_by_bucket(
        get_document_texts(documents).select("text"), ngrams
    )
    target_counts = _count_ngrams_by_bucket(
        target.selectExpr("coalesce(string(text), '') AS text"), ngrams
    )
    corpus_total, target_total = (
        float(sum(counts) + ngrams.buckets) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_count + 1) * corpus_total / ((corpus_count + 1) * target_total)
        for corpus_count, target_count in zip(corpus_counts, target_counts, strict=True)
    )
    return ImportanceModel(
        ngrams, tuple(math.floor(1000 * math.log(ratio)) for ratio in ratios)
    )


@keeps_only_result
def resample(
    documents: DataFrame,
    model: ImportanceModel,
    *,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Sample ``percent`` (rounded down) of the documents with at least ``min_words`` words.

    Returns one row per ``doc_id`` with ``n_words``, ``n_features``, ``weight``, ``score`` (weight
    plus noise) and ``rank`` within the sample, which is null for unsampled documents. The noise
    depends only on ``seed`` and the id, and ties go to the smaller id.

    Null or empty text has no words and weight 0. Long texts are processed in full, in 1 MB chunks.
    Rows with a null id are dropped, duplicate ids keep their greatest text, and other columns are
    ignored. Empty input produces an empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")

    def compute_weights(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _BYTES_AT_ONCE):
            stats = zip(*map(model.weigh, _get_text_bytes(batch)), strict=True)
            column_names = ["doc_id", "n_words", "n_features", "weight"]
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, stats)], column_names
            )

    id_hash = f"bigint(conv(left(sha2('{seed:d}:' || doc_id, 256), 8), 16, 10))"
    gumbel_noise = f"floor(-1000 * ln(-ln(({id_hash} + 0.5D) / 4294967296D)))"
    scored = materialize(
        get_document_texts(documents)
        .mapInArrow(
            compute_weights, "doc_id long, n_words long, n_features long, weight long"
        )
        .selectExpr("*", f"weight + {gumbel_noise} AS score")
    )
    with_sort_keys = scored.selectExpr(
        "*", f"n_words >= {min_words:d} AS is_long", "-score AS falling"
    )
    ranked = with_running_totals(
        with_sort_keys, ["is_long"], ["falling", "doc_id"], {"rows": sum_of("1")}
    )
    is_sampled = f"is_long AND rows_before < rows_total * {percent:d} div 100"
    return ranked.selectExpr(
        *scored.columns, f"if({is_sampled}, rows_before + 1, NULL) AS rank"
    )


def select_sampled_documents(documents: DataFrame, draw: DataFrame) -> DataFrame:
    """Filter ``documents`` to the rows that have a rank in ``draw``, the output of ``resample``.

    For duplicate ids, only the scored row is returned. All columns are preserved unchanged,
    regardless of their names.
    """
    sampled_ids = stage_lookup_table(draw.filter("rank IS NOT NULL").select("doc_id"))
    deduplicated = deduplicate_by_id(documents, "doc_id", "text")
    return deduplicated.join(
        sampled_ids, deduplicated["doc_id"] == sampled_ids["doc_id"], "left_semi"
    )


def _count_ngrams_by_bucket(texts: DataFrame, ngrams: HashedNgrams) -> list[int]:
    """Count n-grams per bucket. Each task pre-aggregates its input to at most one row per bucket."""

    def count_partition(batches: Batches) -> Batches:
        counts: Counter[int] = Counter()
        for batch in split_batches(batches, "text", _BYTES_AT_ONCE):
            for text in _get_text_bytes(batch):
                ngrams.count(text, counts)
        if counts:
            yield pa.record_batch({"bucket": list(counts), "n": list(counts.values())})

    totals = (
        texts.mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n"))
    )
    counts_by_bucket = dict(totals.collect())
    return [counts_by_bucket.get(bucket, 0) for bucket in range(ngrams.buckets)]


def _get_text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.binary()).to_pylist()


def _iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Tokenize a text and yield its words in order, in chunks of bounded size."""
    normalized = text.translate(_WORD_TRANSLATION_TABLE)
    start = 0
    while (stop := normalized.find(b" ", start + _BYTES_AT_ONCE)) >= 0:
        yield normalized[start:stop].split()
        start = stop
    yield normalized[start:].split()
