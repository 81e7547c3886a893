"""Corpus jobs that each apply one operator to a full table and return a row-level report.

``source`` is a directory containing the ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``labels`` Parquet datasets. Reports use digests in place of the operators' texts, ids and spans.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.llm import warc
from wardsignal.llm.decontamination import find_contamination
from wardsignal.llm.embedding_dedup import embedding_duplicates
from wardsignal.llm.importance import (
    HashedNgrams,
    select_sampled_documents,
    fit_importance_model,
    resample,
)
from wardsignal.llm.jaccard_join import SimilarityConfig, near_duplicate_groups
from wardsignal.llm.language_id import fit_language_model, identify_languages
from wardsignal.llm.neighbours import ForestConfig, nearest_neighbours
from wardsignal.llm.packing import pack_pieces
from wardsignal.llm.personal_data import ENTITY_RULES, find_personal_data
from wardsignal.llm.quality import MAX_BYTES, MAX_ROWS, fit_quality_model, score_quality
from wardsignal.llm.secret_scan import GENERIC_RULES, find_secrets
from wardsignal.llm.spans import Rule
from wardsignal.llm.substring_dedup import remove_duplicate_substrings
from wardsignal.llm.tables import stage_lookup_table, read_table
from wardsignal.llm.tokenizing import tokenize_into_pieces
from wardsignal.llm.vector_codes import encode_vectors, fit_codebooks, write_codes
from wardsignal.operators.joins import null_safe_join
from wardsignal.sources.sinks import store_parquet
from wardsignal.sources.workspace import resolve_output_dir

QUALITY_THRESHOLD = 0.3

_LANGUAGE_HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 = 1"
_QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 = 0"


def embedding_groups(
    spark: SparkSession, source: str, *, cosine: float = 0.93
) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag one per group to keep."""
    return embedding_duplicates(read_table(spark, source, "embeddings"), cosine=cosine)


def packed_pieces(
    spark: SparkSession,
    source: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
) -> DataFrame:
    """Plan sequence packing, returning the placement and checksum of each document piece."""
    documents = read_table(spark, source, "documents")
    pieces_df = tokenize_into_pieces(
        documents, tokenizer_file or default_tokenizer_path(), capacity=capacity
    )
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksums_df, capacity=capacity)


def archived_pages(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and list the records written."""
    output_dir = resolve_output_dir(spark, output, "archives")
    warc.write_archives(
        *warc.build_page_records(read_table(spark, source, "pages")), output_dir
    )
    page_id_template = f"bigint(substring({{}}, {len(warc.PAGE_PREFIX) + 1}))"
    return warc.read_records(warc.read_chunks(spark, output_dir)).selectExpr(
        f"{page_id_template.format('record_id')} AS page_id",
        *("payload_bytes", "payload_digest", "record_type"),
        f"{page_id_template.format('refers_to')} AS refers_to",
        "is_intact",
    )


def repeated_passages(
    spark: SparkSession, source: str, *, min_bytes: int = 100
) -> DataFrame:
    """Report the bytes and spans that substring deduplication removes from each document."""
    return remove_duplicate_substrings(
        read_table(spark, source, "documents"), min_bytes=min_bytes
    ).selectExpr(
        *("doc_id", "n_bytes"),
        "aggregate(removed, 0L, (n, span) -> n + span.stop - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(
    spark: SparkSession,
    source: str,
    *,
    rows_per_language: int = 5000,
    landmarks: int = 256,
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training.

    The training sample is capped at roughly ``rows_per_language`` documents per language.
    """
    documents = read_table(spark, source, "documents")
    train_df = documents.filter(f"NOT {_LANGUAGE_HOLDOUT_FILTER}")
    model = fit_language_model(
        train_df, rows_per_language=rows_per_language, landmarks=landmarks
    )
    return identify_languages(documents, model).selectExpr(
        "doc_id", f"{_LANGUAGE_HOLDOUT_FILTER} AS held_out", "lang_pred", "score"
    )


def document_quality(
    spark: SparkSession,
    source: str,
    *,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Score each document's quality, holding out a fifth of the documents from training.

    The training sample is capped at ``max_rows`` labelled documents, or fewer if their features
    exceed ``max_bytes``.
    """
    documents = read_table(spark, source, "documents")
    return score_documents(spark, documents, source, max_rows, max_bytes)


def score_documents(
    spark: SparkSession,
    documents: DataFrame,
    source: str,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Score ``documents`` with a model trained on the labelled documents in ``source``.

    The only metadata feature is text length, recomputed so that identical texts get the same score.
    """
    text_length = F.coalesce(F.length("text"), F.lit(0))
    model = fit_quality_model(
        read_table(spark, source, "documents").withColumn("n_chars", text_length),
        read_table(spark, source, "labels").filter(f"NOT {_QUALITY_HOLDOUT_FILTER}"),
        metadata=["n_chars"],
        max_rows=max_rows,
        max_bytes=max_bytes,
    )
    return score_quality(
        documents.withColumn("n_chars", text_length), model
    ).selectExpr(
        *("doc_id", f"{_QUALITY_HOLDOUT_FILTER} AS held_out", "score"),
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def benchmark_overlap(
    spark: SparkSession, source: str, *, window_words: int = 10
) -> DataFrame:
    """Count the contaminated words and leaked benchmark items in each document."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    contamination_df = find_contamination(
        documents,
        benchmark,
        window_words=window_words,
        shingle_words=min(window_words, 5),
    )
    return contamination_df.selectExpr(
        *("doc_id", "n_words", "n_hit", "bigint(size(item_ids)) AS n_items"),
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate the PII in each document, and the terms that could reveal it."""
    return _build_span_report(
        find_personal_data(read_table(spark, source, "documents")), ENTITY_RULES
    )


def near_duplicates(
    spark: SparkSession, source: str, *, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    documents = read_table(spark, source, "documents")
    groups_df = near_duplicate_groups(documents, SimilarityConfig(percent=percent))
    return groups_df.select("doc_id", "n_shingles", "component_id", "class_id")


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate the passwords, keys and tokens in each document."""
    return _build_span_report(
        find_secrets(read_table(spark, source, "documents")), GENERIC_RULES
    )


def resampled_documents(
    spark: SparkSession,
    source: str,
    *,
    percent: int = 10,
    longest: int = 1,
    seed: int = 2024,
    output: str | None = None,
) -> DataFrame:
    """Run importance resampling, weighting documents by n-gram similarity to the benchmark.

    Uses n-grams of up to ``longest`` words and samples ``percent`` of the documents. If ``output``
    is set, the sample is written to ``<output>/documents.parquet`` as a source for other jobs.
    """
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    model = fit_importance_model(documents, benchmark, HashedNgrams(longest))
    resampled_df = resample(documents, model, percent=percent, seed=seed)
    if output:
        store_parquet(
            select_sampled_documents(documents, resampled_df),
            f"{output}/documents.parquet",
        )
    return resampled_df.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_neighbours(
    spark: SparkSession,
    source: str,
    *,
    query_every: int = 50,
    count: int = 5,
    recall: float = ForestConfig.recall,
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, source, "embeddings")
    queries_df = embeddings.filter(F.col("vec_id") % query_every == 0)
    settings = ForestConfig(recall=recall)
    return nearest_neighbours(embeddings, queries_df, count=count, settings=settings)


def embedding_codes(
    spark: SparkSession,
    source: str,
    *,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    output: str | None = None,
) -> DataFrame:
    """Quantize each embedding to one byte per subvector and report the error per row and label.

    If ``output`` is set, the codes and their codebooks are written to ``<output>/codes``.
    """
    embeddings = read_table(spark, source, "embeddings")
    codebooks = fit_codebooks(embeddings, parts=parts, entries=entries, rounds=rounds)
    encoded_df = encode_vectors(embeddings, codebooks, "label")
    if output:
        write_codes(encoded_df, codebooks, f"{output}/codes")
    label_errors_df = stage_lookup_table(
        encoded_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return null_safe_join(encoded_df, label_errors_df, ["label"]).selectExpr(
        *("vec_id", "lower(hex(code)) AS code", "error", "label_error"),
        f"'{digest}' AS codebooks_sha256",
    )


def default_tokenizer_path() -> str:
    """Return the path to the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _build_span_report(findings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Report span counts for each kind in ``rules``, their digest, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
        )
        return F.array_join(parts, ",")

    kinds = [rule.kind for rule in rules]
    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
