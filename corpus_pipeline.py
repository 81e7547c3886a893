"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the input columns.
Every stage drops rows with a null ``doc_id``, deduplicates by id (keeping the maximum text), treats
null text as empty, and returns no rows for empty input. Texts are never truncated, however long.
Extra columns, regardless of their names, pass through until the packing stage drops them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.llm.decontamination import find_contamination
from wardsignal.llm.jaccard_join import near_duplicate_groups
from wardsignal.llm.packing import pack_pieces
from wardsignal.llm.queries import default_tokenizer_path, score_documents
from wardsignal.llm.secret_scan import find_secrets
from wardsignal.llm.spans import redact
from wardsignal.llm.stages import run_stages
from wardsignal.llm.tables import stage_lookup_table, deduplicate_by_id, read_table
from wardsignal.llm.tokenizing import tokenize_into_pieces
from wardsignal.sources.outputs import claim_output_dir
from wardsignal.sources.workspace import resolve_output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return _exclude_documents(
        docs, score_documents(spark, docs, sf_dir).filter("predicted = 0")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return _exclude_documents(
        docs, near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _exclude_documents(
        docs, find_contamination(docs, benchmark_df).filter("n_hit > 0")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords, keys and tokens without dropping any documents."""
    return redact(docs, find_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence."""
    pieces_df = tokenize_into_pieces(docs, default_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces_df).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    A stage's table is deleted as soon as the next stage completes. If ``output`` is set, tables are
    written to that directory and an interrupted run resumes after its last completed stage.
    """
    steps = [
        (name, partial(stage_fn, spark, sf_dir=sf_dir)) for name, stage_fn in STAGES
    ]
    output_dir = resolve_output_dir(spark, output, "pipeline")
    claim_output_dir(
        spark, output_dir, "pipeline", str(sf_dir), [name for name, _ in STAGES]
    )
    return run_stages(read_table(spark, sf_dir, "documents"), steps, output_dir)


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids_df = stage_lookup_table(rejected.selectExpr("doc_id AS rejected_id"))
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return docs.join(
        rejected_ids_df, docs["doc_id"] == rejected_ids_df["rejected_id"], "left_anti"
    )
