"""Small corpora for tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardsignal.sources.literals import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "a b key row id data start stop count score spans kind edits words rejected_id".split()
CONFLICTING_COLUMNS += "weight rank width region query_id code error".split()


def prose(
    words: int, seed: object, letters: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with random words replaced, inserted or deleted."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = prose(
            rng.randint(0, 1), (seed, i)
        ).split()
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMNS}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = "vec_id long, label int, embedding array<double>"
    return with_conflicting_columns(create_local_dataframe(spark, rows, schema))


def make_dirty_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build documents from ``texts`` plus rows that must not affect the result.

    The extra rows are exact duplicates, duplicate ids with null text, and a row with a null id.
    """
    rows = list(texts.items())
    return make_documents_df(
        spark,
        [*rows, *rows[:3], *((id_, None) for id_, _ in rows[-3:]), (None, rows[0][1])],
    )


def read_sample_column(
    source_dir: str, table: str, key_column: str, value_column: str
) -> dict:
    values = pq.read_table(
        f"{source_dir}/{table}.parquet", columns=[key_column, value_column]
    ).to_pydict()
    return dict(zip(values[key_column], values[value_column], strict=True))


def read_sample_texts(source_dir: str) -> dict[int, str | None]:
    return read_sample_column(source_dir, "documents", "doc_id", "text")


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
