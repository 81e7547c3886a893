"""Corpus table readers and DataFrame utilities shared by several operators."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial, wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.session import (
    ADAPTIVE_SETTINGS,
    apply_defaults,
    configure_shuffle_partitions,
)
from wardsignal.sources import files
from wardsignal.sources.workspace import scratch_scope, stage

BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 * 2**20

# A table with fewer rows may be a single Parquet row group, which is read by only one task.
_ROW_GROUP_ROWS = 32_768
_SESSION_SETTINGS = ADAPTIVE_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m"
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_state: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_cleanup_lock = threading.Lock()


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet`` and size shuffle partitions for it, unless already set."""
    path = f"{str(source).rstrip('/')}/{name}.parquet"
    configure_shuffle_partitions(spark, partial(files.size_in_bytes, spark, path))
    return spark.read.parquet(path)


def choose_task_count(spark: SparkSession, amount: int, least: int, most: int) -> int:
    """Return the number of tasks for ``amount`` units of work, with up to ``most`` per task.

    Uses all cores if each would get ``least`` units or more.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, math.ceil(amount / least))
    return max(math.ceil(amount / most), parallelism, 1)


def deduplicate_by_id(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the maximum ``order_col`` per key.

    Checks for duplicate ids first, so only their rows are aggregated, and only once. Every operator
    starts here, so this also applies session defaults for skew handling and batch sizes.
    """
    apply_defaults(rows.sparkSession, _SESSION_SETTINGS)
    rows = rows.filter(F.col(key).isNotNull())
    row_count, distinct_count = rows.agg(F.count(key), F.count_distinct(key)).first()
    if row_count < _ROW_GROUP_ROWS:
        rows = rows.repartition(
            choose_task_count(rows.sparkSession, row_count, 256, _ROW_GROUP_ROWS), key
        )
    if row_count == distinct_count:
        return rows
    duplicate_keys = stage_lookup_table(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    join_condition = rows[key] == duplicate_keys[key]
    deduplicated = _keep_max_per_key(
        rows.join(duplicate_keys, join_condition, "left_semi"), key, order_col
    )
    return rows.join(duplicate_keys, join_condition, "left_anti").union(
        materialize(deduplicated)
    )


def _keep_max_per_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the maximum ``order_col`` per ``key``; the other columns break ties."""
    keyed = rows.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row")[order_col], F.to_json("row"))
    return (
        keyed.groupBy("id").agg(F.max_by("row", sort_key).alias("row")).select("row.*")
    )


def get_document_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = documents.select(F.col("doc_id").cast("long"), text, *extra_cols)
    return deduplicate_by_id(rows, "doc_id", "text")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for writes inside the block.

    The setting is session-wide, so the last thread to exit restores it.
    """
    with _cleanup_lock:
        # Only the bottom of the stack holds the session's original value; it is restored last.
        _cleanup_state.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _cleanup_state[spark].pop())


def materialize(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` in the shared directory and clean up the upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return stage(rows)


def stage_lookup_table(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` for a join with full document texts.

    A table within ``BROADCAST_ROWS`` and ``MAX_BROADCAST_BYTES`` is broadcast to avoid shuffling
    the texts. Larger tables use a shuffle join.
    """
    staged = materialize(rows)
    directories = {path.rpartition("/")[0] for path in staged.inputFiles()}
    size_bytes = sum(
        files.size_in_bytes(rows.sparkSession, directory) for directory in directories
    )
    can_broadcast = (
        0 < size_bytes <= MAX_BROADCAST_BYTES and staged.count() <= BROADCAST_ROWS
    )
    return F.broadcast(staged) if can_broadcast else staged


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate staged tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(rows.sparkSession):
            return outer_context.run(materialize, operator(rows, *args, **kwargs))

    return wrapper


def find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return each ``doc_id`` sharing a ``digest`` with a lower id, and the lowest as ``first_id``."""
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = digests.join(materialize(duplicate_digests), "digest").filter(
        "doc_id != first_id"
    )
    return duplicates.select("doc_id", "first_id")
