"""Spark session configuration and partition sizing shared by the jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a large stay, even if this adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the chart when build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Settings that only take effect at session startup. The jobs build wide plans and generate many
# classes, so avoid per-expression call-site capture, per-session class loaders and recompilation.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark regenerates the plan description for its listeners on every AQE plan update.
    "spark.sql.ui.explainMode": "simple",
    # Every sort and aggregate in a task zeroes a full memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
}

# Chart rows are several times larger in a shuffle than in Parquet.
_CHART_BYTES_PER_PARTITION = 64 * 2**20
_MAX_SHUFFLE_PARTITIONS = 200_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AUTO_SHUFFLE_PARTITIONS_KEY = "wardsignal.shuffle.partitions"

# Tasks that group or sort chart rows should be large enough to amortize startup, but not spill.
FEWEST_ROWS_PER_TASK = 5000
MOST_ROWS_PER_TASK = 250_000
_ROWS_PER_PROBE = 200


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each of ``settings`` that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure_shuffle_partitions(
    spark: SparkSession, chart_bytes: Callable[[], int]
) -> None:
    """Scale the shuffle partition count to the chart size, unless the user has set it."""
    current = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    if current == spark.conf.get(_AUTO_SHUFFLE_PARTITIONS_KEY, None):
        required = min(
            chart_bytes() // _CHART_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
        )
        num_partitions = max(
            required, spark.sparkContext.defaultParallelism, int(current or 0)
        )
        for key in (_SHUFFLE_PARTITIONS_KEY, _AUTO_SHUFFLE_PARTITIONS_KEY):
            spark.conf.set(key, str(num_partitions))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count from a row count, for steps that hold a partition in memory.

    AQE sizes partitions by compressed bytes, and chart rows compress very well. It does not
    override an explicit partition count passed to ``repartition``.
    """
    max_parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or 0),
    )
    parallelism = min(math.ceil(rows / FEWEST_ROWS_PER_TASK), max_parallelism)
    return min(
        max(math.ceil(rows / MOST_ROWS_PER_TASK), parallelism, 1),
        _MAX_SHUFFLE_PARTITIONS,
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` into bounded-size partitions before reducing to one row per key.

    This bypasses map-side partial aggregation, which sorts or hashes each whole file and gains
    little when keys rarely repeat. If a single key would exceed the task row limit, the input is
    returned unchanged so that partial aggregation still applies. The total and per-key row counts
    are estimated in an extra scan of the keys, so ``rows`` should be cheap to compute.
    """
    sample_counts_df = (
        rows.select(*keys).sample(1 / _ROWS_PER_PROBE, seed=0).groupBy(*keys).count()
    )
    sample_size, max_key_count = sample_counts_df.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(max(count))"
    ).first()
    if max_key_count * _ROWS_PER_PROBE > MOST_ROWS_PER_TASK:
        return rows
    return rows.repartition(
        estimate_num_partitions(rows.sparkSession, sample_size * _ROWS_PER_PROBE), *keys
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("wardsignal")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark, ADAPTIVE_SETTINGS)
    return spark
