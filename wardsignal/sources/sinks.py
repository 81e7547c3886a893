"""Parquet datasets that are overwritten on rerun."""

from __future__ import annotations

import logging
import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.sources import files, outputs

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 50

# Entries Spark writes to an output directory: part files, markers, checksums and partitions.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|_|\..*\.crc$|\.spark-staging-|\._|\w+=")


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than Spark output."""
    unexpected_entries = [
        name
        for name in files.list_dir(spark, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"will not replace {path}: it holds {unexpected_entries[0]}"
        )


def store_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, *, about: Any = None
) -> DataFrame:
    """Overwrite the entire dataset at ``path`` with ``rows`` and read it back.

    The previous dataset stays readable until the new one is complete. With ``partition_by``, each
    value of that column gets an independently readable partition. ``about`` is stored as metadata.
    """
    check_safe_to_overwrite(rows.sparkSession, path)
    with outputs.replacing(rows.sparkSession, path, about) as staging_path:
        rows.write.parquet(staging_path, partitionBy=partition_by)
    return _read_back(rows, path)


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a dataset exists at ``path``; ``store_parquet`` never leaves a partial one."""
    return bool(files.list_dir(spark, outputs.resolve_read_path(spark, path)))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(outputs.resolve_read_path(spark, path))


def overwrite_partition(
    rows: DataFrame,
    path: str,
    partition_column: str,
    partition_value: int,
    *,
    about: Any = None,
) -> DataFrame:
    """Overwrite one partition with the matching subset of ``rows`` and return the full dataset.

    Unlike a dynamic partition overwrite, this also empties the partition when no rows match.
    """
    partition_df = rows.where(F.col(partition_column) == partition_value).drop(
        partition_column
    )
    store_parquet(
        partition_df, f"{path}/{partition_column}={partition_value:d}", about=about
    )
    return _read_back(rows, path)


def read_partition_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the metadata of each partition directory, falling back to the dataset's metadata."""
    dataset_metadata = outputs.read_metadata(spark, path)
    read_path = outputs.resolve_read_path(spark, path)
    partitions = (name for name in files.list_dir(spark, read_path) if "=" in name)
    return {
        name: outputs.read_metadata(spark, f"{read_path}/{name}") or dataset_metadata
        for name in partitions
    }


def write_report(metrics_df: DataFrame, path: str) -> DataFrame:
    """Write a small table of run metrics and log its first rows."""
    stored_df = store_parquet(
        metrics_df.repartition(1).sortWithinPartitions(*metrics_df.columns), path
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s\n%s",
            path,
            stored_df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False),
        )
    return stored_df


def _read_back(reference_df: DataFrame, path: str) -> DataFrame:
    stored_df = reference_df.sparkSession.read.schema(reference_df.schema).parquet(path)
    return stored_df.selectExpr(*(f"`{column}`" for column in reference_df.columns))
