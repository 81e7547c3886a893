"""Bucketed, sorted catalog tables that downstream jobs can join and aggregate without a shuffle.

Tables in a directory share their bucket keys and bucket count, and are replaced together. Layout
metadata is stored alongside the data files, so any application can register a table in its own
catalog, even without sharing a metastore with the writer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardsignal.functions.sql_text import text_sql
from wardsignal.sources import files, outputs
from wardsignal.sources.catalog import draft_name

_LAYOUT_FILE = "_layout.json"


@contextmanager
def storing_bucketed(
    spark: SparkSession, folder: str, keys: Sequence[str], buckets: int, **about: Any
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function that writes a named bucketed table and returns it for use within the block.

    Each table has one file per bucket, bucketed and sorted by ``keys``, so any two support a bucket
    join. Each bucket is read by a single task, so the keys must be granular enough to avoid skew.

    If the block succeeds, its tables atomically replace those in ``folder``, so readers never see
    a mix of tables from different runs. ``about`` is stored with them as metadata.
    """
    if files.list_dir(spark, folder) and outputs.read_metadata(spark, folder) is None:
        raise FileExistsError(f"will not replace {folder}: it holds no bucketed tables")

    with outputs.replacing(spark, folder, about) as staging_dir, ExitStack() as stack:

        def write_table(df: DataFrame, name: str) -> DataFrame:
            staging_table = stack.enter_context(draft_name(spark))
            writer = (
                df.repartition(buckets, *keys)
                .write.bucketBy(buckets, *keys)
                .sortBy(*keys)
            )
            writer.saveAsTable(
                staging_table, format="parquet", path=f"{staging_dir}/{name}"
            )
            layout = {
                "columns": df.schema.toNullable().toDDL(),
                "keys": keys,
                "buckets": buckets,
            }
            files.create_json_atomic(
                spark, f"{staging_dir}/{name}/{_LAYOUT_FILE}", layout
            )
            return spark.table(staging_table)

        yield write_table


def read_bucketed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Register and read a table written by ``storing_bucketed``.

    The catalog name is derived deterministically from the table's location and layout.
    """
    location = files.qualify_path(
        spark, f"{outputs.resolve_read_path(spark, folder)}/{name}"
    )
    if not files.exists(spark, f"{location}/{_LAYOUT_FILE}"):
        raise FileNotFoundError(f"there is no bucketed table {name} in {folder}")
    layout = files.read_json(spark, f"{location}/{_LAYOUT_FILE}")
    keys = ", ".join(layout["keys"])
    table_ddl = (
        f"({layout['columns']}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys})"
        f" INTO {layout['buckets']:d} BUCKETS LOCATION {text_sql(location)}"
    )
    table_name = f"{name}_{hashlib.sha256(table_ddl.encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)
