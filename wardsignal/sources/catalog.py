"""Load catalog tables through a staging table, replacing the target once the load completes.

The tables are external, so dropping one does not delete its files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardsignal.functions.sql_text import text_sql
from wardsignal.sources import files, outputs
from wardsignal.sources.sinks import check_safe_to_overwrite

# Table metadata fields that determine how the data files are read.
_TABLE_LAYOUT_KEYS = ("columns", "provider", "partition_columns", "bucket_columns")


@contextmanager
def draft_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external staging table, and drop the table on exit."""
    name = f"draft_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def loading_table(
    like: DataFrame,
    name: str,
    types: Mapping[str, str],
    *,
    replace: bool = False,
    path: str | None = None,
) -> Iterator[str]:
    """Yield the name of an empty staging table to append to, and publish it as ``name`` on success.

    The table has the columns of ``like`` with the data types in ``types``. Its files are written to
    ``path``, or under the database directory by default. Readers of ``name`` see the existing table
    until the block exits, and a failed block leaves it unchanged. The previous data is backed up
    rather than deleted; a managed table is renamed to ``<name>_replaced_<time>``.
    """
    spark = like.sparkSession
    untyped_cols = [column for column in like.columns if column not in types]
    if untyped_cols:
        raise ValueError(f"no type is given for {', '.join(untyped_cols)}")
    existing_meta = _describe_table(spark, name)
    if existing_meta and not replace:
        raise ValueError(f"table {name} already exists")
    if existing_meta.get("type") == "VIEW":
        raise ValueError(f"will not replace {name}: it is a view")
    location = files.qualify_path(spark, path or _get_default_location(spark, name))
    check_safe_to_overwrite(spark, location)
    schema_ddl = ", ".join(f"`{column}` {types[column]}" for column in like.columns)

    def create_table(table: str, folder: str) -> None:
        spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING parquet LOCATION {text_sql(folder)}"
        )

    with outputs.replacing(spark, location) as staging_dir, draft_name(
        spark
    ) as staging_table:
        files.make_dir(spark, staging_dir)
        create_table(staging_table, staging_dir)
        yield staging_table
        target_meta = _describe_table(spark, staging_table) | {"location": location}
        if existing_meta.get("type") == "MANAGED":
            backup_table = f"{name}_replaced_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
            spark.sql(f"ALTER TABLE {name} RENAME TO {backup_table}")

    # Keep the catalog entry if it already matches, so the table stays available in routine reruns.
    if any(
        existing_meta.get(key) != target_meta.get(key)
        for key in ("type", "location", *_TABLE_LAYOUT_KEYS)
    ):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        create_table(name, location)
    spark.catalog.refreshTable(name)


def append_table(df: DataFrame, name: str) -> int:
    """Append ``df`` to a catalog table by column name and return the number of rows inserted."""
    types = dict(df.sparkSession.table(name).dtypes)
    if sorted(types) != sorted(df.columns):
        raise ValueError(
            f"table {name} has the columns {list(types)}, not {df.columns}"
        )
    observation = Observation()
    cast_df = df.selectExpr(
        *(f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in types.items())
    )
    cast_df.observe(observation, F.count("*").alias("rows")).write.insertInto(name)
    return observation.get["rows"]


def overwrite_table(
    df: DataFrame,
    name: str,
    types: Mapping[str, str] | None = None,
    path: str | None = None,
) -> int:
    """Overwrite table ``name`` with ``df`` via ``loading_table`` and return the row count."""
    with loading_table(
        df, name, types or dict(df.dtypes), replace=True, path=path
    ) as staging_table:
        return append_table(df, staging_table)


def _describe_table(spark: SparkSession, name: str) -> dict[str, Any]:
    """Return a table's catalog metadata, or an empty dict if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    if "location" in metadata:
        metadata["location"] = files.qualify_path(spark, metadata["location"])
    return metadata


def _get_default_location(spark: SparkSession, name: str) -> str:
    database, _, table = name.replace("`", "").rpartition(".")
    db_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{db_uri}/{table.lower()}"
