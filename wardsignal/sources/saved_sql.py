"""Saved Spark SQL queries over the source tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardsignal.sources.records import Records
from wardsignal.sources.schemas import SCHEMAS


def run_saved_query(
    spark: SparkSession,
    records: Records,
    query_name: str,
    parameters: Mapping[str, Any] | None = None,
    query_dir: str | None = None,
) -> DataFrame:
    """Run ``<query_name>.sql`` from ``query_dir``, which defaults to the package's bundled queries.

    Every source table named in the SQL is registered as a temporary view. Parameters use ``:name``
    syntax and are bound by Spark, never interpolated into the SQL.
    """
    sql_dir = (
        Path(query_dir) if query_dir else resources.files(__package__) / "saved_queries"
    )
    sql = (sql_dir / f"{query_name}.sql").read_text(encoding="utf-8")
    for table_name in SCHEMAS.keys() & set(re.findall(r"\w+", sql.lower())):
        records[table_name].createOrReplaceTempView(table_name)
    return spark.sql(sql, args=dict(parameters or {}))
