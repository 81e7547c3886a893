"""Access to the source tables, in a directory of Parquet datasets or in a catalog database."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardsignal.functions.sql_text import is_in
from wardsignal.session import (
    ADAPTIVE_SETTINGS,
    apply_defaults,
    configure_shuffle_partitions,
)
from wardsignal.sources import files
from wardsignal.sources.schemas import SCHEMAS

DATABASE_PREFIX = "database:"


class SourceError(ValueError):
    """A source table is missing or does not match its declared schema."""


class Records:
    """Lazily loaded source tables, accessed by name: ``records["encounter"]``."""

    def __init__(self, loader: Callable[[str], DataFrame]) -> None:
        self._load = loader
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._load(name)
        return self._tables[name]

    def replace(self, **overrides: DataFrame) -> Records:
        """Return a copy with the given tables overridden, for example by filtered versions."""
        return Records(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def of_stays(self, stays: DataFrame | Sequence[str] | None) -> Records:
        """Return a copy in which every table with an ``encntr_id`` column is filtered to ``stays``.

        ``stays`` is a list of IDs or a DataFrame with ``encntr_id``. None disables the filter.
        """

        def load_filtered_table(name: str) -> DataFrame:
            df = self[name]
            if stays is None or "encntr_id" not in df.columns:
                return df
            if isinstance(stays, DataFrame):
                return df.join(stays.select("encntr_id"), "encntr_id", "left_semi")
            return df.filter(is_in("encntr_id", stays))

        return Records(load_filtered_table)


def open_records(spark: SparkSession, source: str) -> Records:
    """Open ``source``: a directory containing ``<table>.parquet``, or ``database:<name>``.

    Each table is validated against its declared schema on first access, because columns missing
    from Parquet files would otherwise be read as null.

    Also configures skew handling and the number of shuffle partitions unless the session sets them.
    """
    if not source:
        raise SourceError("a source folder or database is required")
    apply_defaults(spark, ADAPTIVE_SETTINGS)
    source = str(source).rstrip("/")
    if source.startswith(DATABASE_PREFIX):
        return Records(
            partial(_read_catalog_table, spark, source.removeprefix(DATABASE_PREFIX))
        )
    configure_shuffle_partitions(
        spark, partial(files.size_in_bytes, spark, f"{source}/clinical_event.parquet")
    )
    return Records(partial(_read_parquet_table, spark, source))


def _read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    if not spark.catalog.tableExists(f"{database}.{name}"):
        raise SourceError(f"table {name} is missing from database {database}")
    return _enforce_schema(name, spark.table(f"{database}.{name}"))


def _read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        raise SourceError(f"table {name} is missing: there is nothing at {path}")
    return _enforce_schema(name, spark.read.parquet(path))


def _enforce_schema(name: str, df: DataFrame) -> DataFrame:
    actual_types = dict(df.dtypes)
    for field in SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise SourceError(f"table {name} lacks column {field.name}")
        if actual_types[field.name] != expected_type:
            raise SourceError(
                f"column {name}.{field.name} is {actual_types[field.name]}, but must be {expected_type}"
            )
    return (
        df
        if list(actual_types) == SCHEMAS[name].names
        else df.selectExpr(*SCHEMAS[name].names)
    )
