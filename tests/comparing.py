"""Test helpers for comparing job results with reference SQL and inspecting plans and files."""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
from pyspark.sql import DataFrame, DataFrameWriter, Row


def run_sql(source_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``source_dir`` and return column names and rows."""
    connection = duckdb.connect()
    try:
        for table_path in Path(source_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()
    finally:
        connection.close()


def assert_matches_sql(result_df: DataFrame, source_dir: str | Path, sql: str) -> None:
    columns, expected = run_sql(source_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal, ignoring order and comparing floats to nine digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return type(got) is type(wanted) and got == wanted


def pairwise_auc(rows: Iterable[Row]) -> float:
    """Compute ROC AUC by brute force over all case-control pairs."""
    rows = list(rows)
    cases, controls = (
        [row.probability for row in rows if row.label == label] for label in (1, 0)
    )
    return float((np.sign(np.subtract.outer(cases, controls)) + 1).mean() / 2)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_written_by_thread() -> Iterator[dict[int, list[str]]]:
    """Capture the physical plan of each DataFrame written to Parquet, grouped by thread id."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans[threading.get_ident()].append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
