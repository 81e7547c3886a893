"""Multivariate imputation by chained ridge regressions (van Buuren, 2011).

Each column is regressed on all others over the rows where it is observed, with the predictors
imputed by their own regressions. Given the coefficients, a row's missing values solve a small
linear system, so only the coefficients change between iterations and no imputed table is stored.

Imputation is linear within a missingness pattern, and a regression needs only the Gram matrix. Rows
with the same pattern are therefore first compressed to the R factor of their QR decomposition,
which has the same Gram matrix and no more rows than columns. The iterations read only these
factors, and the full table is scanned three times.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsignal.functions.sql_text import double_sql
from wardsignal.models.families import ConvergenceError
from wardsignal.models.sums import map_over_rows, sum_over_rows
from wardsignal.operators.impute import fill_constants
from wardsignal.operators.statistics import to_long
from wardsignal.sources.workspace import stage

# Full steps can oscillate indefinitely, so updates are damped by half. Anderson mixing of recent
# iterates speeds up convergence near the solution but can diverge far from it, so it starts late
# and stops if it fails.
_STEP_SIZE = 0.5
_MIXING_HISTORY_SIZE = 6
_MIXING_ROUNDS = range(15, 50)
_ROWS_PER_TASK = 50_000


class ImputationResult(NamedTuple):
    """The imputed ``rows``, ``rounds`` to convergence, and imputed ``cells`` count per column."""

    rows: DataFrame
    rounds: int
    cells: dict[str, int]


def impute_by_chained_regressions(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    penalty: float = 0.1,
    tolerance: float = 1e-3,
    max_rounds: int = 200,
) -> ImputationResult:
    """Impute nulls in the double ``columns`` of staged ``rows``, leaving observed values unchanged.

    Columns are standardized using their observed values. Each regression minimizes its mean
    squared error plus ``penalty`` times its squared slopes. Every imputed value converges to within
    ``tolerance`` of the prediction of a regression on the returned rows, or ``ConvergenceError`` is
    raised. A constant column is filled with its value, and an all-null column stays null.
    """
    if min(penalty, tolerance, max_rounds) <= 0:
        raise ValueError("penalty, tolerance and max_rounds must be positive")
    agg_exprs = (
        "min(value) AS low",
        "max(value) AS high",
        "count_if(value IS NULL) AS gaps",
    )
    agg_exprs += ("avg(value) AS mean", "stddev_pop(value) AS deviation")
    by_column = to_long(rows, columns).groupBy("feature")
    stats = sorted(by_column.agg(*map(F.expr, agg_exprs)).collect())
    imputed_counts = dict.fromkeys(columns, 0) | {
        c.feature: c.gaps for c in stats if c.low is not None
    }
    rows = fill_constants(rows, {c.feature: c.low for c in stats if c.low == c.high})
    non_constant = [c for c in stats if c.low != c.high]
    if not any(column.gaps for column in non_constant):
        return ImputationResult(rows, 0, imputed_counts)

    scaling = {
        c.feature: (double_sql(c.mean), double_sql(c.deviation)) for c in non_constant
    }
    z_scores = (
        f"nvl(({c} - {mean}) / {std}, double('NaN'))"
        for c, (mean, std) in scaling.items()
    )
    values = F.expr(f"array(1D, {', '.join(z_scores)})")
    compressed = _compress_by_missing_pattern(rows, values)
    coefficients, rounds = _solve_fixed_point(
        compressed, len(scaling) + 1, penalty, tolerance, max_rounds
    )
    unscaled_columns = {
        name: F.expr(f"coalesce({name}, {mean} + {std} * _filled[{index}])")
        for index, (name, (mean, std)) in enumerate(scaling.items(), 1)
    }
    imputed = map_over_rows(rows, values, _make_imputer(coefficients), "_filled")
    return ImputationResult(
        imputed.withColumns(unscaled_columns).drop("_filled"), rounds, imputed_counts
    )


def _compress_by_missing_pattern(rows: DataFrame, values: Column) -> DataFrame:
    """Compress ``values`` to fewer rows, preserving the Gram matrix of each missingness pattern."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = batch[0].flatten().to_numpy().reshape(len(batch), -1)
            boundaries = (
                np.flatnonzero(np.diff(np.isnan(matrix), axis=0).any(axis=1)) + 1
            )
            factors = [
                np.where(
                    np.isnan(group[0]),
                    np.nan,
                    np.linalg.qr(np.nan_to_num(group), mode="r"),
                )
                for group in np.split(matrix, boundaries)
            ]
            yield pa.record_batch({"values": list(np.vstack(factors))})

    sorted_by_pattern = rows.select(values.alias("values")).sortWithinPartitions(
        F.expr("transform(values, value -> isnan(value))")
    )
    compressed = stage(
        sorted_by_pattern.mapInArrow(compress_partition, "values array<double>")
    )
    return compressed.coalesce(compressed.count() // _ROWS_PER_TASK + 1)


def _solve_fixed_point(
    compressed: DataFrame, width: int, penalty: float, tolerance: float, max_rounds: int
) -> tuple[np.ndarray, int]:
    """Impute and refit until convergence; return the coefficients (a row per column) and rounds."""
    coefficients = np.zeros((width, width))
    history = deque(maxlen=_MIXING_HISTORY_SIZE)
    for round_nbr in range(1, max_rounds + 1):
        gram_matrices = _compute_gram_matrices(compressed, coefficients)
        update = _fit_regressions(gram_matrices, penalty) - coefficients
        # The sum of squared errors over a column's imputed values bounds its largest squared error.
        squared_errors = np.einsum(
            "ci,cij,cj->c", update, gram_matrices[0] - gram_matrices, update
        )
        if squared_errors.max() <= tolerance**2:
            return coefficients, round_nbr
        is_diverging = history and np.linalg.norm(update) > 2 * np.linalg.norm(
            history[-1][1]
        )
        if is_diverging or round_nbr not in _MIXING_ROUNDS:
            history.clear()
        history.append(((coefficients + _STEP_SIZE * update).ravel(), update.ravel()))
        iterate_diffs, update_diffs = np.diff(history, axis=0).swapaxes(0, 1)
        mixing_weights = np.linalg.lstsq(update_diffs.T, update.ravel(), rcond=1e-6)[0]
        coefficients = (history[-1][0] - mixing_weights @ iterate_diffs).reshape(
            width, width
        )
    raise ConvergenceError(
        f"the filled values had not settled after {max_rounds} rounds"
    )


def _make_imputer(coefficients: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that jointly imputes each row's missing values from the regressions."""

    def impute(matrix: np.ndarray) -> np.ndarray:
        patterns, pattern_indices = np.unique(
            np.isnan(matrix), axis=0, return_inverse=True
        )
        inverses = np.linalg.inv(
            np.eye(len(coefficients)) - patterns[:, :, None] * coefficients
        )
        return (inverses[pattern_indices] * np.nan_to_num(matrix)[:, None, :]).sum(
            axis=2
        )

    return impute


def _compute_gram_matrices(
    compressed: DataFrame, coefficients: np.ndarray
) -> np.ndarray:
    """For each column, compute the Gram matrix of the imputed rows where it was observed."""
    impute = _make_imputer(coefficients)
    width = len(coefficients)

    def aggregate_batch(matrix: np.ndarray) -> np.ndarray:
        imputed = impute(matrix)
        return np.ravel(
            [
                imputed[observed].T @ imputed[observed]
                for observed in ~np.isnan(matrix.T)
            ]
        )

    return sum_over_rows(compressed, F.col("values"), aggregate_batch).reshape(
        width, width, width
    )


def _fit_regressions(gram_matrices: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a ridge regression for each column except column 0, the unpenalized intercept."""
    indices = np.arange(len(gram_matrices))
    coefficients = np.zeros(gram_matrices.shape[1:])
    for column in indices[1:]:
        ridge_gram = gram_matrices[column] / gram_matrices[column, 0, 0] + np.diag(
            penalty * (indices > 0)
        )
        predictors = indices != column
        coefficients[column, predictors] = np.linalg.solve(
            ridge_gram[np.ix_(predictors, predictors)], ridge_gram[predictors, column]
        )
    return coefficients
