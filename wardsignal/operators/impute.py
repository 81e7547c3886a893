"""Missing value imputation and feature scaling.

Each function computes column statistics in one pass and applies them in another, so stage the
input first if it is expensive to recompute.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.functions.sql_text import double_sql
from wardsignal.operators.statistics import quantile, rank_values, to_long

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_DEPENDENCE_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """A column's mean and its population standard deviation after mean imputation."""

    mean: float | None
    deviation: float


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    stats = (
        to_long(df, columns)
        .groupBy("feature")
        .agg(
            F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            F.expr("if(min(value) < max(value), var_pop(value), 0) AS variance"),
            F.expr("count(value) / count(*) AS present"),
        )
    )
    moments = {
        row.feature: Moments(row.mean, math.sqrt(row.variance * row.present))
        for row in stats.collect()
    }
    return {column: moments.get(column, Moments(None, 0.0)) for column in columns}


def fill_constants(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls in the given numeric columns; a value of None leaves its column unchanged."""
    return df.selectExpr(
        *(
            (
                f"coalesce(`{c}`, {double_sql(values[c])}) AS `{c}`"
                if c in values
                else f"`{c}`"
            )
            for c in df.columns
        )
    )


def fill_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    moments = compute_column_moments(df, columns)
    return fill_constants(df, {column: moments[column].mean for column in columns})


def fill_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with exact medians, unlike Spark ML's ``Imputer``, which approximates them."""
    ranked = rank_values(to_long(df, columns), "value", ["feature"], {"n": F.lit(True)})
    medians = ranked.groupBy("feature").agg(quantile("n", 0.5))
    return fill_constants(df, dict(medians.collect()))


def standard_score_sql(column: str, moments: Moments) -> str:
    """Return SQL for a column's z-score; nulls and constant columns evaluate to 0."""
    if moments.deviation == 0:
        return "0D"
    mean = double_sql(moments.mean)
    stddev = double_sql(moments.deviation)
    return f"coalesce((`{column}` - {mean}) / {stddev}, 0D)"


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute ``columns`` with their means, then scale them to mean 0 and population variance 1."""
    moments = compute_column_moments(df, columns)
    return df.withColumns(
        {c: F.expr(standard_score_sql(c, moments[c])) for c in columns}
    )


def fill_by_regression(
    df: DataFrame, response: str, predictors: Sequence[str]
) -> DataFrame:
    """Impute ``response`` from a least-squares fit, and add ``was_filled`` and ``r_squared``.

    Nothing is imputed if the fit is not unique. Raises ``ValueError`` if a row that needs
    imputation has a null predictor.
    """
    has_predictors = " AND ".join(f"{column} IS NOT NULL" for column in predictors)
    if not df.filter(f"{response} IS NULL AND NOT ({has_predictors})").isEmpty():
        raise ValueError(
            f"cannot fill {response} where one of {list(predictors)} is null"
        )
    complete_rows = df.filter(f"{response} IS NOT NULL AND {has_predictors}")
    prediction_sql, r_squared = _fit_least_squares(complete_rows, response, predictors)
    return df.withColumns(
        {
            response: F.expr(f"coalesce({response}, {prediction_sql})"),
            "was_filled": F.expr(
                f"{response} IS NULL AND ({prediction_sql}) IS NOT NULL"
            ),
            "r_squared": F.expr(double_sql(r_squared)),
        }
    )


def _fit_least_squares(
    df: DataFrame, response: str, predictors: Sequence[str]
) -> tuple[str, float | None]:
    """Fit OLS from the column covariances and return the prediction SQL and R squared."""
    columns = [*predictors, response]
    count, has_variance, means, covariances = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'min({c}) < max({c})' for c in columns)})",
        f"array({', '.join(f'avg({c})' for c in columns)})",
        f"array({', '.join(f'covar_pop({a}, {b})' for a in columns for b in columns)})",
    ).first()
    no_fit = double_sql(None), None
    if count <= len(predictors) or not all(has_variance[:-1]):
        return no_fit
    covariance = np.reshape(covariances, (len(columns), len(columns)))
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < _DEPENDENCE_TOLERANCE
    ):
        return no_fit
    slopes = np.linalg.solve(cov_xx, cov_xy)
    terms = [
        f"{double_sql(slope)} * ({column} - {double_sql(mean)})"
        for column, slope, mean in zip(predictors, slopes, means[:-1], strict=True)
    ]
    r_squared = slopes @ cov_xy / covariance[-1, -1] if has_variance[-1] else None
    return " + ".join([double_sql(means[-1]), *terms]), r_squared
