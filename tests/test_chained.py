"""Tests for iterative imputation by chained regressions."""

import numpy as np
import pandas as pd
import pytest

from wardsignal.models.chained import impute_by_chained_regressions
from wardsignal.models.families import ConvergenceError
from wardsignal.plans import features, preparation
from wardsignal.sources.literals import create_local_dataframe


def prediction(scores, observed, column):
    """Predict ``column`` from the others using ridge regression fitted on its observed rows."""
    design = np.column_stack([np.ones(len(scores)), np.delete(scores, column, axis=1)])
    x = design[observed[:, column]]
    y = scores[observed[:, column], column]
    penalty = 0.1 * len(y) * np.diag(np.arange(x.shape[1]) > 0)
    return design @ np.linalg.solve(x.T @ x + penalty, x.T @ y)


def standardize(values, reference):
    return (values - np.nanmean(reference, axis=0)) / np.nanstd(reference, axis=0)


def assert_converged(imputed, original):
    observed = ~np.isnan(original)
    np.testing.assert_array_equal(imputed[observed], original[observed])
    non_constant = [len(set(column[~np.isnan(column)])) > 1 for column in original.T]
    scores = standardize(imputed[:, non_constant], original[:, non_constant])
    observed = observed[:, non_constant]
    for column in range(scores.shape[1]):
        residuals = prediction(scores, observed, column) - scores[:, column]
        assert np.abs(residuals[~observed[:, column]]).max(initial=0) <= 1e-3


def run_imputation(spark, values, **options):
    names = [f"x{i}" for i in range(values.shape[1])]
    rows = [
        (i, *row)
        for i, row in enumerate(np.where(np.isnan(values), None, values).tolist())
    ]
    df = create_local_dataframe(
        spark, rows, ", ".join(["id int", *(f"{name} double" for name in names)])
    )
    result = impute_by_chained_regressions(df, names, **options)
    return np.array([row[1:] for row in sorted(result.rows.collect())], float), result


@pytest.fixture(scope="module")
def gappy():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(900, 2)) @ rng.normal(size=(2, 5))
    values += rng.normal(size=values.shape)
    values = (values * [1, 10, 0.1, 50, 3] + [0, 80, 37, 1e6, 0]).round(1)
    values[rng.random(values.shape) < [0, 0.1, 0.3, 0.6, 0.9]] = np.nan
    return np.vstack([values, values[:50], np.full((2, 5), np.nan)])


def test_imputation_matches_column_by_column_reference(spark, gappy):
    observed = ~np.isnan(gappy)
    scores = np.nan_to_num(standardize(gappy, gappy))
    for column in list(range(5)) * 200:
        missing = ~observed[:, column]
        scores[missing, column] = prediction(scores, observed, column)[missing]

    imputed, result = run_imputation(spark, gappy)
    assert_converged(imputed, gappy)
    np.testing.assert_allclose(standardize(imputed, gappy), scores, atol=2e-3)
    np.testing.assert_array_equal(imputed[:50], imputed[900:950])
    assert (
        list(result.cells.values()) == list((~observed).sum(axis=0))
        and result.rounds > 2
    )


def test_raises_when_imputation_does_not_converge(spark, gappy):
    with pytest.raises(ConvergenceError, match="after 2 rounds"):
        run_imputation(spark, gappy, max_rounds=2)


def test_regressions_ignore_all_null_and_constant_columns(spark):
    nan = np.nan
    imputed, result = run_imputation(
        spark, np.array([[nan, 0, 1], [nan, nan, 5], [nan, 0, nan]])
    )
    np.testing.assert_allclose(imputed, [[nan, 0, 1], [nan, 0, 5], [nan, 0, 3]])
    assert result.cells == {"x0": 0, "x1": 1, "x2": 1}
    assert run_imputation(spark, np.empty((0, 2)))[0].size == 0


@pytest.mark.parametrize("records", ["source", "large_source", "awkward_source"])
def test_job_converges_and_reports_imputed_cell_counts(
    spark, request, tmp_path, records
):
    source = request.getfixturevalue(records)
    result_df = preparation.impute_chained(spark, source, output=str(tmp_path))
    raw_rows = sorted(
        features.anchor_features(spark, source).select(result_df.columns).collect()
    )
    imputed_rows = sorted(result_df.collect())
    assert [row[:2] for row in imputed_rows] == [row[:2] for row in raw_rows] and len(
        result_df.columns
    ) == 23
    imputed, original = (
        np.array([row[2:] for row in rows], float) for rows in (imputed_rows, raw_rows)
    )
    assert_converged(imputed, original)
    report_pdf = pd.read_parquet(tmp_path / "filled_cells")
    assert (
        report_pdf.filled_cells.sum()
        == np.isnan(original).sum() - np.isnan(imputed).sum()
        > 0
    )
