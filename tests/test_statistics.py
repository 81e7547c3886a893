"""Test statistics, metrics and imputation against NumPy and hand-computed values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, pairwise_auc
from wardsignal.operators import impute, metrics, statistics
from wardsignal.sources.literals import create_local_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_grouped_df(spark, **groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return create_local_dataframe(spark, rows, "name string, x double")


def predictions(spark, labels, probabilities):
    rows = zip(labels, probabilities, strict=True)
    return create_local_dataframe(spark, rows, "label int, probability double")


def test_describe(spark):
    large_values = (1e9 + np.random.default_rng(0).normal(size=2000).round(2)).tolist()
    df = make_grouped_df(
        spark,
        big=large_values,
        small=[1, 2, 3, 4, None],
        one=[7],
        none=[None],
        flat=[0.1] * 3,
    )
    result = {
        row[0]: row[1:] for row in statistics.describe(df, "x", ["name"]).collect()
    }
    quartiles = np.percentile(large_values, [0, 25, 50, 75, 100])
    expected = (2000, np.mean(large_values), np.std(large_values, ddof=1), *quartiles)
    assert result["big"] == pytest.approx(expected, rel=0, abs=1e-5)
    assert result["small"] == pytest.approx(
        (4, 2.5, (5 / 3) ** 0.5, 1, 1.75, 2.5, 3.25, 4)
    )
    assert result["one"] == (1, 7, None, 7, 7, 7, 7, 7)
    assert result["none"] == (0, *[None] * 7)
    assert result["flat"][2] == 0


def test_histogram_edges_and_empty_bins(spark):
    df = make_grouped_df(spark, spread=[0, 1, 1, 4, None], flat=[5, 5])
    result = statistics.histogram(df, "x", ["name"], F.lit(4))
    spread_bins = [
        ("spread", i, i + 0.0, i + 1.0, n, n / 4) for i, n in enumerate([1, 2, 0, 1])
    ]
    flat_bins = [
        ("flat", i, 4.5 + i / 4, 4.75 + i / 4, n, n * 2.0)
        for i, n in enumerate([0, 0, 2, 0])
    ]
    assert_same_rows(result.collect(), spread_bins + flat_bins)


def test_ks_test_handles_ties(spark):
    df = make_grouped_df(spark, a=[1, 2, 3, 4], b=[3, 4, 5, 6])
    result = statistics.ks_test(df, "x", [], F.col("name") == "a").first()
    assert (result.n_a, result.n_b, result.ks_d, result.rejected) == (4, 4, 0.5, False)
    assert result.critical_value == pytest.approx(1.36 / 2**0.5)


def test_kolmogorov_tail_matches_published_values(spark):
    tails = {
        0.0: 1.0,
        0.01: 1.0,
        0.5: 0.9639452,
        1.0: 0.2699997,
        1.36: 0.0494859,
        2.0: 0.0006709,
    }
    actual = (
        make_grouped_df(spark, x=tails)
        .select(statistics.kolmogorov_tail(F.col("x")))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(list(tails.values()), abs=1e-7)


def test_metrics_match_hand_computed_values(spark):
    scored_df = predictions(spark, [0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8])
    assert tuple(metrics.binary_metrics(scored_df).first()) == (
        4,
        2,
        0.875,
        1.0,
        0.5,
        1,
        0,
        1,
        2,
    )
    counts = [(0, 0, 2), (0, 1, 0), (1, 0, 1), (1, 1, 1)]
    assert_same_rows(metrics.confusion_counts(scored_df).collect(), counts)
    report = [("0", 2 / 3, 1.0, 0.8, 2), ("1", 1.0, 0.5, 2 / 3, 2)]
    report += [("total", 5 / 6, 0.75, 11 / 15, 4)]
    assert_same_rows(metrics.classification_report(scored_df).collect(), report)
    nonempty_bins = {1: (1, 0, 0.1), 4: (2, 1, 0.4), 8: (1, 1, 0.8)}
    distribution = [
        (score, *nonempty_bins.get(score, (0, 0, None))) for score in range(11)
    ]
    assert_same_rows(metrics.score_distribution(scored_df).collect(), distribution)


def test_auc_matches_pairwise_reference(spark):
    rng = np.random.default_rng(1)
    probabilities = rng.random(3000).round(3)
    labels = (rng.random(3000) < probabilities).astype(int)
    scored_df = predictions(spark, labels, probabilities)
    expected = pairwise_auc(scored_df.collect())
    assert metrics.binary_metrics(scored_df).first().auc == pytest.approx(expected)


@pytest.mark.parametrize("labels", [[], [0, 0]])
def test_metrics_without_positive_labels(spark, labels):
    scored_df = predictions(spark, labels, [0.2] * len(labels))
    result = metrics.binary_metrics(scored_df).first()
    assert (result.anchors, result.auc, result.precision, result.recall) == (
        len(labels),
        None,
        0,
        0,
    )
    assert ("1", 0, 0, 0, 0) in map(
        tuple, metrics.classification_report(scored_df).collect()
    )


@pytest.fixture
def gappy(spark):
    rows = [(value, 0.1 if value else None, None) for value in (1, 2, 3, 10, None)]
    return create_local_dataframe(
        spark, rows, "varied double, flat double, empty double"
    )


def test_mean_and_median_imputation(gappy):
    assert tuple(impute.fill_means(gappy, gappy.columns).collect()[-1]) == (
        4.0,
        0.1,
        None,
    )
    assert tuple(impute.fill_medians(gappy, gappy.columns).collect()[-1]) == (
        2.5,
        0.1,
        None,
    )


def test_standardize_includes_imputed_values_in_stddev(gappy):
    scaled = np.array(impute.standardize(gappy, gappy.columns).collect())
    imputed = np.array([1, 2, 3, 10, 4])
    assert scaled[:, 0] == pytest.approx((imputed - 4) / imputed.std())
    assert not scaled[:, 1:].any()


def run_regression_imputation(spark, rows):
    df = create_local_dataframe(spark, rows, "a double, b double, y double")
    return impute.fill_by_regression(df, "y", ["a", "b"]).collect()


def test_regression_imputation_matches_least_squares(spark):
    observed = (
        np.random.default_rng(2).normal(size=(40, 3)) @ np.triu(np.ones((3, 3))) + 50
    )
    design = np.column_stack([observed[:, :2], np.ones(40)])
    weights, [residual], *_ = np.linalg.lstsq(design, observed[:, 2])
    *complete_rows, imputed_row = run_regression_imputation(
        spark, [*observed.tolist(), (51.0, 48.0, None)]
    )
    assert imputed_row.was_filled and imputed_row.y == pytest.approx(
        weights @ [51, 48, 1]
    )
    assert imputed_row.r_squared == pytest.approx(
        1 - residual / (40 * observed[:, 2].var())
    )
    assert [(row.y, row.was_filled) for row in complete_rows] == [
        (y, False) for y in observed[:, 2]
    ]


@pytest.mark.parametrize(
    "known",
    [
        [(1, 2, 3), (2, 5, 4)],
        [(1, 0.1, 3), (2, 0.2, 4), (3, 0.3, 9), (4, 0.4, 1)],
        [(1, 7, 3), (2, 7, 4), (3, 7, 9)],
    ],
    ids=["too few rows", "dependent predictors", "constant predictor"],
)
def test_imputation_is_skipped_without_a_unique_fit(spark, known):
    assert run_regression_imputation(spark, [*known, (1, 1, None)])[-1][2:] == (
        None,
        False,
        None,
    )


def test_constant_response_is_imputed_with_null_r_squared(spark):
    rows = [(1, 2, 5), (2, 1, 5), (4, 4, 5), (9, 9, None)]
    assert run_regression_imputation(spark, rows)[-1][2:] == (
        pytest.approx(5),
        True,
        None,
    )


def test_regression_imputation_rejects_null_predictor(spark):
    with pytest.raises(ValueError, match="cannot fill y"):
        run_regression_imputation(spark, [(1, None, None)])
