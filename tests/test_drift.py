"""Tests for the population stability index (PSI) against hand-computed results."""

import math

import pytest

from tests.comparing import assert_same_rows
from wardsignal.operators.drift import compute_baseline, compute_psi
from wardsignal.plans import monitoring
from wardsignal.sources.literals import create_local_dataframe

FEATURES_SCHEMA = "month string, pulse double, never double"
FEATURES = ["pulse", "never"]


def psi(*proportion_pairs):
    return sum((a - b) * math.log(a / b) for a, b in proportion_pairs)


def test_computes_bin_edges_proportions_and_psi(spark):
    values = [0.3] * 5 + [0.1 + 0.2, 2.0, 7.0, None, None]
    reference_df = create_local_dataframe(
        spark, [("then", value, None) for value in values], FEATURES_SCHEMA
    )
    baseline_df = compute_baseline(reference_df, FEATURES)
    assert sorted(baseline_df.collect()) == [
        ("never", [], [0.0] * 10 + [1.0]),
        ("pulse", [0.3] * 7 + [2.0, 7.0], [0.6, *[0.0] * 6, 0.1, 0.1, 0.0, 0.2]),
    ]

    current_df = create_local_dataframe(
        spark, [("now", value, 1.0) for value in (-5.0, 2.0, 2.0, 7.1)], FEATURES_SCHEMA
    )
    result_df = compute_psi(
        reference_df.union(current_df), FEATURES, ["month"], baseline_df
    )
    expected_psi = psi((0.25, 0.6), (0.5, 0.1), (1e-4, 0.1), (0.25, 1e-4), (1e-4, 0.2))
    assert_same_rows(
        result_df.collect(),
        [
            *(("pulse", "then", 10, 0.2, 0.0), ("pulse", "now", 4, 0.0, expected_psi)),
            *(
                ("never", "then", 10, 1.0, 0.0),
                ("never", "now", 4, 0.0, 2 * psi((1, 1e-4))),
            ),
        ],
    )


def test_psi_is_null_for_empty_baseline(spark):
    df = create_local_dataframe(spark, [("now", 1.0, None)], FEATURES_SCHEMA)
    result_df = compute_psi(
        df, FEATURES, ["month"], compute_baseline(df.limit(0), FEATURES)
    )
    expected = [("never", "now", 1, 1.0, None), ("pulse", "now", 1, 0.0, None)]
    assert_same_rows(result_df.collect(), expected)


def test_compares_later_months_to_saved_baseline(
    spark, small_source, hospital, tmp_path
):
    monitoring.feature_drift(spark, small_source, output=str(tmp_path))
    hospital.stay("without vitals")
    baseline_path = str(tmp_path / "baseline")
    result_df = monitoring.feature_drift(
        spark, hospital.write(), baseline=baseline_path
    )
    [proportions] = (
        spark.read.parquet(baseline_path)
        .filter("feature = 'pulse_mean'")
        .select("shares")
        .first()
    )
    expected_psi = psi(
        *zip([1e-4] * 10 + [1], (max(p, 1e-4) for p in proportions), strict=True)
    )
    expected = ("pulse_mean", "2016-07", 3, 1.0, pytest.approx(expected_psi), True)
    assert result_df.filter("feature = 'pulse_mean'").collect() == [expected]
