"""Tests for calibrating model probabilities to observed rapid response call rates."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import get_file_mtimes
from tests.hospital import STUDY
from wardsignal import open_records
from wardsignal.models.calibration import Calibration
from wardsignal.models.families import BoostedTrees
from wardsignal.models.risk_model import RiskModel
from wardsignal.operators.model_input import model_rows
from wardsignal.plans import backtest
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.workspace import stage

SCORES_SCHEMA = "model_probability_of_rrt double, label int"


def reference_isotonic_regression(train_scores, labels, query_scores):
    """Fit and predict using the max-min formula: max over starts of the min mean over ends."""
    unique_scores, score_indices = np.unique(train_scores, return_inverse=True)
    cum_counts, cum_positives = (
        np.append(0, np.bincount(score_indices, w).cumsum()) for w in (None, labels)
    )
    fitted = [
        (
            (cum_positives[i + 1 :] - cum_positives[: i + 1, None])
            / (cum_counts[i + 1 :] - cum_counts[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(unique_scores))
    ]
    return np.interp(query_scores, unique_scores, fitted)


def test_calibration_matches_isotonic_regression_across_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("wardsignal.models.calibration._LEVELS_PER_TASK", 20)
    rng = np.random.default_rng(0)
    train_scores = np.append(rng.integers(20, 280, 2000) / 300, [0.5] * 1000)
    labels = (rng.random(len(train_scores)) < train_scores**2).astype(int)
    train_df = create_local_dataframe(
        spark, zip(train_scores.tolist(), labels.tolist(), strict=True), SCORES_SCHEMA
    )
    query_scores = np.linspace(0, 1, 1001)
    query_df = create_local_dataframe(
        spark, [(value, 0) for value in query_scores.tolist()], SCORES_SCHEMA
    )
    actual = sorted(Calibration.fit(train_df, "model").apply(query_df).collect())
    expected = reference_isotonic_regression(train_scores, labels, query_scores)
    np.testing.assert_allclose(
        [row.calibrated_probability for row in actual], expected, atol=1e-12
    )


def test_empty_calibration_returns_null_and_rejects_model_mismatch(spark, tmp_path):
    path = str(tmp_path / "mapping")
    Calibration.fit(create_local_dataframe(spark, [], SCORES_SCHEMA), "one").save(
        spark, path
    )
    scores_df = create_local_dataframe(spark, [(0.5, 1)], SCORES_SCHEMA)
    assert Calibration.load(spark, path, "one").apply(scores_df).collect() == [
        (0.5, 1, None)
    ]
    with pytest.raises(ValueError, match="another model"):
        Calibration.load(spark, path, "other")


def test_job_calibrates_on_held_out_stays_and_rejects_model_mismatch(
    spark, source, tmp_path
):
    paths = {"model": str(tmp_path / "model"), "output": str(tmp_path / "backtest")}
    model_input_df = stage(model_rows(open_records(spark, source), STUDY))
    model = RiskModel.train(
        model_input_df, STUDY, BoostedTrees(trees=3, learning_rate=0.3)
    )
    model.save(spark, paths["model"])
    hourly_pdf = backtest.calibrated_risk(spark, source, **paths).toPandas()

    split_by_stay = (
        hourly_pdf.groupby("encntr_id")
        .part.agg(set)
        .map(lambda splits: "+".join(splits))
    )
    split_fractions = split_by_stay.value_counts(normalize=True).to_dict()
    assert split_fractions == pytest.approx(
        {"train": 0.7, "calibration": 0.15, "test": 0.15}, abs=0.06
    )
    for row in model.with_split(model_input_df).collect():
        assert (
            row.encntr_id not in split_by_stay
            or (split_by_stay[row.encntr_id] == "train") != row.is_test
        )

    calibration_pdf = hourly_pdf[hourly_pdf.part == "calibration"]
    test_pdf = hourly_pdf[hourly_pdf.part == "test"]
    expected = reference_isotonic_regression(
        calibration_pdf.model_probability_of_rrt,
        calibration_pdf.label,
        hourly_pdf.model_probability_of_rrt,
    )
    np.testing.assert_allclose(hourly_pdf.calibrated_probability, expected, atol=1e-12)
    assert (
        0
        < calibration_pdf.label.mean()
        == pytest.approx(calibration_pdf.calibrated_probability.mean())
    )

    [brier] = pd.read_parquet(tmp_path / "backtest" / "brier_scores").itertuples(
        index=False
    )
    expected_brier = [
        ((test_pdf[name] - test_pdf.label) ** 2).mean()
        for name in hourly_pdf.columns[-2:]
    ]
    assert (
        brier == pytest.approx((len(test_pdf), *expected_brier))
        and expected_brier[1] < expected_brier[0] / 10
    )
    expected_reliability = test_pdf.groupby(
        np.floor(10 * test_pdf.model_probability_of_rrt + 0.5)
    ).agg(
        n=("label", "size"),
        chance=("calibrated_probability", "mean"),
        share=("label", "mean"),
    )
    actual_reliability = pd.read_parquet(tmp_path / "backtest" / "reliability")
    np.testing.assert_allclose(actual_reliability, expected_reliability.reset_index())

    mtimes_before = get_file_mtimes(paths["output"])
    RiskModel.train(model_input_df, STUDY, BoostedTrees(trees=1)).save(
        spark, paths["model"]
    )
    for job in (backtest.calibrated_risk, backtest.call_lead_times):
        with pytest.raises(ValueError, match="another model made the scores"):
            job(spark, source, **paths)
    assert get_file_mtimes(paths["output"]) == mtimes_before
