"""Tests for the risk model's Spark ML pipeline: persistence, SHAP values and retraining."""

import math
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.comparing import assert_same_rows, pairwise_auc, get_file_mtimes, run_sql
from tests.hospital import STUDY
from wardsignal.functions.clock import instant_ms
from wardsignal.models.explain import read_leaves
from wardsignal.models.families import BoostedTrees
from wardsignal.models.risk_model import RiskModel, pipeline_path
from wardsignal.models.shapley import with_shap_values
from wardsignal.plans import monitoring
from wardsignal.plans.sql import load_sql_statement
from wardsignal.sources.literals import create_local_dataframe

USED_FEATURES = ["age", "pulse_mean", "rr_mean", "smoker"]
FEATURES_SCHEMA = ", ".join(f"{name} double" for name in STUDY.model_features)


def make_features_df(spark, values, labels=None):
    """Build a DataFrame with ``values`` in USED_FEATURES, constant ``chemo`` and the rest null."""
    rows = []
    for i, row_values in enumerate(values):
        features = dict(zip(USED_FEATURES, row_values, strict=True)) | {"chemo": 3.0}
        label = 0 if labels is None else int(labels[i])
        rows.append((str(i), str(i), label, *map(features.get, STUDY.model_features)))
    return create_local_dataframe(
        spark, rows, f"anchor_id string, encntr_id string, label int, {FEATURES_SCHEMA}"
    )


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    rng = np.random.default_rng(0)
    x = rng.integers(0, [9, 9, 9, 2], size=(400, 4)).astype(float)
    labels = (
        np.sin(x[:, 0]) + (x[:, 1] - 4) * (x[:, 3] - 0.5) + rng.normal(x[:, 2] / 4) > 1
    )
    values = np.where(rng.random(x.shape) < 0.15, None, x).tolist()
    features_df = make_features_df(spark, values, labels)
    model_dir = str(tmp_path_factory.mktemp("model"))
    settings = BoostedTrees(trees=5, learning_rate=0.3, max_depth=5)
    model = RiskModel.train(features_df, STUDY, settings, test_share=0)
    model.save(spark, model_dir)
    return SimpleNamespace(
        rows=features_df, values=values, folder=model_dir, fitted=model
    )


def probabilities(model, df):
    return dict(model.score(df).select("anchor_id", "probability").collect())


def test_pipeline_loads_with_plain_spark_and_scores_unimputed_rows(spark, small):
    pipeline = PipelineModel.load(pipeline_path(small.folder))
    assert all(
        type(stage).__module__.startswith("pyspark.") for stage in pipeline.stages
    )
    scored_rows = pipeline.transform(
        small.rows.select(*reversed(small.rows.columns))
    ).collect()
    expected = probabilities(small.fitted, small.rows)
    assert {row.anchor_id: row.probability[1] for row in scored_rows} == expected

    loaded_model = RiskModel.load(spark, small.folder)
    assert (loaded_model.identity, loaded_model.train_rows) == (
        small.fitted.identity,
        400,
    )
    means = dict(
        zip(
            USED_FEATURES,
            np.nanmean(np.array(small.values, float), axis=0),
            strict=True,
        )
    )
    assert loaded_model.fills == pytest.approx(
        dict.fromkeys(loaded_model.features, 0) | means | {"chemo": 3}
    )


def test_integer_features_are_imputed_with_unrounded_mean(small):
    int_df = small.rows.withColumns(
        {name: small.rows[name].cast("int") for name in USED_FEATURES}
    )
    assert probabilities(small.fitted, int_df) == probabilities(
        small.fitted, small.rows
    )


def test_failed_save_preserves_existing_model(spark, small, monkeypatch):
    mtimes_before = get_file_mtimes(small.folder)
    original_save = PipelineModel.save

    def save_and_fail(pipeline, path):
        original_save(pipeline, path)
        raise OSError("no room")

    monkeypatch.setattr(PipelineModel, "save", save_and_fail)
    with pytest.raises(OSError, match="no room"):
        small.fitted.save(spark, small.folder)
    assert get_file_mtimes(small.folder) == mtimes_before


def test_contributions_match_brute_force_shapley_values(spark, small):
    model = small.fitted
    windows = [*small.values[:25], [None] * 4, small.values[0]]
    subsets = [
        set(members) for size in range(5) for members in combinations(range(4), size)
    ]
    masked_values = [
        [x if i in s else None for i, x in enumerate(w)]
        for w in windows
        for s in subsets
    ]
    probability_by_id = probabilities(model, make_features_df(spark, masked_values))

    def get_log_odds(window, subset):
        probability = probability_by_id[
            str(window * len(subsets) + subsets.index(subset))
        ]
        return math.log(probability / (1 - probability))

    def compute_shapley_value(window, feature_idx):
        return sum(
            (
                get_log_odds(window, subset | {feature_idx})
                - get_log_odds(window, subset)
            )
            / math.comb(3, len(subset))
            / 4
            for subset in subsets
            if feature_idx not in subset
        )

    leaves = read_leaves(spark, small.folder, model)
    shap_rows = with_shap_values(
        make_features_df(spark, windows), model, leaves
    ).collect()
    assert len(shap_rows) == 27 * len(windows)
    for row in shap_rows:
        window = int(row.anchor_id)
        assert row.base_log_odds == pytest.approx(get_log_odds(window, set()))
        if row.feature in USED_FEATURES and row.feature_value is not None:
            assert (
                row.feature_value == windows[window][USED_FEATURES.index(row.feature)]
            )
            assert row.contribution == pytest.approx(
                compute_shapley_value(window, USED_FEATURES.index(row.feature))
            )
        else:
            assert row.contribution == 0

    first, last = (
        [row[3:] for row in shap_rows if row.anchor_id == anchor_id]
        for anchor_id in ("0", "26")
    )
    assert first == last == sorted(first, key=lambda row: (-abs(row[2]), row[0]))
    assert [row[3] for row in first] == list(range(1, 28))


def test_retraining_uses_closed_stays_and_reuses_saved_models(spark, source, tmp_path):
    options = {
        "settings": BoostedTrees(trees=4, learning_rate=0.3),
        "output": str(tmp_path),
    }
    monitoring.backtest_retraining(spark, source, cutoffs=["2015-07-01"], **options)
    [first_model_dir] = (tmp_path / "models").iterdir()
    mtimes_before = get_file_mtimes(first_model_dir)
    dates = ["2016:3:1", "2001:1:1", "2015:7:1", "2030:1:1"]
    actual = monitoring.backtest_retraining(
        spark, source, cutoffs=dates, **options
    ).collect()
    assert get_file_mtimes(first_model_dir) == mtimes_before

    columns, rows = run_sql(
        source,
        f"""SELECT anchor_id, label, age, anchor_ms, encntr_complete_dt_tm AS closed
            FROM ({load_sql_statement("model_rows")}) NATURAL JOIN ({load_sql_statement("cohort_anchors")})
            JOIN encounter USING (encntr_id)""",
    )
    rows = pd.DataFrame(rows, columns=columns)
    scores = pd.read_parquet(tmp_path / "scores")
    boundaries = [*sorted(map(instant_ms, dates)), math.inf]
    expected = []
    for i, cutoff in enumerate(boundaries[:-1]):
        train = rows[(rows.anchor_ms < cutoff) & (rows.closed < cutoff)]
        for start, stop in zip(boundaries[i:], boundaries[i + 1 :], strict=False):
            test = rows[
                rows.anchor_ms.between(start, stop, "left") & (rows.closed >= cutoff)
            ]
            period_scores = scores[
                (scores.cutoff_ms == cutoff) & (scores.period_ms == start)
            ]
            assert sorted(period_scores.anchor_id) == (
                sorted(test.anchor_id) if len(train) else []
            )
            counts = (
                len(train),
                int(train.label.sum()),
                len(test),
                int(test.label.sum()),
            )
            auc = (
                pairwise_auc(period_scores.itertuples()) if len(period_scores) else None
            )
            expected.append((cutoff, start, *counts, auc))
        if len(train):
            saved_model = RiskModel.load(spark, f"{tmp_path}/models/{cutoff}")
            assert saved_model.fills["age"] == pytest.approx(train.age.mean())
    assert_same_rows(actual, expected)
    with pytest.raises(ValueError, match="other settings"):
        monitoring.backtest_retraining(spark, source, output=str(tmp_path))


def test_retraining_handles_empty_source(spark, empty_source):
    actual = monitoring.backtest_retraining(spark, empty_source).collect()
    assert [row[2:] for row in actual] == [(0, 0, 0, 0, None)] * 6
