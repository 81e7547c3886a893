"""Test training, saving, scoring, reports and explanations with a small model on sample records."""

from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import PipelineModel

from tests.comparing import assert_same_rows, pairwise_auc, get_file_mtimes, run_sql
from tests.hospital import STUDY
from wardsignal.models.families import BoostedTrees
from wardsignal.models.risk_model import RiskModel, pipeline_path
from wardsignal.operators.ward_report import REPORTED_VITALS
from wardsignal.plans import cohort, end_to_end, preparation, risk_model, scoring
from wardsignal.plans.sql import load_sql_statement
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.records import SourceError
from wardsignal.sources.workspace import stage

SMALL_GBT = BoostedTrees(trees=20, learning_rate=0.3)


@pytest.fixture(scope="module")
def trained(spark, source, tmp_path_factory):
    output = tmp_path_factory.mktemp("risk_model")
    paths = {"model": str(output / "model"), "output": str(output)}
    return SimpleNamespace(
        **paths,
        predictions=risk_model.train_risk_model(
            spark, source, settings=SMALL_GBT, **paths
        ).collect(),
        scores=scoring.score_stays(spark, source, **paths).collect(),
        rows=stage(preparation.model_rows(spark, source)),
        saved=RiskModel.load(spark, paths["model"]),
    )


def round_half_up(value, places):
    return float(
        Decimal(f"{value:.9f}").quantize(Decimal(10) ** -places, ROUND_HALF_UP)
    )


def test_model_ranks_held_out_stays_and_writes_matching_metrics(spark, source, trained):
    _, expected_split = run_sql(source, load_sql_statement("train_test_split"))
    assert_same_rows([row[:4] for row in trained.predictions], expected_split)
    for row in trained.predictions:
        assert row.prediction == (row.probability > 0.5)
        assert row.score == round_half_up(10 * row.probability, 0)

    test_rows = [row for row in trained.predictions if row.is_test]
    [reported_auc] = pd.read_parquet(f"{trained.output}/metrics").auc
    assert 0.75 < reported_auc == pytest.approx(pairwise_auc(test_rows))
    bins = pd.read_parquet(f"{trained.output}/probability_histogram").sort_values("bin")
    assert list(bins["count"]) == list(
        np.histogram([row.probability for row in test_rows], 20)[0]
    )
    assert spark.read.csv(f"{trained.output}/test_rows", header=True).count() == len(
        test_rows
    )


def test_saved_model_matches_model_fit_on_training_rows_only(trained):
    train_ids = [row.anchor_id for row in trained.predictions if not row.is_test]
    train_df = trained.rows.where(trained.rows.anchor_id.isin(train_ids))
    refit_model = RiskModel.train(train_df, STUDY, SMALL_GBT)
    reordered_df = trained.rows.select(*reversed(trained.rows.columns))
    expected = [(row.anchor_id, row.probability) for row in trained.predictions]
    assert_same_rows(
        refit_model.score(reordered_df).select("anchor_id", "probability").collect(),
        expected,
    )


def test_every_window_with_vitals_is_scored_and_keeps_its_features(source, trained):
    _, expected = run_sql(
        source,
        f"""SELECT * EXCLUDE (timestart, timeend) FROM ({load_sql_statement("scoring_features")})
            WHERE list_sum([*COLUMNS('_(mean|recent)$')]) <> 0""",
    )
    assert_same_rows([row[:-2] for row in trained.scores], expected)
    assert all(0 <= row.model_probability_of_rrt <= 1 for row in trained.scores)


def test_saved_pipeline_reproduces_stored_probabilities(spark, trained):
    stored_df = spark.read.parquet(f"{trained.output}/scores")
    scored_rows = (
        PipelineModel.load(pipeline_path(trained.model)).transform(stored_df).collect()
    )
    assert all(
        row.probability[1] == row.model_probability_of_rrt for row in scored_rows
    )
    assert len(scored_rows) == len(trained.scores) > 0


def test_failed_scoring_preserves_existing_scores(spark, source, trained, monkeypatch):
    path = f"{trained.output}/scores"
    mtimes_before = get_file_mtimes(path)
    failing_expr = "if(obs_nbr < 3, score, raise_error('lost')) AS score"
    failing_df = spark.read.parquet(path).selectExpr("obs_nbr", failing_expr)
    monkeypatch.setattr(RiskModel, "score_windows", lambda *_: failing_df)
    with pytest.raises(SparkRuntimeException, match="lost"):
        scoring.score_stays(spark, source, model=trained.model, output=trained.output)
    assert get_file_mtimes(path) == mtimes_before


def test_shap_values_and_base_value_sum_to_log_odds(spark, source, trained):
    explanations = scoring.score_explanations(
        spark, source, model=trained.model
    ).toPandas()
    windows = explanations.groupby(
        ["encntr_id", "obs_nbr", "model_probability_of_rrt", "base_log_odds"]
    )
    assert set(windows.size()) == {27}
    sums = windows.contribution.sum()
    assert {key[:3] for key in sums.index} == {
        (*row[:2], row[-2]) for row in trained.scores
    }
    for (*_, probability, base_log_odds), total in sums.items():
        assert base_log_odds + total == pytest.approx(
            np.log(probability / (1 - probability)), abs=1e-9
        )


def test_rescoring_a_window_preserves_other_partitions(spark, source, trained):
    mtimes_before = get_file_mtimes(f"{trained.output}/scores/obs_nbr=1")
    paths = {"model": trained.model, "output": trained.output}
    rescored_df = scoring.rescore_window(spark, source, obs_nbr=2, **paths)
    assert_same_rows(rescored_df.collect(), trained.scores)
    assert get_file_mtimes(f"{trained.output}/scores/obs_nbr=1") == mtimes_before


def test_alert_thresholds_rejects_windows_scored_by_another_model(
    spark, small_source, trained, tmp_path
):
    output = str(tmp_path)
    other_model_dir = str(tmp_path / "other")
    RiskModel.train(trained.rows, STUDY, BoostedTrees(trees=1)).save(
        spark, other_model_dir
    )
    scoring.score_stays(spark, small_source, model=trained.model, output=output)
    evaluate_alerts = partial(
        scoring.alert_thresholds, spark, small_source, scores=f"{output}/scores"
    )
    assert evaluate_alerts(model=trained.model).count() > 0
    scoring.rescore_window(
        spark, small_source, obs_nbr=2, model=other_model_dir, output=output
    )
    for model_dir, window in ((trained.model, 2), (other_model_dir, 1)):
        with pytest.raises(ValueError, match=f"another model made .*obs_nbr={window}"):
            evaluate_alerts(model=model_dir)


def test_reports_match_stored_scores(spark, source, trained, tmp_path):
    # Duplicate every row and drop some middle windows.
    score_rows = [row for row in trained.scores if row.obs_nbr != 2 or row.score > 2]
    scores_df = spark.createDataFrame(
        score_rows * 2, RiskModel.window_scores_schema(STUDY)
    )
    scores_df.write.partitionBy("obs_nbr").parquet(str(tmp_path / "stored"))
    _, name_rows = run_sql(
        source, "SELECT encntr_id, name_first FROM encounter NATURAL JOIN person"
    )
    first_names = dict(name_rows)

    expected = []
    expected_with_deltas = []
    previous_by_stay = {}
    for row in sorted(score_rows, key=lambda row: row.obs_nbr):
        vitals = [row[feature] for feature in REPORTED_VITALS.values()]
        report_values = [
            row.score,
            *(None if value is None else round_half_up(value, 1) for value in vitals),
        ]
        row_prefix = (row.encntr_id, first_names[row.encntr_id], row.obs_nbr, row.age)
        values_with_deltas = []
        for current, previous in zip(
            report_values, previous_by_stay.get(row.encntr_id, [None] * 10), strict=True
        ):
            values_with_deltas += [
                current,
                None if None in (current, previous) else round(current - previous, 2),
            ]
        previous_by_stay[row.encntr_id] = report_values
        expected.append((*row_prefix, *report_values))
        expected_with_deltas.append((*row_prefix, *values_with_deltas))

    paths = {"scores": str(tmp_path / "stored"), "output": str(tmp_path)}
    assert_same_rows(scoring.risk_report(spark, source, **paths).collect(), expected)
    assert_same_rows(
        scoring.risk_report_changes(spark, source, **paths).collect(),
        expected_with_deltas,
    )
    part_files = sorted((tmp_path / "risk_report").glob("part-*"))
    csv_report = pd.concat(
        pd.read_csv(part_file, keep_default_na=False) for part_file in part_files
    )
    sort_keys = list(zip(csv_report.first_name, csv_report.obs_nbr, strict=True))
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == len(expected)


def test_alert_thresholds_counts_calls_after_each_window(
    spark, hospital, tmp_path, trained
):
    for stay_id in ("called", "quiet"):
        hospital.stay(stay_id)
    for hours in (5, 30):
        hospital.call("called", hours)
    windows = [("called", 1, 9), ("called", 2, 6), ("called", 3, 9)]
    windows += [("quiet", 1, 6), ("quiet", 2, 0)]
    scores_path = str(tmp_path / "scores")
    create_local_dataframe(
        spark, windows, "encntr_id string, obs_nbr int, score int"
    ).write.parquet(scores_path)
    options = {"scores": scores_path, "model": trained.model, "within_h": 12}
    thresholds = scoring.alert_thresholds(spark, hospital.write(), **options).toPandas()
    totals = thresholds.groupby("threshold")[
        ["scored", "cases", "alerts", "true_alerts"]
    ].sum()
    expected = [[5, 1, 5, 1], [5, 1, 4, 1], [5, 1, 2, 0], [5, 1, 0, 0]]
    assert totals.loc[[0, 6, 7, 10]].to_numpy().tolist() == expected


def test_custom_training_run_uses_separate_model_dir_and_split(
    spark, small_source, tmp_path
):
    settings = BoostedTrees(trees=2, max_bins=8)
    predictions_df = risk_model.train_risk_model(
        spark, small_source, settings=settings, seed=1
    )
    default_dir = risk_model.get_default_model_dir(spark, small_source, STUDY)
    assert not RiskModel.is_saved(spark, default_dir)
    model_dir = risk_model.get_default_model_dir(
        spark, small_source, STUDY, settings, 1
    )
    assert RiskModel.load(spark, model_dir).settings == settings

    scores_path = str(tmp_path / "scores")
    predictions_df.where("NOT is_test").selectExpr(
        "encntr_id", "1 AS obs_nbr", "score"
    ).write.parquet(scores_path)
    thresholds_df = scoring.alert_thresholds(
        spark, small_source, scores=scores_path, model=model_dir
    )
    assert {row.is_test for row in thresholds_df.collect()} == {False}
    with pytest.raises(ValueError, match="name the model"):
        scoring.alert_thresholds(spark, small_source, scores=scores_path)


def test_missing_column_raises_and_preserves_existing_scores(spark, hospital, trained):
    source = hospital.write()
    events_path = f"{source}/clinical_event.parquet"
    pq.write_table(
        pq.read_table(events_path).drop_columns("result_status_cd"), events_path
    )
    mtimes_before = get_file_mtimes(trained.output)
    with pytest.raises(SourceError, match="lacks column result_status_cd"):
        cohort.cohort_anchors(spark, source)
    with pytest.raises(SourceError, match="lacks column result_status_cd"):
        scoring.score_stays(spark, source, model=trained.model, output=trained.output)
    assert get_file_mtimes(trained.output) == mtimes_before


def test_feature_importances_are_ranked_and_sum_to_one(spark, source, trained):
    ranked = risk_model.compute_feature_importance(
        spark, source, model=trained.model
    ).toPandas()
    assert sorted(ranked.feature) == sorted(STUDY.model_features)
    assert list(ranked.position) == list(range(1, 28))
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)


def mean_log_odds_by_rescoring(spark, trained, overrides):
    """Rescore all rows once per set of feature overrides and return the mean log-odds of each."""
    rows = trained.rows.toPandas()
    copies = pd.concat(
        rows.assign(copy=i, **override) for i, override in enumerate(overrides)
    )
    scored_df = trained.saved.score(
        spark.createDataFrame(copies).replace(float("nan"), None)
    )
    log_odds_by_copy = scored_df.selectExpr(
        "copy", "ln(probability / (1 - probability)) AS x"
    ).groupBy("copy")
    return [row[1] for row in sorted(log_odds_by_copy.avg("x").collect())]


def test_partial_dependence_matches_rescoring_at_every_grid_point(
    spark, source, trained
):
    curves = risk_model.compute_partial_dependence(
        spark, source, model=trained.model, points=6
    ).collect()
    overrides = [{point.feature: point.grid_value} for point in curves]
    expected = mean_log_odds_by_rescoring(spark, trained, overrides)
    assert [point.mean_log_odds for point in curves] == pytest.approx(expected)

    for feature, column in (
        trained.rows.select(*STUDY.model_features).toPandas().items()
    ):
        values = column.dropna().round(9)
        default_grid = np.linspace(*np.percentile(values, [5, 95]), 6)
        grid = sorted(set(values)) if values.nunique() < 6 else default_grid
        assert [p.grid_value for p in curves if p.feature == feature] == pytest.approx(
            grid
        )


def test_partial_dependence_2d_matches_rescoring_at_every_grid_point(
    spark, source, trained
):
    options = {"model": trained.model, "points": 7}
    surface = risk_model.compute_partial_dependence_2d(
        spark, source, **options
    ).collect()
    overrides = [
        {"rr_mean": point.rr_mean, "pulse_mean": point.pulse_mean} for point in surface
    ]
    expected = mean_log_odds_by_rescoring(spark, trained, overrides)
    assert len(surface) == 49 and len(set(expected)) > 1
    assert [point.mean_log_odds for point in surface] == pytest.approx(expected)


def test_end_to_end_pipeline_resumes_after_failed_stage(
    spark, small_source, tmp_path, monkeypatch
):
    options = {"output": str(tmp_path), "settings": replace(SMALL_GBT, trees=3)}

    def fail_after_partial_write(*_, output, **__):
        spark.range(5).write.parquet(f"{scoring.get_scores_path(output)}/obs_nbr=9")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(scoring, "score_stays", fail_after_partial_write)
        end_to_end.records_to_report(spark, small_source, **options)
    mtimes_before = get_file_mtimes(tmp_path / "features") | get_file_mtimes(
        tmp_path / "model"
    )

    summary = end_to_end.records_to_report(spark, small_source, **options).collect()
    assert (
        get_file_mtimes(tmp_path / "features") | get_file_mtimes(tmp_path / "model")
        == mtimes_before
    )
    assert not Path(tmp_path, "scores", "obs_nbr=9").exists()
    model_dir = str(tmp_path / "model")
    expected_report = scoring.risk_report_changes(
        spark, small_source, model=model_dir
    ).collect()
    assert_same_rows(
        spark.read.parquet(scoring.get_report_deltas_path(str(tmp_path))).collect(),
        expected_report,
    )
    row_counts = [
        len(run_sql(small_source, load_sql_statement(name))[1])
        for name in ("anchor_features", "model_rows")
    ]
    assert sorted(summary) == [
        (1, "features", 1, row_counts[0]),
        (2, "model", 1, row_counts[1]),
        (3, "scores", 2, len(expected_report)),
        (4, "report", 2, len(expected_report)),
    ]
    with pytest.raises(ValueError, match="other settings"):
        end_to_end.records_to_report(spark, small_source, output=str(tmp_path))
