"""Backtest the saved model: hourly risk scores, warning lead times and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.models.calibration import (
    Calibration,
    brier_scores,
    reliability_table,
    with_calibration_split,
)
from wardsignal.models.risk_model import RiskModel
from wardsignal.operators import replay
from wardsignal.operators.cohort import build_training_anchors
from wardsignal.operators.model_input import DEFAULT_SEED, drop_empty_vitals
from wardsignal.plans.risk_model import ensure_model
from wardsignal.sources.outputs import read_metadata
from wardsignal.sources.records import open_records
from wardsignal.sources.sinks import (
    dataset_exists,
    read_dataset,
    store_parquet,
    write_report,
)
from wardsignal.sources.workspace import get_cache_dir, resolve_output_dir


def backtest_hourly_risk(
    spark: SparkSession,
    source: str,
    *,
    model: str | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write a score for every hour of every stay, using only data charted as of that hour.

    ``label`` indicates whether a call occurred one to two hours later. Hours without vitals are
    dropped.
    """
    saved = RiskModel.load(spark, ensure_model(spark, source, model, study))
    return _write_backtest(spark, source, saved, output, study)


def call_lead_times(
    spark: SparkSession,
    source: str,
    *,
    horizon_h: int = 24,
    model: str | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Report whether the hourly scores warned of each call, and the lead time in hours.

    An hour counts as a warning if its probability exceeds 0.5 and it falls between ``horizon_h``
    and ``study.gap_h`` hours before the call. Scores are read from ``output``, and computed first
    if missing. Scores produced by a different model raise ``ValueError``.
    """
    if horizon_h < study.gap_h:
        raise ValueError("horizon_h must be at least the study's gap_h")
    saved = RiskModel.load(spark, ensure_model(spark, source, model, study))
    hourly_scores = _get_or_create_backtest(spark, source, saved, output, study)
    cases = build_training_anchors(open_records(spark, source), study).filter(
        "label = 1"
    )
    return saved.with_split(
        replay.compute_lead_times(cases, hourly_scores, horizon_h, study.gap_h)
    )


def calibrated_risk(
    spark: SparkSession,
    source: str,
    *,
    seed: int = DEFAULT_SEED,
    model: str | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Calibrate the hourly backtest probabilities to the observed rate of a call an hour later.

    Stays not used for training are split in half by ``seed``: one half fits the calibration and
    the other evaluates it. Hourly scores are read as in ``call_lead_times``. The ``calibration``
    and the test split's ``brier_scores`` and ``reliability`` are written under ``output``.
    """
    saved = RiskModel.load(spark, ensure_model(spark, source, model, study))
    hourly_scores = with_calibration_split(
        _get_or_create_backtest(spark, source, saved, output, study), saved, seed
    )
    output_dir = resolve_output_dir(spark, output, "calibration")
    path = f"{output_dir}/calibration"
    Calibration.fit(hourly_scores.filter("part = 'calibration'"), saved.identity).save(
        spark, path
    )

    calibrated = Calibration.load(spark, path, saved.identity).apply(hourly_scores)
    test_scores = calibrated.filter("part = 'test'")
    write_report(brier_scores(test_scores), f"{output_dir}/brier_scores")
    write_report(reliability_table(test_scores), f"{output_dir}/reliability")
    return calibrated.select(
        *("encntr_id", "hour_nbr", "label", "part"),
        *("model_probability_of_rrt", "calibrated_probability"),
    )


def _get_or_create_backtest(
    spark: SparkSession, source: str, saved: RiskModel, output: str | None, study: Study
) -> DataFrame:
    path = _get_backtest_path(spark, source, saved, output, study)
    if not dataset_exists(spark, path):
        return _write_backtest(spark, source, saved, output, study)
    if read_metadata(spark, path) != {"model_id": saved.identity}:
        raise ValueError(
            f"another model made the scores at {path}; name it, or replay them again"
        )
    return read_dataset(spark, path)


def _write_backtest(
    spark: SparkSession, source: str, saved: RiskModel, output: str | None, study: Study
) -> DataFrame:
    features = replay.build_hourly_features(
        open_records(spark, source), saved.adapt(study)
    )
    scored = saved.score(drop_empty_vitals(features, study))
    return store_parquet(
        scored.withColumnRenamed("probability", "model_probability_of_rrt"),
        _get_backtest_path(spark, source, saved, output, study),
        about={"model_id": saved.identity},
    )


def _get_backtest_path(
    spark: SparkSession, source: str, saved: RiskModel, output: str | None, study: Study
) -> str:
    """Return a path under ``output``, or the application's cache path for this model and source."""
    if output:
        return f"{str(output).rstrip('/')}/hourly_scores"
    return get_cache_dir(spark, "hourly_scores", str(source), study, saved.identity)
