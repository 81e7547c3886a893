"""Monitoring jobs for feature drift and model performance over time."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.functions.clock import instant_ms, format_month
from wardsignal.models.experiments import map_concurrently
from wardsignal.models.families import BoostedTrees
from wardsignal.models.risk_model import RiskModel
from wardsignal.operators import drift
from wardsignal.operators.features import scoring_features
from wardsignal.operators.joins import union_all
from wardsignal.operators.metrics import binary_metrics
from wardsignal.operators.model_input import model_rows
from wardsignal.plans.risk_model import RISK_MODEL_SETTINGS
from wardsignal.sources import outputs
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.records import open_records
from wardsignal.sources.sinks import store_parquet, write_report
from wardsignal.sources.workspace import resolve_output_dir, stage

DEFAULT_CUTOFF_DATES = ("2015-07-01", "2016-01-01", "2016-07-01")

_METRICS_SCHEMA = (
    "cutoff_ms long, period_ms long, train_rows long, train_cases long, test_rows long,"
    " test_cases long, auc double"
)


def feature_drift(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = 0.25,
    baseline: str | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Measure monthly feature drift between the scoring windows and the model's cohort.

    A feature has drifted if its population stability index (PSI) exceeds ``threshold``. The
    cohort's bins are written to ``<output>/baseline``; pass that path as ``baseline`` to compare
    later months against the same bins.
    """
    records = open_records(spark, source)
    if baseline:
        baseline_df = spark.read.schema(drift.BASELINE_SCHEMA).parquet(
            outputs.resolve_read_path(spark, baseline)
        )
    else:
        cohort_bins_df = drift.compute_baseline(
            stage(model_rows(records, study)), study.model_features
        )
        baseline_df = store_parquet(
            cohort_bins_df, f"{resolve_output_dir(spark, output, 'drift')}/baseline"
        )
    windows_df = scoring_features(records, study).withColumn(
        "month", format_month("timeend")
    )
    psi_df = drift.compute_psi(windows_df, study.model_features, ["month"], baseline_df)
    report_df = psi_df.withColumnRenamed("size", "windows")
    return report_df.withColumn("drifted", F.col("psi") > threshold)


def backtest_retraining(
    spark: SparkSession,
    source: str,
    *,
    cutoffs: Sequence[str] = DEFAULT_CUTOFF_DATES,
    settings: BoostedTrees = RISK_MODEL_SETTINGS,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Train a model on the stays closed before each cutoff and evaluate it on every later period.

    Cutoffs are UTC dates, and each starts a period that ends at the next cutoff. Writes ``models``,
    test ``scores`` and metrics (``ratings``) under ``output``. Saved models are reused, so an
    interrupted run can resume and adding a cutoff requires only one more fit.
    """
    cutoffs_ms = sorted({instant_ms(cutoff.replace("-", ":")) for cutoff in cutoffs})
    if not cutoffs_ms:
        raise ValueError("give at least one cutoff")
    output_dir = resolve_output_dir(spark, output, "retraining")
    outputs.claim_output_dir(
        spark, output_dir, "retraining", str(source), settings, study
    )
    records = open_records(spark, source)
    close_times_df = records["encounter"].selectExpr(
        "encntr_id", "encntr_complete_dt_tm AS closed_ms"
    )
    elapsed_cutoffs = F.filter(
        F.lit(cutoffs_ms).cast("array<long>"),
        lambda cutoff_ms: cutoff_ms <= F.col("anchor_ms"),
    )
    anchors_df = model_rows(records, study, "anchor_ms").withColumn(
        "period_ms", F.array_max(elapsed_cutoffs)
    )
    input_df = stage(anchors_df.join(close_times_df, "encntr_id"))

    def load_or_train_model(cutoff_ms: int) -> RiskModel | None:
        model_dir = f"{output_dir}/models/{cutoff_ms}"
        if not RiskModel.is_saved(spark, model_dir):
            train_df = input_df.filter(F.greatest("anchor_ms", "closed_ms") < cutoff_ms)
            if train_df.isEmpty():
                return None
            RiskModel.train(train_df, study, settings, test_share=0).save(
                spark, model_dir
            )
        return RiskModel.load(spark, model_dir)

    models_by_cutoff = dict(
        zip(
            cutoffs_ms,
            map_concurrently(spark, load_or_train_model, cutoffs_ms),
            strict=True,
        )
    )
    test_df = stage(
        union_all(
            _score_after_cutoff(input_df, *cutoff_and_model)
            for cutoff_and_model in models_by_cutoff.items()
        )
    )
    scores_df = store_parquet(
        test_df.dropna(subset="probability"), f"{output_dir}/scores"
    )
    return write_report(
        _compute_period_metrics(models_by_cutoff, test_df, scores_df),
        f"{output_dir}/ratings",
    )


def _score_after_cutoff(
    rows: DataFrame, cutoff_ms: int, model: RiskModel | None
) -> DataFrame:
    """Score the anchors at or after the cutoff for stays that had not closed before it.

    The probability is null if ``model`` is None.
    """
    test_df = rows.filter(F.least("anchor_ms", "closed_ms") >= cutoff_ms)
    scored_df = (
        model.score(test_df)
        if model
        else test_df.selectExpr("*", "double(NULL) AS probability")
    )
    return scored_df.selectExpr(
        f"{cutoff_ms:d}L AS cutoff_ms", "period_ms", "anchor_id", "label", "probability"
    )


def _compute_period_metrics(
    models_by_cutoff: dict[int, RiskModel | None], test_df: DataFrame, scores: DataFrame
) -> DataFrame:
    group_columns = ["cutoff_ms", "period_ms"]
    counts_df = test_df.groupBy(*group_columns).agg(F.count("*"), F.sum("label"))
    test_counts = {row[:2]: row[2:] for row in counts_df.collect()}
    aucs = {row[:2]: row.auc for row in binary_metrics(scores, group_columns).collect()}
    metric_rows = []
    for key in combinations_with_replacement(models_by_cutoff, 2):
        model = models_by_cutoff[key[0]]
        train_rows, train_cases = (
            (model.train_rows, model.train_cases) if model else (0, 0)
        )
        auc = aucs.get(key) if 0 < train_cases < train_rows else None
        metric_rows.append(
            (*key, train_rows, train_cases, *test_counts.get(key, (0, 0)), auc)
        )
    return create_local_dataframe(test_df.sparkSession, metric_rows, _METRICS_SCHEMA)
