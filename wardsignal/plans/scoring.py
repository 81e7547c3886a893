"""Scoring stays with the saved model and generating ward reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.functions.values import to_indicator
from wardsignal.models.experiments import run_concurrently
from wardsignal.models.explain import read_leaves
from wardsignal.models.risk_model import RiskModel
from wardsignal.models.shapley import with_shap_values
from wardsignal.operators.features import scoring_features
from wardsignal.operators.metrics import threshold_table
from wardsignal.operators.ward_report import (
    build_report,
    with_deltas,
    with_hours_to_next_call,
)
from wardsignal.plans.risk_model import get_default_model_dir, ensure_model
from wardsignal.sources.csv_files import write_csv
from wardsignal.sources.outputs import resolve_read_path
from wardsignal.sources.records import open_records
from wardsignal.sources.sinks import (
    read_partition_metadata,
    overwrite_partition,
    store_parquet,
)
from wardsignal.sources.workspace import resolve_output_dir, stage


def score_stays(
    spark: SparkSession,
    source: str,
    *,
    stay_ids: Sequence[str] | None = None,
    model: str | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write a 0 to 10 risk score for the first windows of each long stay, partitioned by window.

    Trains and saves a model first if none exists. ``stay_ids`` limits scoring to the given stays.
    """
    model_dir = model or get_default_model_dir(spark, source, study)
    saved_model, scores_df = _load_model_and_score(
        spark, source, stay_ids, model_dir, study
    )
    scores_path = get_scores_path(resolve_output_dir(spark, output, "scoring"))
    return store_parquet(
        scores_df,
        scores_path,
        partition_by="obs_nbr",
        about={"model_id": saved_model.identity},
    )


def score_explanations(
    spark: SparkSession,
    source: str,
    *,
    stay_ids: Sequence[str] | None = None,
    model: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute each feature's signed contribution to the log odds of every scored window.

    Contributions are exact Shapley values relative to a baseline window in which every feature has
    the model's imputation value. Trains and saves a model first if none exists.
    """
    model_dir = model or get_default_model_dir(spark, source, study)
    saved_model, scores_df = _load_model_and_score(
        spark, source, stay_ids, model_dir, study
    )
    return with_shap_values(
        scores_df, saved_model, read_leaves(spark, model_dir, saved_model)
    ).select(
        *(
            "encntr_id",
            "obs_nbr",
            "feature",
            "feature_value",
            "contribution",
            "position",
        ),
        *("base_log_odds", "model_probability_of_rrt"),
    )


def rescore_window(
    spark: SparkSession,
    source: str,
    *,
    obs_nbr: int,
    model: str,
    output: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Rescore one window and overwrite its partition, leaving the other partitions untouched."""
    saved_model = RiskModel.load(spark, model)
    scores_path = get_scores_path(output)
    scores_df = saved_model.score_windows(open_records(spark, source), study, obs_nbr)
    return overwrite_partition(
        scores_df,
        scores_path,
        "obs_nbr",
        obs_nbr,
        about={"model_id": saved_model.identity},
    )


def risk_report(
    spark: SparkSession,
    source: str,
    *,
    scores: str | None = None,
    model: str | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the ward report as CSV, sorted by first name and window.

    Reads the scored windows from ``scores``, or scores the stays first if it is omitted.
    """
    output_dir = resolve_output_dir(spark, output, "scoring")
    scores_df = _get_or_create_scores(spark, source, scores, model, output_dir, study)
    report_df = stage(build_report(scores_df, open_records(spark, source)))
    write_csv(
        report_df.orderBy("first_name", "obs_nbr", "encntr_id"),
        f"{output_dir}/risk_report",
    )
    return report_df


def risk_report_changes(
    spark: SparkSession,
    source: str,
    *,
    scores: str | None = None,
    model: str | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the ward report with window-over-window deltas for the score and each vital."""
    output_dir = resolve_output_dir(spark, output, "scoring")
    scores_df = _get_or_create_scores(spark, source, scores, model, output_dir, study)
    report_df = build_report(scores_df, open_records(spark, source))
    return store_parquet(with_deltas(report_df), get_report_deltas_path(output_dir))


def alert_thresholds(
    spark: SparkSession,
    source: str,
    *,
    within_h: float = 24,
    scores: str | None = None,
    model: str | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Count the alerts at each score threshold and how many precede a rapid response team call.

    Calls are overrepresented in the model's evaluation cohort, so this evaluates it on the windows
    a ward would see. Rely on the ``is_test`` rows, whose stays were held out from training. The
    model defines that split, so stored ``scores`` require the ``model`` that produced them. They
    are rejected if the partition metadata shows that a different model scored any window.
    """
    if scores and not model:
        raise ValueError("name the model that made the stored scores")
    output_dir = resolve_output_dir(spark, output, "scoring")
    scores_df = _get_or_create_scores(spark, source, scores, model, output_dir, study)
    saved_model = RiskModel.load(
        spark, model or get_default_model_dir(spark, source, study)
    )
    if scores:
        _validate_scores_model_id(spark, scores, saved_model)
    windows_df = saved_model.with_split(
        scores_df.select("encntr_id", "obs_nbr", "score")
    )
    outcomes_df = with_hours_to_next_call(
        windows_df, open_records(spark, source), study
    )
    label = to_indicator(F.col("hours_to_call") <= within_h)
    return threshold_table(outcomes_df.withColumn("label", label), ["is_test"])


def get_scores_path(output: str) -> str:
    return f"{output}/scores"


def get_report_deltas_path(output: str) -> str:
    return f"{output}/risk_report_changes"


def _load_model_and_score(
    spark: SparkSession,
    source: str,
    stay_ids: Sequence[str] | None,
    folder: str,
    study: Study,
) -> tuple[RiskModel, DataFrame]:
    """Load the model from ``folder`` and return it with the scored windows.

    If no model exists yet, one is trained concurrently with computing the scoring features,
    because training is a long sequence of short jobs that leaves most cores idle.
    """
    records = open_records(spark, source).of_stays(stay_ids)
    features_df = None
    if not RiskModel.is_saved(spark, folder):
        _, features_df = run_concurrently(
            spark,
            lambda: ensure_model(spark, source, folder, study),
            lambda: stage(scoring_features(records, study)),
        )
    saved_model = RiskModel.load(spark, folder)
    if features_df is None or saved_model.adapt(study) != study:
        return saved_model, saved_model.score_windows(records, study)
    return saved_model, saved_model.score_features(features_df, study)


def _validate_scores_model_id(
    spark: SparkSession, scores: str, saved: RiskModel
) -> None:
    for partition, metadata in read_partition_metadata(spark, scores).items():
        if metadata and metadata["model_id"] != saved.identity:
            raise ValueError(f"another model made the scores at {scores}/{partition}")


def _get_or_create_scores(
    spark: SparkSession,
    source: str,
    scores: str | None,
    model: str | None,
    output: str,
    study: Study,
) -> DataFrame:
    if scores:
        reader = spark.read.schema(RiskModel.window_scores_schema(study))
        return reader.parquet(resolve_read_path(spark, scores))
    return score_stays(spark, source, model=model, output=output, study=study)
