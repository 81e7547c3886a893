"""Training, saving and explaining the risk model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.functions.values import predicted_label
from wardsignal.models import explain
from wardsignal.models.experiments import map_concurrently
from wardsignal.models.families import BoostedTrees
from wardsignal.models.risk_model import RiskModel
from wardsignal.operators import metrics
from wardsignal.operators.features import ANCHOR_KEYS, feature_schema
from wardsignal.operators.model_input import (
    DEFAULT_SEED,
    filter_usable_rows,
    model_rows,
)
from wardsignal.operators.statistics import histogram
from wardsignal.plans.feature_tables import round_trip_features_csv
from wardsignal.sources.csv_files import read_cohort_csv, write_csv
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.records import open_records
from wardsignal.sources.sinks import store_parquet, write_report
from wardsignal.sources.workspace import get_cache_dir, resolve_output_dir, stage

log = logging.getLogger(__name__)

RISK_MODEL_SETTINGS = BoostedTrees()

_PROBABILITY_BINS = 20
_GRID_POINTS = 50


def train_risk_model(
    spark: SparkSession,
    source: str,
    *,
    model: str | None = None,
    output: str | None = None,
    feature_csv: str | None = None,
    settings: BoostedTrees = RISK_MODEL_SETTINGS,
    seed: int = DEFAULT_SEED,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Train the risk model, save it to ``model``, evaluate it and return scores for all rows.

    Features are read from the case and control files in ``feature_csv``, or built from the source
    if it is omitted. ``seed`` controls the train/test split.
    """
    output_dir = resolve_output_dir(spark, output, "risk_model")
    if feature_csv:
        features_df = read_cohort_csv(spark, feature_csv, feature_schema(study))
    else:
        features_df = round_trip_features_csv(
            spark, source, output=f"{output_dir}/features", study=study
        )
    model = model or get_default_model_dir(spark, source, study, settings, seed)
    return train_on_features(features_df, model, output_dir, settings, seed, study)


def train_on_features(
    features_df: DataFrame,
    model: str,
    output: str,
    settings: BoostedTrees,
    seed: int,
    study: Study,
) -> DataFrame:
    """Clean and split a raw feature table, then train, save and evaluate the model.

    The model is reloaded before scoring so that the metrics describe the saved artifact.
    """
    spark = features_df.sparkSession
    usable_df = filter_usable_rows(features_df, study).selectExpr(
        *ANCHOR_KEYS, *study.model_features
    )
    RiskModel.train(usable_df, study, settings, split_seed=seed).save(spark, model)
    saved_model = RiskModel.load(spark, model)
    scored_df = stage(saved_model.score(saved_model.with_split(usable_df)))

    test_df = scored_df.filter("is_test").drop("is_test")
    write_csv(test_df, f"{output}/test_rows")
    reports = {
        "metrics": metrics.binary_metrics(test_df),
        "class_report": metrics.classification_report(test_df),
        "confusion_counts": metrics.confusion_counts(test_df),
        "score_distribution": metrics.score_distribution(test_df),
        "probability_histogram": histogram(
            test_df, "probability", [], F.lit(_PROBABILITY_BINS)
        ),
    }
    map_concurrently(
        spark, lambda name: write_report(reports[name], f"{output}/{name}"), reports
    )
    prediction = predicted_label("probability").alias("prediction")
    predictions_df = scored_df.select(
        *ANCHOR_KEYS, "is_test", "probability", prediction, "score"
    )
    return store_parquet(predictions_df, get_predictions_path(output))


def get_predictions_path(output: str) -> str:
    return f"{output}/predictions"


def get_default_model_dir(
    spark: SparkSession,
    source: str,
    study: Study,
    settings: BoostedTrees = RISK_MODEL_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> str:
    """Return this application's default model directory, unique to each training configuration."""
    return get_cache_dir(spark, "models", str(source), study, settings, seed)


def ensure_model(
    spark: SparkSession, source: str, model: str | None, study: Study
) -> str:
    """Return the model directory, training and saving a model first if none exists."""
    model_dir = model or get_default_model_dir(spark, source, study)
    if not RiskModel.is_saved(spark, model_dir):
        log.warning(
            "training a model, since %s has none; name that folder to reuse it",
            model_dir,
        )
        input_df = stage(model_rows(open_records(spark, source), study))
        RiskModel.train(input_df, study, RISK_MODEL_SETTINGS).save(spark, model_dir)
    return model_dir


def compute_feature_importance(
    spark: SparkSession,
    source: str,
    *,
    model: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Rank the saved model's features by importance."""
    saved_model = RiskModel.load(spark, ensure_model(spark, source, model, study))
    ranked_rows = [
        (*feature_importance, rank)
        for rank, feature_importance in enumerate(
            explain.rank_feature_importances(saved_model), 1
        )
    ]
    return create_local_dataframe(
        spark, ranked_rows, "feature string, importance double, position int"
    )


def compute_partial_dependence(
    spark: SparkSession,
    source: str,
    *,
    points: int = _GRID_POINTS,
    model: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute the saved model's mean log odds over a grid spanning each feature's typical range."""
    targets = [(feature,) for feature in study.model_features]
    curve_rows = [
        (*point.features, *point.indexes, *point.values, point.mean_log_odds)
        for point in _compute_dependence_responses(
            spark, source, targets, points, model, study
        )
    ]
    schema = "feature string, grid_index int, grid_value double, mean_log_odds double"
    return create_local_dataframe(spark, curve_rows, schema)


def compute_partial_dependence_2d(
    spark: SparkSession,
    source: str,
    *,
    pair: tuple[str, str] = ("rr_mean", "pulse_mean"),
    points: int = _GRID_POINTS,
    model: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute the saved model's mean log odds over a 2D grid to show how two features interact."""
    if len(set(pair)) != 2 or not set(pair) <= set(study.model_features):
        raise ValueError("pair must name two different features of the model")
    surface_rows = [
        (*point.indexes, *point.values, point.mean_log_odds)
        for point in _compute_dependence_responses(
            spark, source, [tuple(pair)], points, model, study
        )
    ]
    index_fields = [f"{feature.removesuffix('_mean')}_index int" for feature in pair]
    value_fields = [f"{feature} double" for feature in pair]
    return create_local_dataframe(
        spark,
        surface_rows,
        ", ".join([*index_fields, *value_fields, "mean_log_odds double"]),
    )


def _compute_dependence_responses(
    spark: SparkSession,
    source: str,
    targets: list[tuple[str, ...]],
    points: int,
    model: str | None,
    study: Study,
) -> list[explain.PartialDependencePoint]:
    model_dir = ensure_model(spark, source, model, study)
    saved_model = RiskModel.load(spark, model_dir)
    input_df = stage(model_rows(open_records(spark, source), saved_model.adapt(study)))
    grids = explain.build_feature_grids(
        input_df, [name for target in targets for name in target], points
    )
    leaves = explain.read_leaves(spark, model_dir, saved_model)
    return list(
        explain.partial_dependence(saved_model, leaves, input_df, targets, grids)
    )
