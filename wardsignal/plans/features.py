"""Point-in-time features, as individual feature groups and as full tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, HOUR_MS, Study
from wardsignal.functions.clock import hours_between
from wardsignal.operators import features, history
from wardsignal.operators.cohort import (
    build_training_anchors,
    get_valid_events,
    with_window,
)
from wardsignal.operators.intervals import join_windows, stage_windows
from wardsignal.operators.medications import with_order_counts
from wardsignal.operators.vitals import summarize_windows, select_vital_readings
from wardsignal.sources.records import open_records
from wardsignal.sources.workspace import stage

# Candidate windows as (lookback, gap): hours from the window's start and end to the anchor.
WINDOW_SETTINGS = ((13, 1), (12, 1), (7, 1), (25, 1), (16, 4))


def anchor_features(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return patient, history, vital and medication features per anchor, without imputation."""
    return features.anchor_features(open_records(spark, source), study)


def scoring_features(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return model features for the first windows of each long stay, without imputation."""
    return features.scoring_features(open_records(spark, source), study)


def window_vital_means(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the count and mean of numeric readings per vital and anchor window."""
    summaries = _build_vital_summaries(spark, source, study).filter("readings > 0")
    return summaries.select("anchor_id", "vital", "readings", "mean_value")


def window_vital_latest(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the timestamp and value of the latest reading per vital and anchor window."""
    summaries = _build_vital_summaries(spark, source, study)
    return summaries.select("anchor_id", "vital", "recent_ms", "recent_value")


def _build_vital_summaries(spark: SparkSession, source: str, study: Study) -> DataFrame:
    records = open_records(spark, source)
    windows = stage_windows(
        build_training_anchors(records, study), study.training_window_ms
    )
    return summarize_windows(windows, get_valid_events(records, study), study.vitals)


def scoring_window_readings(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the readings in each scoring window, to trace an unexpected score to the chart.

    A window without readings produces one row with nulls.
    """
    records = open_records(spark, source)
    windows = features.patient_windows(records, study)
    windows = stage(windows.select("encntr_id", "obs_nbr", "timestart", "timeend"))
    readings = select_vital_readings(
        get_valid_events(records, study), study.modeled_vitals
    )
    return (
        join_windows(windows, readings, study.scoring_window_ms, "left")
        .select(
            *("encntr_id", "obs_nbr", "clinical_event_id", "vital"),
            hours_between("timestart", "at_ms").alias("hours_into_window"),
            F.col("number").alias("value"),
        )
        .distinct()
    )


def history_flags(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return history flags (smoking, dialysis, etc.) charted before each anchor's window end."""
    staged_records = features.stage_feature_events(open_records(spark, source), study)
    flagged = history.with_history_flags(
        build_training_anchors(staged_records, study), staged_records, study
    )
    return flagged.select("anchor_id", *study.history_rules)


def window_medication_counts(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count orders per drug group within each anchor's window."""
    records = open_records(spark, source)
    windows = stage_windows(
        build_training_anchors(records, study), study.training_window_ms
    )
    return with_order_counts(windows.rows.select("anchor_id"), windows, records, study)


def prior_medication_flags(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag the drug groups ordered as of the end of each scoring window."""
    records = open_records(spark, source)
    windows = features.patient_windows(records, study)
    flagged = history.with_prior_drug_flags(windows, records, study)
    return flagged.select("encntr_id", "obs_nbr", *study.drug_groups)


def bmi_obesity(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute BMI and obesity per scoring window from the stay's first height and weight."""
    records = open_records(spark, source)
    windows_with_bmi = history.with_body_mass(
        features.patient_windows(records, study), records, study
    )
    return windows_with_bmi.select(
        "encntr_id", "obs_nbr", "height_cm", "weight_kg", "bmi", "obese"
    )


def window_setting_sweep(
    spark: SparkSession,
    source: str,
    *,
    settings: Sequence[tuple[int, int]] = WINDOW_SETTINGS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compare each vital's coverage and mean values across window settings, for cases and controls.

    All settings are evaluated in a single pass over the readings.
    """
    settings = sorted({(int(lookback), int(gap)) for lookback, gap in settings})
    if not settings or any(not 0 <= gap < lookback for lookback, gap in settings):
        raise ValueError(
            "each setting needs a gap of at least 0 and a lookback above it"
        )
    records = open_records(spark, source)
    stack_args = ", ".join(f"{lookback}, {gap}" for lookback, gap in settings)
    anchors = build_training_anchors(records, study).selectExpr(
        "*", f"stack({len(settings)}, {stack_args}) AS (lookback_h, gap_h)"
    )
    min_window_ms = min(lookback - gap for lookback, gap in settings) * HOUR_MS
    windows = stage_windows(with_window(anchors, "lookback_h", "gap_h"), min_window_ms)
    group_cols = ["lookback_h", "gap_h", "label"]
    events = get_valid_events(records, study)
    summaries = summarize_windows(
        windows, events, study.modeled_vitals, ["anchor_id", *group_cols]
    )
    anchor_counts = windows.rows.groupBy(*group_cols).count()
    anchor_counts = anchor_counts.withColumn(
        "vital", F.explode(F.lit(list(study.modeled_vitals)))
    )
    return (
        summaries.unionByName(anchor_counts, allowMissingColumns=True)
        .groupBy(*group_cols, "vital")
        .agg(
            F.max("count").alias("anchors"),
            F.count("mean_value").alias("covered_anchors"),
            F.avg("mean_value").alias("mean_of_means"),
            F.avg("recent_value").alias("mean_of_recent"),
        )
    )
