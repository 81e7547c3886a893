"""Feature builder shared by cases, controls and scoring to keep all three consistent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsignal.config import Study, vital_columns
from wardsignal.functions.predicates import VALIDITY_COLUMNS
from wardsignal.operators import history
from wardsignal.operators.calls import with_reasons
from wardsignal.operators.cohort import (
    scoring_windows,
    build_training_anchors,
    get_valid_events,
    with_demographics,
)
from wardsignal.operators.intervals import StagedWindows, stage_windows
from wardsignal.operators.joins import decode, join_lookup
from wardsignal.operators.medications import with_order_counts
from wardsignal.operators.vitals import pivot_vitals, summarize_windows
from wardsignal.sources.records import Records
from wardsignal.sources.workspace import stage

ANCHOR_KEYS = ("anchor_id", "encntr_id", "label")
CONTROL_REASON = "no rrt"


def feature_schema(study: Study) -> StructType:
    """Return the schema of the full raw feature table."""
    metadata_ddl = (
        "anchor_id string, encntr_id string, label int, rrt_reason string, race string"
    )
    features_ddl = ", ".join(f"{name} double" for name in study.all_features)
    return StructType.fromDDL(f"{metadata_ddl}, {features_ddl}")


def with_features(
    windows: StagedWindows,
    records: Records,
    study: Study,
    columns: Sequence[str],
    history_records: Records | None = None,
) -> DataFrame:
    """Add the feature ``columns``, cast to double, to windows that already have demographics.

    Only the feature groups needed for ``columns`` are computed. ``history_records`` can supply a
    pre-filtered subset of the clinical events for the history features.

    Each feature group is shuffled after being reduced to one row per window. Otherwise Spark would
    aggregate and join the vitals and orders in the same tasks, holding them all in memory at once.
    """
    history_records = history_records or records
    df = windows.rows
    if not study.history_rules.keys().isdisjoint(columns):
        df = history.with_history_flags(df, history_records, study)
    if study.obesity == "bmi" and "obese" in columns:
        df = history.with_body_mass(df, history_records, study).fillna(0, "obese")

    if not study.drug_groups.keys().isdisjoint(columns):
        if study.medications == "flag":
            df = history.with_prior_drug_flags(df, records, study)
        else:
            df = with_order_counts(df, windows, records, study)

    vitals = {
        n: c
        for n, c in study.vitals.items()
        if not {*vital_columns(n)}.isdisjoint(columns)
    }
    if vitals:
        summaries = summarize_windows(windows, get_valid_events(records, study), vitals)
        df = join_lookup(df, pivot_vitals(summaries, vitals), "anchor_id", "left")

    base_columns = [column for column in windows.rows.columns if column not in columns]
    return df.selectExpr(
        *base_columns, *(f"double({column}) AS {column}" for column in columns)
    )


def get_feature_events(records: Records, study: Study, *extra_codes: str) -> DataFrame:
    """Return valid events for the history features and ``extra_codes``, pruning unused columns."""
    codes = [*history.history_codes(study), *extra_codes]
    columns = [
        "clinical_event_id",
        "encntr_id",
        "event_cd",
        "event_end_dt_tm",
        "result_val",
    ]
    if study.reason_code in codes:
        columns.append("event_tag")
    if study.obesity == "bmi":
        codes += history.body_measure_codes(study).values()
        columns += ["performed_dt_tm", "result_units_cd"]
    return get_valid_events(records, study, *codes).selectExpr(
        *columns, *VALIDITY_COLUMNS
    )


def stage_feature_events(records: Records, study: Study) -> Records:
    """Return ``records`` with clinical events filtered to calls, call reasons and history codes.

    These are a few percent of all events and are read several times, so one scan stages them.
    """
    feature_events = get_feature_events(
        records, study, study.call_code, study.reason_code
    )
    return records.replace(clinical_event=stage(feature_events))


def anchor_features(
    records: Records, study: Study, columns: Sequence[str] | None = None
) -> DataFrame:
    """Build one row of unimputed features per case and control with a matching patient.

    The output has the anchor keys followed by ``columns``, which can include features,
    ``rrt_reason``, ``race`` and anchor columns. The default is the reason, race and all features.
    """
    columns = (
        ["rrt_reason", "race", *study.all_features] if columns is None else columns
    )
    staged = stage_feature_events(records, study)
    anchors = with_demographics(
        build_training_anchors(staged, study), records, study, "anchor_ms"
    )
    windows = stage_windows(anchors, study.training_window_ms)
    features = [column for column in study.all_features if column in columns]
    df = with_features(windows, records, study, features, staged)
    if "rrt_reason" in columns:
        reason = F.when(F.col("label") == 1, F.col("rrt_reason")).otherwise(
            CONTROL_REASON
        )
        df = with_reasons(df, staged, study).withColumn("rrt_reason", reason)
    if "race" in columns:
        df = decode(df, records["code_value"], {"race_cd": "race"})
    return df.selectExpr(*ANCHOR_KEYS, *columns)


def patient_windows(records: Records, study: Study) -> DataFrame:
    """Return scoring windows with demographics, dropping those with no matching patient."""
    return with_demographics(scoring_windows(records, study), records, study, "timeend")


def scoring_features(
    records: Records,
    study: Study,
    columns: Sequence[str] | None = None,
    obs_nbr: int | None = None,
) -> DataFrame:
    """Build unimputed features for the scoring windows, optionally filtered to one ``obs_nbr``.

    ``columns`` defaults to the model's features.
    """
    columns = study.model_features if columns is None else columns
    windows = patient_windows(records, study)
    if obs_nbr is not None:
        windows = windows.filter(F.col("obs_nbr") == obs_nbr)
    df = with_features(
        stage_windows(windows, study.scoring_window_ms), records, study, columns
    )
    return df.selectExpr("encntr_id", "obs_nbr", "timestart", "timeend", *columns)
