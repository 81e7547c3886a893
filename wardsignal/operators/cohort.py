"""Cohort selection: the stays and time points included in the study.

A *call* is a valid clinical event that activates the rapid response team. An *anchor* is a
timestamp that features are computed for: a call (a case) or the midpoint of a long stay with no
call (a control). Its *window* runs from ``timestart`` to ``timeend``, both exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsignal.config import HOUR_MS, Study
from wardsignal.functions import ColumnOrName, as_column
from wardsignal.functions.clock import age_years, hours_between, midpoint
from wardsignal.functions.predicates import (
    is_eligible,
    is_male,
    is_valid_event,
    stay_exceeds_hours,
)
from wardsignal.functions.sql_text import is_in
from wardsignal.functions.values import null_as_false
from wardsignal.operators.joins import join_lookup
from wardsignal.sources.records import Records


def get_valid_events(records: Records, study: Study, *codes: str) -> DataFrame:
    """Return valid clinical events, optionally filtered to ``codes``, without deduplicating."""
    events = records["clinical_event"].filter(is_valid_event(study))
    return events.filter(is_in("event_cd", codes)) if codes else events


def get_calls(records: Records, study: Study, *extra_columns: str) -> DataFrame:
    """Return deduplicated calls from all stays, with their ID, stay, time and ``extra_columns``."""
    columns = ("clinical_event_id", "encntr_id", "event_end_dt_tm", *extra_columns)
    return get_valid_events(records, study, study.call_code).select(*columns).distinct()


def get_stays_with_call(records: Records, study: Study) -> DataFrame:
    """Return the ``encntr_id`` of every stay with a call, including calls with no timestamp."""
    stay_ids = get_valid_events(records, study, study.call_code).select("encntr_id")
    return stay_ids.filter("encntr_id IS NOT NULL").distinct()


def with_has_call(df: DataFrame, records: Records, study: Study) -> DataFrame:
    """Add a ``has_call`` flag for each row's stay; filter on it to get case or control stays."""
    call_flags = get_stays_with_call(records, study).withColumn("has_call", F.lit(True))
    return join_lookup(df, call_flags, "encntr_id", "left").fillna(False, "has_call")


def get_eligible_stays(records: Records, study: Study) -> DataFrame:
    return records["encounter"].filter(is_eligible(study))


def with_first_checkin(stays: DataFrame, records: Records) -> DataFrame:
    """Add ``checkin_dt_tm`` and ``true_arrival_ms``.

    Admitting a patient can overwrite the recorded arrival time, so the earliest check-in takes
    precedence.
    """
    first_checkin = F.min("checkin_dt_tm").alias("checkin_dt_tm")
    checkins = records["tracking_checkin"].groupBy("tracking_id").agg(first_checkin)
    tracking = records["tracking_item"].join(checkins, "tracking_id")
    return stays.join(
        tracking.groupBy("encntr_id").agg(first_checkin), "encntr_id", "left"
    ).withColumn("true_arrival_ms", F.coalesce("checkin_dt_tm", "arrive_dt_tm"))


def compute_stay_lengths(records: Records, study: Study) -> DataFrame:
    """Return all stays with ``stay_hours`` (from true arrival), ``has_call`` and ``is_eligible``."""
    stays = with_has_call(
        with_first_checkin(records["encounter"], records), records, study
    )
    return stays.withColumns(
        {
            "stay_hours": hours_between("true_arrival_ms", "depart_dt_tm"),
            "is_eligible": null_as_false(is_eligible(study)),
        }
    )


def with_window(
    anchors: DataFrame, lookback_h: ColumnOrName, gap_h: ColumnOrName
) -> DataFrame:
    """Set each anchor's window to run from ``lookback_h`` to ``gap_h`` hours before it."""

    def hours_before(hours: ColumnOrName) -> Column:
        return F.col("anchor_ms") - as_column(hours).cast("long") * HOUR_MS

    return anchors.withColumns(
        {"timestart": hours_before(lookback_h), "timeend": hours_before(gap_h)}
    )


def build_training_anchors(
    records: Records, study: Study, *extra_call_columns: str
) -> DataFrame:
    """Build case and control anchors, with their windows and ``person_id``, in one event scan.

    A call with no timestamp is not a case, but it still excludes its stay from the controls.
    """
    stays = get_eligible_stays(records, study).select(
        "encntr_id", "person_id", "arrive_dt_tm", "depart_dt_tm"
    )
    # Rows with null call columns represent a stay's control. Each long stay emits an accepted one
    # and each call emits a rejected one, so a single aggregation both drops the controls of stays
    # with a call and deduplicates the calls.
    call_columns = ["clinical_event_id", "event_end_dt_tm", *extra_call_columns]
    call_candidates = (
        get_valid_events(records, study, study.call_code)
        .withColumn("as_case", F.expr("explode(array(true, false))"))
        .selectExpr(
            "encntr_id",
            *(f"if(as_case, {column}, NULL) AS {column}" for column in call_columns),
            "as_case AND event_end_dt_tm IS NOT NULL AS accepted",
        )
    )
    control_candidates = stays.filter(
        stay_exceeds_hours(study.control_min_stay_h)
    ).selectExpr("encntr_id", "true AS accepted")
    anchor_ms = F.coalesce("event_end_dt_tm", midpoint("arrive_dt_tm", "depart_dt_tm"))
    anchors = (
        call_candidates.unionByName(control_candidates, allowMissingColumns=True)
        .groupBy("encntr_id", *call_columns)
        .agg(F.bool_and("accepted").alias("accepted"))
        .filter("accepted")
        .join(stays, "encntr_id")
        .select(
            F.expr(
                "coalesce('case:' || clinical_event_id, 'control:' || encntr_id) AS anchor_id"
            ),
            "encntr_id",
            F.expr("int(clinical_event_id IS NOT NULL) AS label"),
            anchor_ms.alias("anchor_ms"),
            "person_id",
            "clinical_event_id",
            *extra_call_columns,
        )
    )
    return with_window(anchors, F.lit(study.lookback_h), F.lit(study.gap_h))


def scoring_windows(records: Records, study: Study) -> DataFrame:
    """Return the first windows after arrival, numbered by ``obs_nbr``.

    Only eligible stays that extend past the last window are included.
    """
    width_ms = study.scoring_window_ms
    return (
        get_eligible_stays(records, study)
        .filter(stay_exceeds_hours(study.scoring_min_stay_h))
        .withColumn(
            "obs_nbr", F.explode(F.sequence(F.lit(1), F.lit(study.scoring_windows)))
        )
        .selectExpr(
            "concat('score:', encntr_id, ':', obs_nbr) AS anchor_id",
            "encntr_id",
            "obs_nbr",
            "person_id",
            f"arrive_dt_tm + obs_nbr * {width_ms}L AS anchor_ms",
            f"arrive_dt_tm + (obs_nbr - 1) * {width_ms}L AS timestart",
            f"arrive_dt_tm + obs_nbr * {width_ms}L AS timeend",
        )
    )


def with_demographics(
    df: DataFrame, records: Records, study: Study, as_of_ms: ColumnOrName
) -> DataFrame:
    """Add birth date, ``age`` at ``as_of_ms``, sex and race code; drop unmatched patients."""
    patients = records["person"].select(
        "person_id",
        "birth_dt_tm",
        "race_cd",
        is_male(study).cast("int").alias("is_male"),
    )
    return df.join(patients, "person_id").withColumn(
        "age", age_years("birth_dt_tm", as_of_ms)
    )
