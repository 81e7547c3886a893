"""Reasons for and timing of rapid response team (RRT) calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.config import Study
from wardsignal.functions.clock import hours_between
from wardsignal.functions.text import concat_sorted_texts
from wardsignal.functions.values import null_as_false
from wardsignal.operators.cohort import (
    get_calls,
    get_eligible_stays,
    get_valid_events,
    with_first_checkin,
)
from wardsignal.operators.joins import join_lookup
from wardsignal.operators.ordered import max_of, with_running_totals, sum_of
from wardsignal.sources.records import Records


def with_reasons(anchors: DataFrame, records: Records, study: Study) -> DataFrame:
    """Add ``rrt_reason`` and ``reason_count`` from reason events, joined on stay and anchor time."""
    reasons = (
        get_valid_events(records, study, study.reason_code)
        .groupBy("encntr_id", F.col("event_end_dt_tm").alias("anchor_ms"))
        .agg(F.collect_set("event_tag").alias("texts"))
        .select(
            "encntr_id",
            "anchor_ms",
            concat_sorted_texts("texts").alias("rrt_reason"),
            F.size("texts").cast("long").alias("reason_count"),
        )
    )
    return join_lookup(anchors, reasons, ["encntr_id", "anchor_ms"], "left").fillna(
        0, "reason_count"
    )


def get_reason_texts(records: Records, study: Study) -> DataFrame:
    """Return the ``text`` of each reason event in an eligible stay, even if no call matches it."""
    return (
        get_valid_events(records, study, study.reason_code)
        .filter("event_tag IS NOT NULL")
        .selectExpr("clinical_event_id", "encntr_id", "event_tag AS text")
        .join(get_eligible_stays(records, study), "encntr_id", "left_semi")
        .distinct()
    )


def calls_with_stay_times(records: Records, study: Study) -> DataFrame:
    """Return calls in eligible stays with the stay's arrival, first check-in and departure times."""
    stays = get_eligible_stays(records, study).select(
        "encntr_id", "arrive_dt_tm", "depart_dt_tm"
    )
    return join_lookup(
        get_calls(records, study), with_first_checkin(stays, records), "encntr_id"
    )


def audit_timing(stay_calls: DataFrame, min_gap_h: float) -> DataFrame:
    """Compute each call's timing relative to its stay and to the previous call.

    Takes the output of ``calls_with_stay_times``. Flags calls outside the stay and likely
    duplicates.
    """
    running_totals = with_running_totals(
        stay_calls,
        ["encntr_id"],
        ["event_end_dt_tm", "clinical_event_id"],
        {"calls": sum_of("1"), "call_ms": max_of("event_end_dt_tm")},
    )
    timings = running_totals.select(
        "clinical_event_id",
        "encntr_id",
        F.col("calls_total").alias("calls_in_stay"),
        hours_between("true_arrival_ms", "event_end_dt_tm").alias(
            "hours_since_arrival"
        ),
        hours_between("event_end_dt_tm", "depart_dt_tm").alias("hours_to_departure"),
        hours_between("call_ms_before", "event_end_dt_tm").alias(
            "hours_since_previous"
        ),
    )
    return timings.withColumns(
        {
            "before_arrival": null_as_false(F.col("hours_since_arrival") < 0),
            "after_departure": null_as_false(F.col("hours_to_departure") < 0),
            "likely_double": null_as_false(F.col("hours_since_previous") < min_gap_h),
        }
    )
