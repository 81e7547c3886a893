"""Format stored window scores for the ward report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsignal.config import Study
from wardsignal.functions.clock import hours_between
from wardsignal.functions.values import round_decimal
from wardsignal.operators.cohort import get_calls, scoring_windows
from wardsignal.operators.intervals import with_totals_as_of
from wardsignal.operators.ordered import min_of
from wardsignal.sources.records import Records

# Maps each vital column in the report to its source feature.
REPORTED_VITALS = {
    "pulse_rcnt": "pulse_recent",
    "pulse_mean": "pulse_mean",
    "rr_mean": "rr_mean",
    "sbp_mean": "sbp_mean",
    "temp_mean": "temp_mean",
    "dbp_mean": "dbp_mean",
    "rr_rcnt": "rr_recent",
    "dbp_rcnt": "dbp_recent",
    "spo2_mean": "spo2_mean",
}


def build_report(scores: DataFrame, records: Records) -> DataFrame:
    """Return first name, age, score and vitals (to one decimal) per scored stay and window."""
    stays = records["encounter"].select("encntr_id", "person_id")
    names = records["person"].selectExpr("person_id", "name_first AS first_name")
    vitals = [
        round_decimal(feature, 1).alias(name)
        for name, feature in REPORTED_VITALS.items()
    ]
    return (
        scores.select("encntr_id", "obs_nbr", "age", "score", *vitals)
        .distinct()
        .join(stays.join(names, "person_id"), "encntr_id", "left")
        .select("encntr_id", "first_name", "obs_nbr", "age", "score", *REPORTED_VITALS)
    )


def with_deltas(report: DataFrame) -> DataFrame:
    """Add ``<x>_chg``, the change since the stay's previous row, after the score and each vital."""
    # Window partitions are small: a stay has at most one row per scoring window.
    stay_window = Window.partitionBy("encntr_id").orderBy("obs_nbr")
    columns = ["encntr_id", "first_name", "obs_nbr", "age"]
    for name in ("score", *REPORTED_VITALS):
        columns += [
            name,
            F.round(F.col(name) - F.lag(name).over(stay_window), 2).alias(
                f"{name}_chg"
            ),
        ]
    return report.select(*columns)


def with_hours_to_next_call(
    scores: DataFrame, records: Records, study: Study
) -> DataFrame:
    """Add ``hours_to_call``, the time from the end of each scored window to the stay's next call."""
    window_ends = scoring_windows(records, study).select(
        "encntr_id", "obs_nbr", "timeend"
    )
    windows = scores.join(window_ends, ["encntr_id", "obs_nbr"])
    calls = get_calls(records, study).withColumnRenamed("event_end_dt_tm", "at_ms")
    joined = with_totals_as_of(
        windows, "timeend", calls, {"call_ms": min_of("at_ms")}, ahead=True
    )
    return joined.select(
        *scores.columns, hours_between("timeend", "call_ms").alias("hours_to_call")
    )
