"""Stays and calls per reporting period. Periods may overlap and have any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.config import HOUR_MS, Study
from wardsignal.operators.cohort import get_calls, with_first_checkin
from wardsignal.operators.joins import union_all
from wardsignal.sources.records import Records
from wardsignal.sources.workspace import stage

_DAY_MS = 24 * HOUR_MS
_BUCKET_MS = 7 * _DAY_MS


def compute_call_rates(records: Records, study: Study, periods: DataFrame) -> DataFrame:
    """Compute call rates per facility and half-open period ``[start_ms, end_ms)``.

    A stay counts toward every period it overlaps, starting from its true arrival. Its calls count
    only for that facility and those periods. Stays and calls are joined to periods on weekly
    buckets, so neither side of the join has to be small.
    """
    stays = stage(
        with_first_checkin(records["encounter"], records)
        .filter("depart_dt_tm > true_arrival_ms AND loc_facility_cd IS NOT NULL")
        .select("encntr_id", "loc_facility_cd", "true_arrival_ms", "depart_dt_tm")
    )
    period_weeks = _explode_weeks(
        periods.filter("start_ms < end_ms"), "start_ms", "end_ms"
    )
    overlap_start = "greatest(true_arrival_ms, start_ms)"
    overlap_end = "least(depart_dt_tm, end_ms)"
    keys = [*periods.columns, "loc_facility_cd"]

    stay_rows = (
        _explode_weeks(stays, "true_arrival_ms", "depart_dt_tm")
        .join(period_weeks, "week")
        .filter(
            f"{overlap_start} < {overlap_end} AND week = floor({overlap_start} / {_BUCKET_MS})"
        )
        .selectExpr(
            *keys,
            "1 AS stays",
            f"double({overlap_end} - {overlap_start}) AS stay_ms",
            "0 AS calls",
        )
    )
    call_rows = (
        _explode_weeks(get_calls(records, study), "event_end_dt_tm", "event_end_dt_tm")
        .join(stays, "encntr_id")
        .join(period_weeks, "week")
        .filter(
            f"{overlap_start} < {overlap_end} AND event_end_dt_tm BETWEEN start_ms AND end_ms - 1"
        )
        .selectExpr(*keys, "0 AS stays", "0 AS stay_ms", "1 AS calls")
    )
    facilities = records["encounter"].agg(F.collect_set("loc_facility_cd")).scalar()
    zero_rows = (
        periods.withColumn("facilities", facilities)
        .withColumn("loc_facility_cd", F.explode("facilities"))
        .selectExpr(*keys, "0 AS stays", "0 AS stay_ms", "0 AS calls")
    )
    return (
        union_all([stay_rows, call_rows, zero_rows])
        .groupBy("start_text", "end_text", "loc_facility_cd", "start_ms", "end_ms")
        .agg(
            F.sum("stays").alias("stays"),
            (F.sum("stay_ms") / _DAY_MS).alias("stay_days"),
            F.sum("calls").alias("calls"),
        )
        .withColumn(
            "calls_per_1000_days", F.expr("try_divide(1000 * calls, stay_days)")
        )
    )


def _explode_weeks(rows: DataFrame, start_column: str, end_column: str) -> DataFrame:
    first, last = (
        f"floor({bound} / {_BUCKET_MS})" for bound in (start_column, end_column)
    )
    return rows.selectExpr("*", f"explode(sequence({first}, {last})) AS week")
