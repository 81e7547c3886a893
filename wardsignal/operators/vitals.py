"""Vital sign aggregations: per window, per stay and as time series."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.config import HOUR_MS, Study
from wardsignal.functions.clock import format_timestamp, to_epoch_seconds
from wardsignal.functions.sql_text import is_in, text_sql
from wardsignal.functions.text import concat_sorted_texts
from wardsignal.functions.values import exact_mean, map_code_to_name, to_number
from wardsignal.operators.cohort import get_stays_with_call
from wardsignal.operators.intervals import (
    StagedWindows,
    summarize_series,
    with_totals_as_of,
)
from wardsignal.operators.joins import join_lookup
from wardsignal.operators.ordered import max_of, min_of, with_running_totals, sum_of
from wardsignal.sources.records import Records
from wardsignal.sources.workspace import stage


def select_events(
    events: DataFrame,
    codes: Iterable[str],
    start_ms: int | None = None,
    end_ms: int | None = None,
    time_column: str = "performed_dt_tm",
) -> DataFrame:
    """Filter events by code and by optional exclusive bounds on ``time_column``."""
    selected = events.filter(is_in("event_cd", codes))
    if start_ms is not None:
        selected = selected.filter(F.col(time_column) > start_ms)
    if end_ms is not None:
        selected = selected.filter(F.col(time_column) < end_ms)
    return selected


def select_vital_readings(events: DataFrame, vitals: Mapping[str, str]) -> DataFrame:
    """Return timestamped readings of the given vitals, with ``vital`` and ``number`` columns."""
    return select_events(events, vitals.values()).select(
        "clinical_event_id",
        "encntr_id",
        map_code_to_name("event_cd", vitals).alias("vital"),
        F.col("event_end_dt_tm").alias("at_ms"),
        to_number("result_val").alias("number"),
    )


def summarize_windows(
    windows: StagedWindows,
    events: DataFrame,
    vitals: Mapping[str, str],
    keys: Sequence[str] = ("anchor_id",),
) -> DataFrame:
    """Compute the count, mean and latest value of each ``vital`` charted in each window."""
    points = select_vital_readings(events, vitals).withColumnsRenamed(
        {"clinical_event_id": "point_id", "vital": "series"}
    )
    summaries = summarize_series(windows, keys, points, list(vitals))
    return summaries.withColumnRenamed("series", "vital")


def pivot_vitals(
    summaries: DataFrame, vitals: Iterable[str], keys: Sequence[str] = ("anchor_id",)
) -> DataFrame:
    """Pivot summaries to one row per window. The schema does not depend on what was charted."""
    columns = (
        F.expr(f"max({stat}_value) FILTER (WHERE vital = '{vital}') AS {vital}_{stat}")
        for vital in vitals
        for stat in ("mean", "recent")
    )
    return summaries.groupBy(*keys).agg(*columns)


def compute_stay_means(events: DataFrame) -> DataFrame:
    """Compute the count and mean of numeric results per stay and event code."""
    number = to_number("result_val").alias("number")
    return (
        events.filter("encntr_id IS NOT NULL")
        .select("clinical_event_id", "encntr_id", "event_cd", number)
        .distinct()
        .groupBy("encntr_id", "event_cd")
        .agg(
            F.count("number").alias("readings"),
            exact_mean("number").alias("mean_value"),
        )
        .filter("readings > 0")
    )


def join_mean_pairs(
    stay_means: DataFrame, code_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Reshape ``compute_stay_means`` output to one row per stay and code pair with both means."""

    def mean_sql(code: str) -> str:
        return f"max(mean_value) FILTER (WHERE event_cd = {text_sql(code)})"

    pair_structs = ", ".join(
        f"struct({text_sql(x)} AS code_x, {text_sql(y)} AS code_y,"
        f" {mean_sql(x)} AS mean_x, {mean_sql(y)} AS mean_y)"
        for x, y in code_pairs
    )
    return (
        stay_means.groupBy("encntr_id")
        .agg(F.expr(f"array({pair_structs}) AS pairs"))
        .selectExpr("encntr_id", "inline(pairs)")
        .filter("mean_x IS NOT NULL AND mean_y IS NOT NULL")
    )


def get_reading_codes(study: Study) -> list[str]:
    """Return the event codes treated as readings in a manual chart review."""
    measure_codes = [code for name, code in study.measures.items() if name != "co2"]
    return [*measure_codes, *study.other_reading_codes]


def select_call_stay_events(
    records: Records, study: Study, codes: Iterable[str]
) -> DataFrame:
    """Return all events matching ``codes``, valid or not, for stays that have a call."""
    stays_with_call = stage(get_stays_with_call(records, study))
    return select_events(records["clinical_event"], codes).join(
        stays_with_call, "encntr_id", "left_semi"
    )


def pivot_time_series(events: DataFrame, study: Study) -> DataFrame:
    """Pivot to one row per stay and second with measure means, ``is_call`` and ``rrt_reason``."""
    group_keys = ["encntr_id", "second"]
    timestamped = events.filter("performed_dt_tm IS NOT NULL").withColumn(
        "second", to_epoch_seconds("performed_dt_tm")
    )
    code = F.col("event_cd")
    reason = F.when(code == study.reason_code, F.col("event_tag")).alias("reason")
    number = to_number("result_val").alias("number")
    means = (
        exact_mean(F.when(code == measure_code, F.col("number"))).alias(measure)
        for measure, measure_code in study.measures.items()
    )
    pivoted = (
        timestamped.select("clinical_event_id", *group_keys, "event_cd", number, reason)
        .filter(F.isnotnull("number") | code.isin(study.call_code, study.reason_code))
        .distinct()
        .groupBy(*group_keys)
        .agg(
            *means,
            F.bool_or(code == study.call_code).alias("is_call"),
            concat_sorted_texts(F.collect_set("reason")).alias("rrt_reason"),
        )
    )
    performed_at = format_timestamp(F.col("second") * 1000).alias("performed_at")
    return pivoted.select(
        "encntr_id", performed_at, *study.measures, "is_call", "rrt_reason"
    )


def count_readings_between_calls(events: DataFrame, study: Study) -> DataFrame:
    """Count readings per code strictly between a stay's consecutive calls, starting from time 0."""
    timestamped = events.filter("performed_dt_tm IS NOT NULL").selectExpr(
        "clinical_event_id", "encntr_id", "event_cd", "performed_dt_tm AS at_ms"
    )
    is_call = F.col("event_cd") == study.call_code
    call_times = timestamped.filter(is_call).select("encntr_id", "at_ms").distinct()
    intervals = with_running_totals(
        call_times, ["encntr_id"], ["at_ms"], {"call": max_of("at_ms")}
    )
    interval_struct = "struct(at_ms AS end_ms, coalesce(call_before, 0) AS start_ms)"
    # A day without a call lies within one interval, so pre-aggregate its readings to one timestamp.
    day_start = F.expr(f"at_ms - pmod(at_ms, {24 * HOUR_MS}) AS day_ms")
    call_days = intervals.select(
        "encntr_id", day_start, F.lit(True).alias("has_call")
    ).distinct()
    readings = timestamped.filter(~is_call).select("*", day_start)
    bucket_ms = F.expr("if(has_call, at_ms, least(at_ms, day_ms + 1)) AS at_ms")
    bucket_counts = (
        join_lookup(readings, call_days, ["encntr_id", "day_ms"], "left")
        .groupBy("encntr_id", "event_cd", bucket_ms)
        .agg(F.count_distinct("clinical_event_id").alias("readings"))
    )
    return (
        with_totals_as_of(
            bucket_counts,
            "at_ms",
            intervals,
            {"next": min_of(interval_struct)},
            ahead=True,
        )
        .filter("at_ms > next.start_ms")
        .groupBy("encntr_id", "next.start_ms", "next.end_ms", "event_cd")
        .agg(F.sum("readings").alias("readings"))
    )


def with_sequence_number(events: DataFrame) -> DataFrame:
    """Add ``seq``, a 1-based row number per stay, ordered by performed time with nulls last."""
    flagged = events.withColumn("_untimed", F.isnull("performed_dt_tm"))
    sort_keys = ["_untimed", "performed_dt_tm", "clinical_event_id"]
    ranked = with_running_totals(
        flagged, ["encntr_id"], sort_keys, {"rows": sum_of("1")}
    )
    return ranked.selectExpr(*events.columns, "rows_before + 1 AS seq")
