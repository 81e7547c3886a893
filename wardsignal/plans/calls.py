"""Jobs that report on call frequency, timing and reasons."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, STILL_OPEN_MS, Study
from wardsignal.functions.clock import format_timestamp, to_epoch_ms
from wardsignal.functions.text import tokenize_reasons
from wardsignal.operators import calls, cohort
from wardsignal.operators.ordered import mark_most_frequent
from wardsignal.operators.periods import compute_call_rates
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.records import open_records
from wardsignal.sources.saved_sql import run_saved_query
from wardsignal.sources.sinks import store_parquet
from wardsignal.sources.workspace import resolve_output_dir, stage

log = logging.getLogger(__name__)


def call_reasons(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each case with its charted reasons concatenated into one string."""
    records = open_records(spark, source)
    cases = cohort.build_training_anchors(records, study).filter("label = 1")
    return calls.with_reasons(cases, records, study).select(
        "anchor_id", "encntr_id", "rrt_reason", "reason_count"
    )


def call_reason_frequency(
    spark: SparkSession, source: str, *, top: int = 15, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the occurrences of each individual reason and flag the most frequent ones."""
    counts = (
        calls.get_reason_texts(open_records(spark, source), study)
        .select(F.explode(tokenize_reasons("text")).alias("reason"))
        .groupBy("reason")
        .agg(F.count("*").alias("occurrences"))
    )
    return mark_most_frequent(counts, "reason", "occurrences", top)


def call_reason_text_counts(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count free-text and staff-concern reasons, which may not be reflected in any vital sign."""
    texts = calls.get_reason_texts(open_records(spark, source), study).selectExpr(
        "lower(text) AS text"
    )
    return texts.selectExpr(
        "count(*) AS texts",
        "count_if(text LIKE 'other%') AS only_other",
        "count_if(text LIKE '%other%' AND text NOT LIKE 'other%') AS other_with_others",
        "count_if(text LIKE '%staff concern%' AND text LIKE '%patient,%') AS concern_with_others",
        "count_if(text LIKE '%staff concern%' AND text NOT LIKE '%patient,%') AS concern_alone",
        "avg(regexp_count(text, ',') + 1) AS mean_pieces",
    )


def repeat_call_counts(
    spark: SparkSession, source: str, *, top: int = 10, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count calls per eligible stay, flagging stays with repeat calls and those with the most."""
    records = open_records(spark, source)
    counts = (
        cohort.get_calls(records, study)
        .groupBy("encntr_id")
        .agg(F.count("*").alias("calls"))
        .join(cohort.get_eligible_stays(records, study), "encntr_id", "left_semi")
        .withColumn("is_repeat", F.col("calls") > 1)
    )
    return mark_most_frequent(counts, "encntr_id", "calls", top)


def compute_call_rates_by_period(
    spark: SparkSession,
    source: str,
    *,
    periods: DataFrame | Sequence[tuple[str, str]],
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Count stays, patient days and calls per facility for periods with bounds given as strings.

    ``periods`` has ``start_text`` and ``end_text``, such as ``2016:8:5:12:45``. Periods that cannot
    be parsed are written under ``output`` as ``rejected_periods`` and excluded from the result.
    """
    if not isinstance(periods, DataFrame):
        periods = create_local_dataframe(
            spark, periods, "start_text string, end_text string"
        )
    bounds = {f"{bound}_ms": to_epoch_ms(f"{bound}_text") for bound in ("start", "end")}
    parsed = stage(
        periods.select("start_text", "end_text").distinct().withColumns(bounds)
    )
    is_valid = F.expr("start_ms IS NOT NULL AND end_ms IS NOT NULL")
    rejected_path = (
        f"{resolve_output_dir(spark, output, 'call_rates')}/rejected_periods"
    )
    if rejected_count := store_parquet(parsed.filter(~is_valid), rejected_path).count():
        log.warning(
            "%d periods have a bound that cannot be read; see %s",
            rejected_count,
            rejected_path,
        )
    return compute_call_rates(
        open_records(spark, source), study, parsed.filter(is_valid)
    )


def call_timing_audit(
    spark: SparkSession,
    source: str,
    *,
    min_gap_h: float = 1,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Flag likely data quality issues: calls outside their stay and duplicate entries."""
    stay_calls = calls.calls_with_stay_times(open_records(spark, source), study)
    return calls.audit_timing(stay_calls, min_gap_h)


def arrival_time_comparison(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the recorded arrival and first check-in per call, to detect overwritten arrivals."""
    return calls.calls_with_stay_times(open_records(spark, source), study).select(
        "clinical_event_id",
        "encntr_id",
        format_timestamp("arrive_dt_tm").alias("enc_arrive"),
        format_timestamp("checkin_dt_tm").alias("ti_checkin"),
        "arrive_dt_tm",
        "checkin_dt_tm",
        F.col("true_arrival_ms").alias("check_in_time"),
    )


def saved_call_query(
    spark: SparkSession,
    source: str,
    *,
    query: str = "calls_with_reasons",
    query_folder: str | None = None,
    lookback_h: int | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run a saved SQL query. The default query lists calls with patient details and reasons.

    The study's codes and time limits are passed to the query as named parameters.
    """
    parameters = {
        name: list(value) if isinstance(value, tuple) else value
        for name, value in asdict(study).items()
        if not isinstance(value, dict)
    }
    parameters["still_open_ms"] = STILL_OPEN_MS
    if lookback_h is not None:
        parameters["lookback_h"] = lookback_h
    return run_saved_query(
        spark, open_records(spark, source), query, parameters, query_folder
    )
