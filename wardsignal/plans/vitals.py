"""Vital sign analyses: charting coverage, summary statistics and per-stay time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.functions.clock import format_timestamp, instant_ms
from wardsignal.functions.predicates import is_main_stay
from wardsignal.operators import vitals
from wardsignal.operators.cohort import get_valid_events, with_has_call
from wardsignal.operators.joins import decode
from wardsignal.sources.records import Records, open_records
from wardsignal.sources.workspace import stage

# Event codes of all vital signs that are candidate features.
CANDIDATE_VITAL_CODES = tuple("""
    12597 316450 703306 703307 703501 703502 703511 703512 703516 703517 703526 703527 703530
    703531 703535 703536 703540 703541 703546 703547 703558 703559 703569 703570 703960 2696746
    2696748 2700534 2700535 2700537 2700538 2700540 2700541 2700657 2808511 2808512 2808515 2808516
    3623994 3623995 3883398 3995620 3995621 3995622 3995624 3995625 3995627 3995628 3995631 3995632
    3995633 3995634 3995635 3995636 3995637 3995638 3995639 3995783 3996366 3996450 3996452 3996460
    4438077 4438143 4438287 4438295 4438302 4648657 4648659 4861961 27573911 27573923 35182975
    35184348 35184583 35253819 51130653 111810901 112278774 234049565 313762824 313762876
    """.split())

# Pairs of measures whose per-stay means are compared.
MEASURE_PAIRS = (
    ("sbp", "dbp"),
    ("temp", "map"),
    ("gcs", "sedation"),
    ("weight", "height"),
    ("pulse", "rr"),
    ("rr", "co2"),
    ("rr", "hr"),
    ("spo2", "co2"),
    ("spo2", "rr"),
)

# Approximate quantiles have a relative rank error of at most 1 / accuracy within each group.
_QUANTILE_ACCURACY = 1000

_DECODED_CODE_COLUMNS = ("loc_facility_cd", "loc_desc", "event_cd", "event_description")


def vital_frequency(
    spark: SparkSession,
    source: str,
    *,
    codes: Sequence[str] = CANDIDATE_VITAL_CODES,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Count readings per facility and event code, to find vitals charted often enough to use."""
    records = open_records(spark, source)
    counts_df = _count_readings_and_stays(
        records, _select_study_facility_stays(records, study), codes
    )
    return counts_df.select(*_DECODED_CODE_COLUMNS, "readings")


def compute_vital_coverage_by_call(
    spark: SparkSession,
    source: str,
    *,
    codes: Sequence[str] = CANDIDATE_VITAL_CODES,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute each vital's reading count and share of stays charted by facility and call status."""
    records = open_records(spark, source)
    stays_df = stage(
        with_has_call(_select_study_facility_stays(records, study), records, study)
    )
    cohort_sizes_df = stays_df.groupBy("loc_facility_cd", "has_call").agg(
        F.count("*").alias("cohort_stays")
    )
    return (
        _count_readings_and_stays(records, stays_df, codes)
        .join(cohort_sizes_df, ["loc_facility_cd", "has_call"])
        .select(
            *_DECODED_CODE_COLUMNS,
            "has_call",
            "readings",
            "charted_stays",
            "cohort_stays",
        )
        .withColumn("stay_share", F.expr("charted_stays / cohort_stays"))
    )


def _select_study_facility_stays(records: Records, study: Study) -> DataFrame:
    stays_df = records["encounter"].select("encntr_id", "loc_facility_cd")
    return stays_df.filter(F.col("loc_facility_cd").isin(*study.facilities))


def _count_readings_and_stays(
    records: Records, stays: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Count readings and charted stays by decoded event code and non-key columns of ``stays``."""
    counts_df = (
        vitals.select_events(records["clinical_event"], codes)
        .groupBy("encntr_id", "event_cd")
        .agg(F.count_distinct("clinical_event_id").alias("readings"))
        .join(stays, "encntr_id")
        .groupBy(*stays.drop("encntr_id").columns, "event_cd")
        .agg(F.sum("readings").alias("readings"), F.count("*").alias("charted_stays"))
    )
    decode_map = {"loc_facility_cd": "loc_desc", "event_cd": "event_description"}
    return decode(counts_df, records["code_value"], decode_map)


def estimate_vital_quartiles(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute approximate quartiles per facility and vital as a quick profile of the full chart."""
    records = open_records(spark, source)
    quartiles = F.percentile_approx("number", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return (
        vitals.select_vital_readings(get_valid_events(records, study), study.vitals)
        .drop("at_ms")
        .distinct()
        .join(records["encounter"].filter("loc_facility_cd IS NOT NULL"), "encntr_id")
        .groupBy("loc_facility_cd", "vital")
        .agg(
            F.count("number").alias("readings"),
            F.min("number").alias("min_value"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q1", "median", "q3"))
            ),
            F.max("number").alias("max_value"),
        )
        .filter("readings > 0")
    )


def stay_vital_means(
    spark: SparkSession,
    source: str,
    *,
    start: str | None = None,
    end: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute each vital's mean per stay, to check whether call patients are sicker throughout.

    ``start`` and ``end`` (e.g. ``2016:8:5:12:45``) filter readings by the time they were performed.
    """
    records = open_records(spark, source)
    bounds_ms = [None if bound is None else instant_ms(bound) for bound in (start, end)]
    events_df = vitals.select_events(
        records["clinical_event"], study.vitals.values(), *bounds_ms
    )
    means_df = with_has_call(vitals.compute_stay_means(events_df), records, study)
    return decode(
        means_df, records["code_value"], {"event_cd": "event_description"}
    ).select(
        "encntr_id",
        "event_cd",
        "event_description",
        "has_call",
        "readings",
        "mean_value",
    )


def vital_pairs(
    spark: SparkSession,
    source: str,
    *,
    start: str = "2016:8:1",
    end: str = "2016:8:5",
    pairs: Sequence[tuple[str, str]] = MEASURE_PAIRS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return paired vital means for each main-hospital stay, for scatter plots by cohort.

    ``pairs`` may specify measures by name or by event code.
    """
    records = open_records(spark, source)
    code_pairs = [
        (study.measures.get(x, x), study.measures.get(y, y)) for x, y in pairs
    ]
    codes = sorted({code for pair in code_pairs for code in pair})
    events_df = vitals.select_events(
        records["clinical_event"], codes, instant_ms(start), instant_ms(end)
    )
    paired_means_df = vitals.join_mean_pairs(
        vitals.compute_stay_means(events_df), code_pairs
    ).join(
        records["encounter"].filter(is_main_stay(study)).select("encntr_id"),
        "encntr_id",
    )
    return with_has_call(paired_means_df, records, study).select(
        "code_x", "code_y", "encntr_id", "has_call", "mean_x", "mean_y"
    )


def vitals_timeseries(
    spark: SparkSession,
    source: str,
    *,
    stay_ids: Sequence[str] | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Pivot each call stay's measures into a wide time series annotated with calls and reasons."""
    records = open_records(spark, source).of_stays(stay_ids)
    codes = [*study.measures.values(), study.call_code, study.reason_code]
    series_df = vitals.pivot_time_series(
        vitals.select_call_stay_events(records, study, codes), study
    )
    stays_df = records["encounter"].select("encntr_id", "arrive_dt_tm", "depart_dt_tm")
    return series_df.join(stays_df, "encntr_id")


def event_timeline(
    spark: SparkSession,
    source: str,
    *,
    stay_ids: Sequence[str] | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return each call stay's decoded readings and calls with a chronological sequence number."""
    records = open_records(spark, source).of_stays(stay_ids)
    codes = [*vitals.get_reading_codes(study), study.call_code]
    events_df = vitals.select_call_stay_events(records, study, codes).select(
        *(
            "clinical_event_id",
            "encntr_id",
            "event_id",
            "person_id",
            "event_cd",
            "performed_dt_tm",
        ),
        *(
            "event_tag",
            "result_val",
            "result_units_cd",
            "result_time_units_cd",
            "catalog_cd",
        ),
    )
    timeline_df = vitals.with_sequence_number(events_df.distinct())
    timeline_df = decode(
        timeline_df, records["code_value"], {"event_cd": "event_description"}
    )
    units_decode_map = {"result_units_cd": "result_units_display"}
    timeline_df = decode(
        timeline_df, records["code_value"], units_decode_map, "display"
    )
    return timeline_df.select(
        *("clinical_event_id", "encntr_id", "seq", "event_id", "person_id"),
        *("event_cd", "event_description", "performed_dt_tm"),
        format_timestamp("performed_dt_tm").alias("performed_at"),
        *(
            "event_tag",
            "result_val",
            "result_units_display",
            "result_time_units_cd",
            "catalog_cd",
        ),
    )


def readings_between_calls(
    spark: SparkSession,
    source: str,
    *,
    stay_ids: Sequence[str] | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Count readings of each type charted before each call and since the previous one."""
    records = open_records(spark, source).of_stays(stay_ids)
    codes = [*vitals.get_reading_codes(study), study.call_code]
    return vitals.count_readings_between_calls(
        vitals.select_call_stay_events(records, study, codes), study
    )
