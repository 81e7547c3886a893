"""Cohort selection: the stays and anchor times included in the study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.functions.clock import format_timestamp, hours_between
from wardsignal.functions.predicates import (
    is_complete_main_stay,
    is_eligible,
    is_inpatient,
    stay_exceeds_hours,
)
from wardsignal.functions.values import seeded_uniform
from wardsignal.operators import cohort
from wardsignal.operators.joins import decode
from wardsignal.operators.model_input import DEFAULT_SEED
from wardsignal.operators.ordered import top_n_rows
from wardsignal.sources.records import open_records
from wardsignal.sources.workspace import stage

STAY_TYPE_COLUMNS = (
    "admit_type_cd",
    "admit_src_cd",
    "encntr_type_cd",
    "encntr_type_class_cd",
)


def cohort_anchors(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return anchors and windows for cases (calls) and controls (long no-call stay midpoints)."""
    anchors = cohort.build_training_anchors(open_records(spark, source), study)
    return anchors.select(
        "anchor_id", "encntr_id", "label", "anchor_ms", "timestart", "timeend"
    )


def capped_controls(
    spark: SparkSession, source: str, *, cap: int = 2700, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the ``cap`` controls with the lowest stay IDs, for class balancing."""
    controls = cohort.build_training_anchors(open_records(spark, source), study).filter(
        "label = 0"
    )
    midpoints = controls.selectExpr("encntr_id", "anchor_ms AS not_rrt_time")
    return top_n_rows(midpoints, ["encntr_id"], cap)


def cohort_sizes(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the completed main-hospital stays remaining after each cohort selection step."""
    stays = _load_complete_stays(spark, source, study).withColumn(
        "eligible", is_eligible(study)
    )
    return stays.selectExpr(
        "count(*) AS complete_stays",
        "count_if(NOT has_call) AS complete_without_call",
        "count_if(eligible) AS eligible_stays",
        "count_if(eligible AND has_call) AS eligible_with_call",
        "count_if(eligible AND NOT has_call) AS eligible_without_call",
    )


def cohort_breakdown(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count completed main-hospital stays by admission and stay type, with and without a call."""
    counts = (
        _load_complete_stays(spark, source, study)
        .withColumn("inpatient", is_inpatient(study))
        .unpivot(
            ["has_call", "inpatient"], list(STAY_TYPE_COLUMNS), "attribute", "code"
        )
        .groupBy("has_call", "attribute", "code")
        .agg(
            F.count("*").alias("stays"),
            F.count_if("inpatient").alias("inpatient_stays"),
        )
    )
    decoded = decode(
        counts, open_records(spark, source)["code_value"], {"code": "description"}
    )
    return decoded.select(
        "has_call", "attribute", "code", "description", "stays", "inpatient_stays"
    )


def latest_discharges(
    spark: SparkSession, source: str, *, count: int = 10, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the most recently discharged stays long enough to score, for use as examples."""
    records = open_records(spark, source)
    stays = cohort.get_eligible_stays(records, study).filter(
        stay_exceeds_hours(study.scoring_min_stay_h)
    )
    enriched_stays = cohort.with_demographics(
        stays, records, study, F.lit(study.as_of_ms)
    )
    latest = top_n_rows(enriched_stays, [F.desc("depart_dt_tm"), "encntr_id"], count)
    return decode(latest, records["code_value"], {"race_cd": "race"}).select(
        "position",
        "encntr_id",
        F.col("arrive_dt_tm").alias("encntr_starttime"),
        F.col("depart_dt_tm").alias("encntr_endtime"),
        hours_between("arrive_dt_tm", "depart_dt_tm").alias("encntr_duration_hrs"),
        format_timestamp("encntr_complete_dt_tm").alias("encntr_complete_time"),
        "age",
        F.expr("if(is_male = 1, 'M', 'F') AS sex"),
        "race",
    )


def sample_call_stays(
    spark: SparkSession,
    source: str,
    *,
    size: int = 10,
    seed: int = DEFAULT_SEED,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return a reproducible uniform random sample of stays with a call, for chart audits."""
    calls = cohort.get_calls(open_records(spark, source), study).filter(
        "encntr_id IS NOT NULL"
    )
    population = stage(calls.groupBy("encntr_id").agg(F.count("*").alias("calls")))
    sample = top_n_rows(
        population, [seeded_uniform("encntr_id", seed, "sample"), "encntr_id"], size
    )
    return sample.withColumnRenamed("position", "draw").withColumn(
        "population", population.select(F.count("*")).scalar()
    )


def _load_complete_stays(spark: SparkSession, source: str, study: Study) -> DataFrame:
    records = open_records(spark, source)
    stays = records["encounter"].filter(is_complete_main_stay(study))
    return cohort.with_has_call(stays, records, study)
