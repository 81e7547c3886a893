"""Data quality checks and exploratory queries for the source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.functions.clock import age_years, format_timestamp
from wardsignal.functions.values import to_number
from wardsignal.operators.cohort import get_valid_events
from wardsignal.operators.joins import decode, union_all
from wardsignal.session import repartition_by_keys
from wardsignal.sources.records import Records, open_records
from wardsignal.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS

PROFILE_ATTRIBUTES = (
    "race",
    "ethnic_grp",
    "marital_type",
    "sex",
    "deceased",
    "military_service",
    "vet_military_status",
)

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a 0.8% standard error.
_SKETCH_BITS = 14


def source_table_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate each table's schema and count its rows, duplicates and orphaned rows."""
    records = open_records(spark, source)
    return union_all(_audit_table(records, name) for name in SCHEMAS)


def _audit_table(records: Records, name: str) -> DataFrame:
    foreign_key, parent_table = FOREIGN_KEYS.get(name, (None, None))
    key_columns = dict.fromkeys(
        column for column in (*PRIMARY_KEYS[name], foreign_key) if column
    )
    key_counts_df = (
        records[name].groupBy(*key_columns).agg(F.count("*").alias("copies"))
    )
    if parent_table is None:
        key_counts_df = key_counts_df.withColumn("linked", F.lit(True))
    else:
        key_counts_df = key_counts_df.join(
            records[parent_table].selectExpr(foreign_key, "true AS linked"),
            foreign_key,
            "left",
        )
    return key_counts_df.selectExpr(
        f"'{name}' AS table_name",
        "zeroifnull(sum(copies)) AS row_count",
        "zeroifnull(sum(copies - 1)) AS repeated_rows",
        "zeroifnull(sum(copies) FILTER (WHERE linked IS NULL)) AS unlinked_rows",
    )


def valid_event_values(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Deduplicate the current, valid clinical events and parse each result as a number."""
    events_df = get_valid_events(open_records(spark, source), study).select(
        "clinical_event_id", "encntr_id", "event_cd", "event_end_dt_tm", "result_val"
    )
    deduplicated_df = repartition_by_keys(events_df, ["clinical_event_id"]).distinct()
    return deduplicated_df.withColumn("result_number", to_number("result_val"))


def estimate_event_coverage(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate distinct stay and patient counts per event code to find candidate features."""
    approx_counts = []
    for alias, column in (
        ("approx_stays", "encntr_id"),
        ("approx_patients", "person_id"),
    ):
        # Hash the keys because the HLL sketch ignores empty strings.
        hashed_key = F.when(F.isnotnull(column), F.xxhash64(column))
        approx_counts.append(
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed_key, _SKETCH_BITS)).alias(
                alias
            )
        )
    return (
        get_valid_events(open_records(spark, source), study)
        .filter("event_cd IS NOT NULL")
        .groupBy("event_cd")
        .agg(
            *approx_counts,
            F.min("event_end_dt_tm").alias("first_ms"),
            F.max("event_end_dt_tm").alias("last_ms"),
        )
    )


def person_profiles(
    spark: SparkSession,
    source: str,
    *,
    person_ids: Sequence[str] | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return decoded demographic profiles for ``person_ids``, or for all patients if omitted."""
    records = open_records(spark, source)
    person_df = records["person"]
    if person_ids is not None:
        person_df = person_df.filter(F.col("person_id").isin(list(person_ids)))
    description_columns = {
        f"{attribute}_cd": f"{attribute}_desc" for attribute in PROFILE_ATTRIBUTES
    }
    return decode(person_df, records["code_value"], description_columns).select(
        "person_id",
        *(column for pair in description_columns.items() for column in pair),
        format_timestamp("birth_dt_tm").alias("birth_date"),
        format_timestamp("deceased_dt_tm").alias("deceased_date"),
        "cause_of_death",
        age_years("birth_dt_tm", F.lit(study.as_of_ms)).alias("approx_age"),
    )
