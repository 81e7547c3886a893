"""Medication jobs: order summaries and doses administered in the hours before each anchor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.functions.predicates import (
    is_admitted,
    is_complete_main_stay,
    is_valid_event,
)
from wardsignal.functions.text import contains_ignore_case, extract_drug_name
from wardsignal.functions.values import map_code_to_name
from wardsignal.operators import medications
from wardsignal.operators.cohort import get_eligible_stays, with_has_call
from wardsignal.operators.vitals import select_events
from wardsignal.sources.bucketed import read_bucketed_table, storing_bucketed
from wardsignal.sources.outputs import read_metadata
from wardsignal.sources.records import Records, open_records
from wardsignal.sources.sinks import store_parquet
from wardsignal.sources.workspace import resolve_output_dir, stage

# Drug category IDs included in the order counts.
MONITORED_DRUG_CATEGORIES = tuple(
    "20 21 22 23 24 25 26 60 77 82 191 210 251 341".split()
)


def medication_history(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write every dose administered during an eligible stay, with its hour of stay."""
    records = open_records(spark, source)
    stay_starts = medications.get_stay_starts(records, study)
    return _write_dose_history(
        records, study, stay_starts, resolve_output_dir(spark, output, "medications")
    )


def medication_hourly_counts(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the dose history, then its dose and distinct drug counts per stay and hour."""
    folder = resolve_output_dir(spark, output, "medications")
    return _write_hourly_counts(
        medication_history(spark, source, output=folder, study=study), folder
    )


def anchor_hours(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the case and control anchors, each with its hour of stay."""
    records = open_records(spark, source)
    stay_starts = medications.get_stay_starts(records, study)
    return _write_anchor_hours(
        records, study, stay_starts, resolve_output_dir(spark, output, "medications")
    )


def medication_lag_buckets(
    spark: SparkSession,
    source: str,
    *,
    lags: int = 10,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write lagged hourly dose counts for each anchor."""
    folder = resolve_output_dir(spark, output, "medications")
    lag_buckets = _build_lag_buckets(
        open_records(spark, source), study, "cnt", lags, folder
    )
    return store_parquet(lag_buckets, f"{folder}/dose_lag_buckets")


def distinct_medication_lag_buckets(
    spark: SparkSession,
    source: str,
    *,
    lags: int = 10,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write lagged hourly distinct drug counts for each anchor."""
    folder = resolve_output_dir(spark, output, "medications")
    lag_buckets = _build_lag_buckets(
        open_records(spark, source), study, "distinct_cnt", lags, folder
    )
    return store_parquet(lag_buckets, f"{folder}/drug_lag_buckets")


def write_dose_tables(
    spark: SparkSession,
    source: str,
    *,
    lags: int = 10,
    buckets: int | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write doses, hourly dose counts and each anchor's lagged hours as bucketed tables.

    All three are bucketed and sorted by stay and hour, so downstream jobs can aggregate and join
    them without a shuffle, and a very long stay is spread across all buckets to avoid skew.
    ``buckets`` defaults to the number of shuffle partitions. The tables in ``<output>/dose_tables``
    are replaced together atomically. Returns the hourly counts.
    """
    records = open_records(spark, source)
    tables_path = _get_dose_tables_path(
        resolve_output_dir(spark, output, "medications")
    )
    bucket_spec = medications.STAY_HOUR_KEYS, buckets or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    stay_starts = stage(medications.get_stay_starts(records, study))
    with storing_bucketed(
        spark,
        tables_path,
        *bucket_spec,
        lags=lags,
        basis=_get_input_fingerprint(source, study),
    ) as write_table:
        doses = write_table(
            medications.build_dose_history(records, study, stay_starts), "doses"
        )
        write_table(medications.count_hourly_doses(doses), "dose_hours")
        anchors = medications.compute_anchor_hours(records, study, stay_starts)
        write_table(medications.explode_lagged_hours(anchors, lags), "anchor_lags")
    return read_bucketed_table(spark, tables_path, "dose_hours")


def load_lag_buckets(
    spark: SparkSession,
    source: str,
    *,
    distinct: bool = False,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return lagged hourly dose (or ``distinct`` drug) counts per anchor from the bucketed tables.

    Reads the tables from ``output``, running ``write_dose_tables`` first if they do not exist.
    Raises ``ValueError`` if they were built from a different source or study. Only the joined
    hours are shuffled, to pivot them into one row per anchor.
    """
    folder = resolve_output_dir(spark, output, "medications")
    tables_path = _get_dose_tables_path(folder)
    if read_metadata(spark, tables_path) is None:
        write_dose_tables(spark, source, output=folder, study=study)
    metadata = read_metadata(spark, tables_path)
    if metadata["basis"] != _get_input_fingerprint(source, study):
        raise ValueError(
            f"the tables in {tables_path} are of another source or study; store them again"
        )
    return medications.pivot_lag_counts(
        read_bucketed_table(spark, tables_path, "anchor_lags"),
        read_bucketed_table(spark, tables_path, "dose_hours"),
        "distinct_cnt" if distinct else "cnt",
        metadata["lags"],
    )


def _get_dose_tables_path(output: str) -> str:
    return f"{output}/dose_tables"


def _get_input_fingerprint(source: str, study: Study) -> str:
    return repr((str(source).rstrip("/"), study))


def _build_lag_buckets(
    records: Records, study: Study, count: str, lags: int, folder: str
) -> DataFrame:
    stay_starts = stage(medications.get_stay_starts(records, study))
    hourly_counts = _write_hourly_counts(
        _write_dose_history(records, study, stay_starts, folder), folder
    )
    anchors = _write_anchor_hours(records, study, stay_starts, folder)
    return medications.pivot_lag_counts(
        medications.explode_lagged_hours(anchors, lags), hourly_counts, count, lags
    )


def _write_dose_history(
    records: Records, study: Study, stay_starts: DataFrame, folder: str
) -> DataFrame:
    return store_parquet(
        medications.build_dose_history(records, study, stay_starts),
        f"{folder}/dose_history",
    )


def _write_hourly_counts(dose_history: DataFrame, folder: str) -> DataFrame:
    return store_parquet(
        medications.count_hourly_doses(dose_history), f"{folder}/hourly_counts"
    )


def _write_anchor_hours(
    records: Records, study: Study, stay_starts: DataFrame, folder: str
) -> DataFrame:
    anchors = medications.compute_anchor_hours(records, study, stay_starts)
    return store_parquet(anchors, f"{folder}/anchor_hours", partition_by="label")


def exposure_prevalence(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the prevalence of each drug group and treatment in stays with and without a call."""
    records = open_records(spark, source)
    exposure_names = [*study.drug_groups, *study.treatments]
    drug_exposures = medications.get_orders_by_drug_group(
        records, study.drug_groups
    ).selectExpr("encntr_id", "drug_group AS exposure")
    # Include the call code with the treatment codes so clinical_event is scanned only once.
    event_codes = {**study.treatments, "has_call": study.call_code}
    event_exposures = (
        select_events(records["clinical_event"], event_codes.values())
        .filter((F.col("event_cd") != study.call_code) | is_valid_event(study))
        .select(
            "encntr_id", map_code_to_name("event_cd", event_codes).alias("exposure")
        )
    )
    stay_flags = (
        drug_exposures.unionByName(event_exposures)
        .groupBy("encntr_id")
        .agg(
            *(
                F.expr(f"bool_or(exposure = '{name}') AS {name}")
                for name in [*exposure_names, "has_call"]
            )
        )
    )
    stays = get_eligible_stays(records, study).select("encntr_id")
    struct_exprs = ", ".join(
        f"struct({has_call} AS has_call, '{name}' AS exposure,"
        f" count_if(has_call = {has_call} AND {name}) AS exposed_stays,"
        f" count_if(has_call = {has_call}) AS cohort_stays)"
        for has_call in ("true", "false")
        for name in exposure_names
    )
    return (
        stays.join(stay_flags, "encntr_id", "left")
        .fillna(False, "has_call")
        .selectExpr(f"array({struct_exprs}) AS cells")
        .selectExpr("inline(cells)")
        .withColumn("share", F.try_divide("exposed_stays", "cohort_stays"))
    )


def category_order_counts(
    spark: SparkSession,
    source: str,
    *,
    categories: Sequence[str] = MONITORED_DRUG_CATEGORIES,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Count orders and stays per drug category for completed admissions with and without a call."""
    records = open_records(spark, source)
    stays = records["encounter"].filter(
        is_complete_main_stay(study) & is_admitted(study)
    )
    counts = (
        medications.get_orders_by_drug_group(
            records, {category: [category] for category in categories}
        )
        .groupBy("encntr_id", F.col("drug_group").alias("multum_category_id"))
        .agg(F.count_distinct("order_id").alias("orders"))
        .join(with_has_call(stays.select("encntr_id"), records, study), "encntr_id")
        .groupBy("has_call", "multum_category_id")
        .agg(F.sum("orders").alias("order_count"), F.count("*").alias("stay_count"))
    )
    return counts.join(
        records["mltm_drug_categories"], "multum_category_id", "left"
    ).select(
        "has_call", "multum_category_id", "category_name", "order_count", "stay_count"
    )


def ordered_drug_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct drugs in the medication orders, joined to their categories."""
    records = open_records(spark, source)
    ordered_drugs = (
        records["med_orders"]
        .select(extract_drug_name("cki").alias("drug_identifier"))
        .distinct()
    )
    return (
        ordered_drugs.join(records["mltm_category_drug_xref"], "drug_identifier")
        .join(records["mltm_drug_categories"], "multum_category_id", "left")
        .select("drug_identifier", "multum_category_id", "category_name")
    )


def drug_name_search(
    spark: SparkSession, source: str, *, text: str = "naloxone"
) -> DataFrame:
    """Return current drug names containing ``text`` (case-insensitive), with IDs and categories."""
    records = open_records(spark, source)
    return (
        records["mltm_drug_name"]
        .filter((F.col("is_obsolete") == "F") & contains_ignore_case("drug_name", text))
        .join(records["mltm_drug_id"], "drug_synonym_id", "left")
        .join(records["mltm_category_drug_xref"], "drug_identifier", "left")
        .join(records["mltm_drug_categories"], "multum_category_id", "left")
        .select(
            "drug_synonym_id",
            "drug_name",
            "drug_identifier",
            "multum_category_id",
            "category_name",
        )
    )
