"""Length-of-stay analyses, including comparability of stays with and without a call."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, HOUR_MS, Study
from wardsignal.functions.predicates import is_admitted, is_inpatient, is_main_stay
from wardsignal.functions.values import matching_condition_names
from wardsignal.operators import statistics
from wardsignal.operators.cohort import compute_stay_lengths
from wardsignal.operators.joins import decode
from wardsignal.operators.matching import match_by_size
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.records import open_records
from wardsignal.sources.sinks import write_report
from wardsignal.sources.workspace import resolve_output_dir, stage

DECODED_ATTRIBUTES = (
    "admit_type",
    "admit_src",
    "encntr_type",
    "encntr_type_class",
    "loc_facility",
)


def stay_durations(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each stay with its true arrival time, length, decoded attributes and call flag."""
    records = open_records(spark, source)
    decode_map = {
        f"{attribute}_cd": f"{attribute}_desc" for attribute in DECODED_ATTRIBUTES
    }
    return decode(
        compute_stay_lengths(records, study), records["code_value"], decode_map
    ).selectExpr(
        "encntr_id",
        "has_call",
        "is_eligible",
        "true_arrival_ms AS checkin_dt_tm",
        "depart_dt_tm",
        "stay_hours AS diff_hours",
        "reason_for_visit",
        *(column for pair in decode_map.items() for column in pair),
    )


def suspect_stays(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return stays whose length is null, negative or implausibly short."""
    problem_expr = """
        CASE WHEN stay_hours IS NULL THEN 'missing'
             WHEN stay_hours < 0 THEN 'negative'
             WHEN stay_hours < 6 THEN 'under_6h'
             WHEN stay_hours < 12 THEN 'under_12h' END AS problem
    """
    return (
        compute_stay_lengths(open_records(spark, source), study)
        .selectExpr("encntr_id", "stay_hours", problem_expr, "has_call", "is_eligible")
        .filter("problem IS NOT NULL")
    )


def stay_duration_summary(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize length of stay for eligible stays by call status and for call stays by facility."""
    groups_expr = """
        stack(2, 'cohort', if(is_eligible, if(has_call, 'call', 'no_call'), NULL),
                 'facility', if(has_call, loc_facility_cd, NULL)) AS (scope, group_name)
    """
    lengths_df = (
        compute_stay_lengths(open_records(spark, source), study)
        .selectExpr("stay_hours", groups_expr)
        .filter("stay_hours IS NOT NULL AND group_name IS NOT NULL")
    )
    return _describe_stay_hours(lengths_df, ["scope", "group_name"])


def stay_duration_by_admission(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize eligible stay lengths by admission type and source, to check for confounding."""
    records = open_records(spark, source)
    lengths_df = (
        compute_stay_lengths(records, study)
        .filter("is_eligible AND stay_hours IS NOT NULL")
        .unpivot(
            ["has_call", "stay_hours"],
            ["admit_type_cd", "admit_src_cd"],
            "attribute",
            "code",
        )
    )
    summary_df = _describe_stay_hours(lengths_df, ["has_call", "attribute", "code"])
    return decode(summary_df, records["code_value"], {"code": "description"})


def _describe_stay_hours(stays: DataFrame, group_cols: list[str]) -> DataFrame:
    stat_names = ("mean", "std", "min", "q1", "median", "q3", "max")
    return statistics.describe(stays, "stay_hours", group_cols).selectExpr(
        *group_cols,
        "value_count AS stays",
        *(f"{stat} AS {stat}_hours" for stat in stat_names),
    )


def stay_duration_histogram(
    spark: SparkSession,
    source: str,
    *,
    call_bins: int = 400,
    no_call_bins: int = 800,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute density histograms of length of stay for eligible stays with and without a call."""
    eligible_df = compute_stay_lengths(open_records(spark, source), study).filter(
        "is_eligible"
    )
    bins = F.when(F.col("has_call"), call_bins).otherwise(no_call_bins)
    return _compute_stay_length_histogram(eligible_df, "has_call", bins)


def facility_duration_histogram(
    spark: SparkSession, source: str, *, bins: int = 300, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute call-stay length histograms per facility, to check if facilities can be pooled."""
    stays_df = compute_stay_lengths(open_records(spark, source), study)
    call_stays_df = stays_df.filter("has_call AND loc_facility_cd IS NOT NULL")
    return _compute_stay_length_histogram(call_stays_df, "loc_facility_cd", F.lit(bins))


def _compute_stay_length_histogram(
    stays: DataFrame, group_col: str, bins: Column
) -> DataFrame:
    # Bin on integer milliseconds to avoid rounding errors at bin edges.
    lengths_df = stage(
        stays.selectExpr(group_col, "depart_dt_tm - true_arrival_ms AS length_ms")
    )
    return statistics.histogram(
        lengths_df, "length_ms", [group_col], bins, flat_width=HOUR_MS
    ).selectExpr(
        group_col,
        "bin",
        f"low / {HOUR_MS} AS low_hours",
        f"high / {HOUR_MS} AS high_hours",
        "count AS stays",
        f"density * {HOUR_MS} AS density",
    )


def stay_duration_ks(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on call-stay lengths for each facility pair."""
    pair_keys = ["facility_a", "facility_b"]
    facility_pairs = list(combinations(study.facilities, 2))
    pair_members_df = create_local_dataframe(
        spark,
        [(a, b, facility) for a, b in facility_pairs for facility in (a, b)],
        "facility_a string, facility_b string, loc_facility_cd string",
    )
    call_stays_df = compute_stay_lengths(open_records(spark, source), study).filter(
        "has_call"
    )
    # Add placeholder rows with a null length so that pairs with empty samples stay in the output.
    samples_df = (
        call_stays_df.select("loc_facility_cd", "stay_hours")
        .join(pair_members_df, "loc_facility_cd")
        .unionByName(pair_members_df, allowMissingColumns=True)
    )
    return statistics.ks_test(
        samples_df, "stay_hours", pair_keys, F.expr("loc_facility_cd = facility_a")
    )


def control_subset_comparison(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare call and no-call stay lengths under each cohort filter, to find similar controls."""
    subset_filters = {
        "all": F.lit(True),
        "admitted": is_admitted(study),
        "inpatient": is_inpatient(study),
        "both": is_admitted(study) & is_inpatient(study),
    }
    subset_names_df = create_local_dataframe(
        spark, [(name,) for name in subset_filters], "subset string"
    )
    lengths_df = (
        compute_stay_lengths(open_records(spark, source), study)
        .filter(is_main_stay(study))
        .select(
            F.explode(matching_condition_names(subset_filters)).alias("subset"),
            "has_call",
            "stay_hours",
        )
        .unionByName(subset_names_df, allowMissingColumns=True)
    )
    sample_filters = {"called": F.col("has_call"), "quiet": ~F.col("has_call")}
    return (
        statistics.rank_values(lengths_df, "stay_hours", ["subset"], sample_filters)
        .groupBy("subset")
        .agg(
            F.sum("called").alias("call_stays"),
            F.sum("quiet").alias("no_call_stays"),
            statistics.quantile("called", 0.5).alias("call_median_hours"),
            statistics.quantile("quiet", 0.5).alias("no_call_median_hours"),
            F.expr("sum(if(value < 0, called + quiet, 0)) AS negative_stays"),
            statistics.ks_distance("called", "quiet").alias("ks_d"),
        )
    )


def match_stays_by_length(
    spark: SparkSession,
    source: str,
    *,
    percent: int = 10,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Match as many call stays as possible, one to one, to no-call controls of similar length.

    Within a pair, the longer stay exceeds the shorter by at most ``percent``. Also writes a
    ``balance`` report with each cohort's matched and unmatched counts and its median hours before
    and after matching.
    """
    lengths_df = stage(
        compute_stay_lengths(open_records(spark, source), study)
        .filter("is_eligible AND stay_hours > 0")
        .selectExpr(
            *("encntr_id AS id", "has_call AS is_case", "stay_hours"),
            "depart_dt_tm - true_arrival_ms AS size",
        )
    )
    pairs_df = match_by_size(lengths_df, percent).toDF("encntr_id", "control_encntr_id")
    controls_df = lengths_df.selectExpr(
        "id AS control_encntr_id", "stay_hours AS control_hours"
    )
    cases_df = lengths_df.filter("is_case").selectExpr("id AS encntr_id", "stay_hours")
    matched_df = stage(
        cases_df.join(
            pairs_df.join(controls_df, "control_encntr_id"), "encntr_id", "left"
        )
    )
    write_report(
        _compute_match_balance(lengths_df, matched_df),
        f"{resolve_output_dir(spark, output, 'matching')}/balance",
    )
    return matched_df


def _compute_match_balance(lengths_df: DataFrame, matched_df: DataFrame) -> DataFrame:
    before_df = lengths_df.selectExpr(
        "false AS is_paired", "is_case AS has_call", "stay_hours"
    )
    after_df = matched_df.dropna().selectExpr(
        "true", "stack(2, true, stay_hours, false, control_hours)"
    )
    sample_filters = {"every": ~F.col("is_paired"), "paired": F.col("is_paired")}
    return (
        statistics.rank_values(
            before_df.union(after_df), "stay_hours", ["has_call"], sample_filters
        )
        .groupBy("has_call")
        .agg(
            F.sum("paired").alias("paired_stays"),
            F.expr("sum(every - paired) AS unpaired_stays"),
            statistics.quantile("every", 0.5).alias("median_hours_before"),
            statistics.quantile("paired", 0.5).alias("median_hours_after"),
        )
    )
