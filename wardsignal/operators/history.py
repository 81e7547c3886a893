"""Point-in-time history features from a stay's events before the window end (no lookback limit)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsignal.config import Study
from wardsignal.functions.clock import age_years
from wardsignal.functions.predicates import matches_rule
from wardsignal.functions.values import to_indicator, to_number
from wardsignal.operators.cohort import get_valid_events
from wardsignal.operators.intervals import with_totals_as_of
from wardsignal.operators.joins import join_lookup
from wardsignal.operators.medications import get_orders_by_drug_group
from wardsignal.operators.ordered import min_of
from wardsignal.sources.records import Records

CM_PER_INCH = 2.54

# Exclusive thresholds for the obesity flag. The BMI threshold applies only to adults.
OBESE_ABOVE_BMI = 30
ADULT_ABOVE_AGE = 19


def with_prior_event_flags(
    windows: DataFrame,
    events: DataFrame,
    time_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add a 0/1 flag per condition: 1 if the stay has a matching event strictly before ``timeend``.

    Only the earliest match matters, so events are aggregated to one row per stay before the join.
    """
    first_times = events.groupBy("encntr_id").agg(
        *(
            F.min(F.when(cond, F.col(time_col))).alias(f"_first_{name}")
            for name, cond in conditions.items()
        )
    )
    flags = [f"if(_first_{name} < timeend, 1, 0) AS {name}" for name in conditions]
    return join_lookup(windows, first_times, "encntr_id", "left").selectExpr(
        *windows.columns, *flags
    )


def history_codes(study: Study) -> list[str]:
    return [code for rule in study.history_rules.values() for code in rule.codes]


def with_history_flags(windows: DataFrame, records: Records, study: Study) -> DataFrame:
    """Add the study's history flags. A later contradicting result does not reset a flag."""
    events = get_valid_events(records, study, *history_codes(study))
    conditions = {
        name: matches_rule(rule) for name, rule in study.history_rules.items()
    }
    return with_prior_event_flags(windows, events, "event_end_dt_tm", conditions)


def with_prior_drug_flags(
    windows: DataFrame, records: Records, study: Study
) -> DataFrame:
    """Add a flag per drug group, set if the stay has an order at any time before ``timeend``."""
    conditions = {group: F.col("drug_group") == group for group in study.drug_groups}
    return with_prior_event_flags(
        windows,
        get_orders_by_drug_group(records, study.drug_groups),
        "at_ms",
        conditions,
    )


def body_measure_codes(study: Study) -> dict[str, str]:
    return {measure: study.other_measures[measure] for measure in ("height", "weight")}


def with_body_mass(windows: DataFrame, records: Records, study: Study) -> DataFrame:
    """Add ``height_cm``, ``weight_kg``, ``bmi`` and ``obese`` to windows with ``birth_dt_tm``.

    Uses the earliest performed height and weight among those recorded before ``timeend``.
    ``obese`` is null until both have been recorded.
    """
    codes = body_measure_codes(study)
    measurement = F.struct(
        F.isnull("performed_dt_tm"),
        "performed_dt_tm",
        "clinical_event_id",
        to_number("result_val").alias("number"),
        (F.col("result_units_cd") == study.inches_code).alias("in_inches"),
    )
    events = get_valid_events(records, study, *codes.values())
    aggregates = {
        n: min_of(F.when(F.col("event_cd") == c, measurement)) for n, c in codes.items()
    }
    timed_events = events.withColumnRenamed("event_end_dt_tm", "at_ms")
    joined = with_totals_as_of(windows, "timeend", timed_events, aggregates)

    height_cm = F.col("height.number") * F.when(
        F.col("height.in_inches"), CM_PER_INCH
    ).otherwise(1)
    bmi = F.try_divide("weight.number", (height_cm / 100) ** 2)
    is_obese = (bmi > OBESE_ABOVE_BMI) & (
        age_years("birth_dt_tm", "timeend") > ADULT_ABOVE_AGE
    )
    return joined.withColumns(
        {
            "height_cm": height_cm,
            "weight_kg": F.col("weight.number"),
            "bmi": bmi,
            "obese": F.when(
                F.isnotnull("height") & F.isnotnull("weight"), to_indicator(is_obese)
            ),
        }
    ).drop(*codes)
