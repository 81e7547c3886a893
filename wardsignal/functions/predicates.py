"""Row filter predicates. Comparisons with null evaluate to null, so filters drop those rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsignal.config import HOUR_MS, STILL_OPEN_MS, ChartRule, Study
from wardsignal.functions.sql_text import is_in

VALIDITY_COLUMNS = ("valid_until_dt_tm", "result_status_cd", "event_class_cd")


def is_valid_event(study: Study) -> Column:
    """Return whether the chart row is its event's current version and has not been withdrawn."""
    return (F.col("valid_until_dt_tm") > STILL_OPEN_MS) & is_not_withdrawn(study)


def is_not_withdrawn(study: Study) -> Column:
    """Return whether neither status nor class marks the row, current or not, as withdrawn."""
    is_withdrawn = is_in("result_status_cd", study.withdrawn_statuses)
    return ~is_withdrawn & (F.col("event_class_cd") != study.withdrawn_class)


def matches_rule(rule: ChartRule) -> Column:
    has_code = is_in("event_cd", rule.codes)
    return has_code & is_in("result_val", rule.values) if rule.values else has_code


def is_main_stay(study: Study) -> Column:
    return F.col("loc_facility_cd") == study.main_facility


def is_complete_main_stay(study: Study) -> Column:
    return is_main_stay(study) & (F.col("encntr_complete_dt_tm") < STILL_OPEN_MS)


def is_inpatient(study: Study) -> Column:
    return F.col("encntr_type_class_cd") == study.inpatient_class


def is_admitted(study: Study) -> Column:
    return F.col("admit_type_cd") != study.unset_code


def is_eligible(study: Study) -> Column:
    """Return whether the stay is a completed inpatient admission at the main hospital."""
    return is_complete_main_stay(study) & is_inpatient(study) & is_admitted(study)


def stay_exceeds_hours(hours: int) -> Column:
    """Return whether the time from recorded arrival to departure strictly exceeds ``hours``."""
    return F.col("depart_dt_tm") - F.col("arrive_dt_tm") > hours * HOUR_MS


def is_active(as_of_ms: int) -> Column:
    """Return whether the location row is active and has not expired at ``as_of_ms``."""
    return (F.col("active_ind") == "1") & (F.col("end_effective_dt_tm") > as_of_ms)


def is_male(study: Study) -> Column:
    """Treat every patient not recorded as female as male. This predicate is null-safe."""
    return ~F.col("sex_cd").eqNullSafe(study.female_code)
