"""Every exact job returns what its plain SQL statement says."""

import re
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    plans_written_by_thread,
)
from wardsignal.plans import (
    calls,
    cohort,
    feature_tables,
    features,
    medications,
    monitoring,
    movements,
    preparation,
    source_data,
    stays,
    vitals,
)
from wardsignal.plans.sql import load_sql_statement

EXACT_JOBS = [
    source_data.source_table_audit,
    source_data.valid_event_values,
    source_data.person_profiles,
    cohort.cohort_anchors,
    cohort.capped_controls,
    cohort.cohort_sizes,
    cohort.cohort_breakdown,
    cohort.latest_discharges,
    cohort.sample_call_stays,
    stays.stay_durations,
    stays.suspect_stays,
    stays.stay_duration_summary,
    stays.stay_duration_by_admission,
    stays.stay_duration_histogram,
    stays.facility_duration_histogram,
    stays.stay_duration_ks,
    stays.control_subset_comparison,
    calls.call_reasons,
    calls.call_reason_frequency,
    calls.call_reason_text_counts,
    calls.repeat_call_counts,
    calls.call_timing_audit,
    calls.arrival_time_comparison,
    calls.saved_call_query,
    vitals.vital_frequency,
    vitals.stay_vital_means,
    vitals.vital_pairs,
    vitals.vitals_timeseries,
    vitals.event_timeline,
    vitals.readings_between_calls,
    medications.medication_history,
    medications.medication_hourly_counts,
    medications.anchor_hours,
    medications.medication_lag_buckets,
    medications.distinct_medication_lag_buckets,
    medications.exposure_prevalence,
    medications.category_order_counts,
    medications.ordered_drug_catalog,
    medications.drug_name_search,
    movements.location_changes,
    movements.location_states,
    movements.location_transition_counts,
    movements.moves_before_anchor,
    features.anchor_features,
    features.scoring_features,
    features.window_vital_means,
    features.window_vital_latest,
    features.scoring_window_readings,
    features.history_flags,
    features.window_medication_counts,
    features.prior_medication_flags,
    features.bmi_obesity,
    features.window_setting_sweep,
    feature_tables.training_table,
    feature_tables.typed_table_append,
    preparation.feature_summary,
    preparation.feature_value_counts,
    preparation.feature_missingness,
    preparation.feature_missing_patterns,
    preparation.model_rows,
    preparation.train_test_split,
    preparation.impute_median,
    preparation.impute_regression,
    preparation.standardized_features,
    monitoring.feature_drift,
]

# The awkward records are run in many partitions, so that groups are cut as they are at scale.
COALESCE_BY_SOURCE = {
    "small_source": "true",
    "awkward_source": "false",
    "empty_source": "true",
}
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(scope="module", params=COALESCE_BY_SOURCE)
def checks(request, spark):
    """Checks the selected jobs side by side on one source, since each alone leaves cores idle."""
    source = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected = [case["job"] for case in cases if case.get("checks") == request.param]

    def check(job):
        written = plans[threading.get_ident()] = []
        result = job(spark, source)
        for plan in [*written, get_physical_plan(result)]:
            assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        assert_matches_sql(result, source, load_sql_statement(job.__name__))

    spark.conf.set(COALESCE_PARTITIONS_KEY, COALESCE_BY_SOURCE[request.param])
    with plans_written_by_thread() as plans, ThreadPoolExecutor(6) as pool:
        runs = {job: pool.submit(check, job) for job in selected}
    spark.conf.unset(COALESCE_PARTITIONS_KEY)
    return runs


@pytest.mark.parametrize("job", EXACT_JOBS, ids=lambda job: job.__name__)
def test_the_job_matches_its_statement_without_cross_joins_or_python(checks, job):
    checks[job].result()
