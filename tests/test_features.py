"""Tests for cohort selection and feature computation against hand-computed results."""

from dataclasses import replace

import pytest

from tests.comparing import assert_same_rows
from tests.hospital import PULSE, STUDY, hours_to_epoch_ms
from wardsignal import open_records
from wardsignal.operators.features import feature_schema
from wardsignal.plans import (
    calls,
    cohort,
    feature_tables,
    features,
    medications,
    movements,
)


def collect_by_anchor_id(df):
    return {row.anchor_id: row for row in df.collect()}


def get_case_anchor_id(call):
    return f"case:{call['clinical_event_id']}"


def test_controls_are_anchored_at_midpoint_of_long_stays_without_calls(spark, hospital):
    hospital.stay("exactly 26 hours", 26)
    hospital.stay("30 hours", 30)
    hospital.stay("odd length", depart_dt_tm=hours_to_epoch_ms(30) + 1)
    hospital.stay("untimed call")
    hospital.call("untimed call", None)
    hospital.call("30 hours", 5, result_status_cd="31")
    hospital.call(None, 5)
    anchors_df = cohort.cohort_anchors(spark, hospital.write()).drop("anchor_id")
    expected = [
        (
            "30 hours",
            0,
            hours_to_epoch_ms(15),
            hours_to_epoch_ms(2),
            hours_to_epoch_ms(14),
        )
    ]
    expected += [
        (
            "odd length",
            0,
            hours_to_epoch_ms(15) + 1,
            hours_to_epoch_ms(2) + 1,
            hours_to_epoch_ms(14) + 1,
        )
    ]
    assert_same_rows(anchors_df.collect(), expected)


def test_computes_features_for_case_anchors(spark, hospital):
    hospital.stay("1")
    hospital.stay("2", 10)
    call = hospital.call("1", 50)
    later_call = hospital.call("1", 98)
    hospital.call("1", 49.5)
    for hours, pulse in [
        (37, 50),
        (37.5, 60),
        (44, 80),
        (48, 90),
        (48, 100),
        (49, 200),
    ]:
        hospital.event("1", PULSE, hours, pulse)
    hospital.rows["clinical_event"].append(hospital.rows["clinical_event"][-2])
    hospital.event("1", STUDY.vitals["rr"], 44, 18)
    hospital.event("1", STUDY.vitals["rr"], 48, " ")
    for code in STUDY.history_rules["bu_nal"].codes:
        hospital.event("1", code, 30)
    for stay_id, text in [("1", "b"), ("1", "a"), ("1", "b"), ("2", "c")]:
        hospital.reason(stay_id, 50, text)
    hospital.drug("thinner", "261", "262")
    hospital.order("1", 45, "thinner")
    source = hospital.write()

    result_df = features.anchor_features(spark, source)
    assert result_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in feature_schema(STUDY)
    ]
    rows = collect_by_anchor_id(result_df)
    row = rows[get_case_anchor_id(call)]
    later_row = rows[get_case_anchor_id(later_call)]
    assert (row.pulse_mean, row.pulse_recent, row.rr_mean, row.rr_recent) == (
        82.5,
        95,
        18,
        None,
    )
    assert (row.bu_nal, row.prev_rrt, row.anticoagulants, row.rrt_reason) == (
        1,
        0,
        1,
        "a | b",
    )
    assert (later_row.prev_rrt, later_row.anticoagulants, later_row.rrt_reason) == (
        1,
        0,
        None,
    )

    custom_study = replace(STUDY, lookback_h=12, medications="flag")
    rows = collect_by_anchor_id(
        features.anchor_features(spark, source, study=custom_study)
    )
    assert rows[get_case_anchor_id(call)].pulse_mean == 90
    assert rows[get_case_anchor_id(later_call)].anticoagulants == 1


def test_features_exclude_events_at_or_after_window_end(spark, hospital):
    hospital.stay("1", 40)
    hospital.event("1", PULSE, 10, 70)
    hospital.drug("opioid", "60")
    study = replace(STUDY, obesity="bmi")
    baseline = features.anchor_features(spark, hospital.write(), study=study).collect()
    for hours in (19, 19.5, 30):
        for code in [*STUDY.measures.values(), *STUDY.treatments.values()]:
            hospital.event("1", code, hours, 150)
        hospital.order("1", hours, "opioid")
    assert (
        features.anchor_features(spark, hospital.write(), study=study).collect()
        == baseline
    )


def test_training_and_scoring_features_match_for_same_window(spark, hospital):
    hospital.stay("1", 50)
    for hours, code in enumerate(
        [*STUDY.vitals.values(), *STUDY.treatments.values()] * 2
    ):
        hospital.event("1", code, hours, 60 + hours)
    source = hospital.write()
    control_df = features.anchor_features(spark, source).select(*STUDY.model_features)
    second_window_df = features.scoring_features(spark, source).filter("obs_nbr = 2")
    assert (
        second_window_df.select(*STUDY.model_features).collect() == control_df.collect()
    )


def test_computes_bmi_and_obesity_flag(spark, hospital):
    height = STUDY.measures["height"]
    weight = STUDY.measures["weight"]
    for stay_id in ("adult", "no weight", "young"):
        hospital.stay(stay_id)
        hospital.event(stay_id, height, 1, 66, result_units_cd=STUDY.inches_code)
    hospital.rows["person"][-1]["birth_dt_tm"] = hours_to_epoch_ms(-19 * 365 * 24)
    for stay_id, hours, kilograms in [
        ("adult", 2, 90),
        ("adult", 3, 50),
        ("young", 2, 90),
    ]:
        hospital.event(stay_id, weight, hours, kilograms)
    result_df = features.bmi_obesity(spark, hospital.write()).filter("obs_nbr = 1")
    bmi = 90 / (66 * 0.0254) ** 2
    expected = [("adult", bmi, 1), ("young", bmi, 0), ("no weight", None, None)]
    assert_same_rows(result_df.select("encntr_id", "bmi", "obese").collect(), expected)


def test_lag_buckets_count_doses_and_distinct_drugs(spark, hospital):
    hospital.stay("1")
    hospital.call("1", 4.2)
    for hours, drug in [(4.1, "A"), (4.9, "A"), (2.5, "B"), (1.5, None)]:
        hospital.dose("1", hours, drug)
    source = hospital.write()
    dose_counts = medications.medication_lag_buckets(spark, source, lags=5).first()
    drug_counts = medications.distinct_medication_lag_buckets(
        spark, source, lags=5
    ).first()
    assert (dose_counts[-5:], drug_counts[-5:]) == (
        (2, None, 1, 1, None),
        (1, None, 1, 0, None),
    )


def test_duplicate_call_check_compares_with_previous_call(spark, hospital):
    hospital.stay("1")
    for hours in (0, 5, 5.5, 6.5):
        hospital.call("1", hours)
    audit_df = calls.call_timing_audit(spark, hospital.write()).orderBy(
        "clinical_event_id"
    )
    assert [row.likely_double for row in audit_df.collect()] == [
        False,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("strict", "moves"),
    [(True, [("A", "B"), ("B", "1")]), (False, [("A", "B"), ("unknown", "1")])],
)
def test_location_changes_skip_unknown_codes_only_in_strict_mode(
    spark, hospital, strict, moves
):
    hospital.stay("1")
    hospital.codes("1", "A", "B", STUDY.main_facility, STUDY.inpatient_class)
    for hours, location in enumerate(["A", "A", "B", None, "unknown"]):
        hospital.past_state("1", hours, hours + 1, location_cd=location)
    changes_df = movements.location_changes(spark, hospital.write(), strict=strict)
    assert_same_rows(
        changes_df.select("location_cd", "next_location_cd").collect(), moves
    )


def test_refresh_upserts_and_deletes_only_for_changed_stays(spark, hospital, tmp_path):
    for stay_id in ("gets a call", "loses its call", "late reading", "untouched"):
        hospital.stay(stay_id, 40)
    withdrawn_call = hospital.call("loses its call", 20)
    silently_updated_event = hospital.event("untouched", PULSE, 10, 60)
    table_path = str(tmp_path / "features")
    feature_tables.update_feature_table(spark, hospital.write(), output=table_path)

    new_call = hospital.call("gets a call", 20, valid_from_dt_tm=hours_to_epoch_ms(48))
    withdrawn_call["valid_until_dt_tm"] = hours_to_epoch_ms(60)
    hospital.event(
        "late reading", PULSE, 10, 99, valid_from_dt_tm=hours_to_epoch_ms(70)
    )
    silently_updated_event["result_val"] = "0"
    expected = [
        (get_case_anchor_id(new_call), None, True),
        ("control:loses its call", None, True),
        ("control:late reading", 99.0, False),
        ("control:untouched", 60.0, False),
    ]
    source = hospital.write()
    for _ in range(2):
        table_df = feature_tables.update_feature_table(
            spark, source, output=table_path, since="2016:8:1"
        )
        assert_same_rows(
            table_df.select("anchor_id", "pulse_mean", "is_new").collect(), expected
        )


def test_stay_sampling_depends_only_on_seed(spark, source, configure):
    def sample_stays(seed):
        return sorted(cohort.sample_call_stays(spark, source, seed=seed).collect())

    seed_1_sample = sample_stays(1)
    seed_2_sample = sample_stays(2)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert sample_stays(1) == seed_1_sample != seed_2_sample


def test_records_can_be_filtered_by_stay(spark, awkward_source):
    records = open_records(spark, awkward_source)
    subset = records.of_stays(records["encounter"].filter("encntr_id = 'crowded'"))
    assert subset["med_orders"].select("encntr_id").distinct().collect() == [
        ("crowded",)
    ]
    assert subset["person"].count() == records["person"].count()
