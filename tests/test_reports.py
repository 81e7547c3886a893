"""Test the exploratory reports against hand-computed rows: bounds, ties, nulls and duplicates."""

import pandas as pd

from tests.comparing import assert_same_rows, get_physical_plan
from tests.hospital import (
    PULSE,
    STUDY,
    WITHDRAWN,
    hours_to_epoch_ms,
    add_check_ins,
    add_duplicate_row,
)
from wardsignal.plans import calls, medications, movements, preparation, stays, vitals

SBP = STUDY.vitals["sbp"]
DBP = STUDY.vitals["dbp"]
MAIN_FACILITY = STUDY.main_facility


def test_exposure_prevalence(spark, hospital):
    for stay_id in "1234":
        hospital.stay(stay_id)
    hospital.stay("outpatient", encntr_type_class_cd="1")
    hospital.call("1", 1, **WITHDRAWN)
    hospital.drug("thinner", "261", "262")
    for stay_id, hours in [
        ("1", 1),
        ("1", 2),
        ("2", None),
        ("outpatient", 1),
        (None, 1),
    ]:
        hospital.order(stay_id, hours, "thinner")
    add_duplicate_row(
        hospital, hospital.event("3", STUDY.treatments["dialysis"], None, **WITHDRAWN)
    )
    rows = medications.exposure_prevalence(spark, hospital.write()).collect()
    assert [row[2:] for row in rows if row.has_call] == [(0, 0, None)] * 10 and len(
        rows
    ) == 20
    assert_same_rows(
        [row for row in rows if row.exposed_stays],
        [(False, "anticoagulants", 2, 4, 0.5), (False, "dialysis", 1, 4, 0.25)],
    )


def test_category_order_counts(spark, hospital):
    hospital.stay("1")
    hospital.stay("2", encntr_type_class_cd="1")
    hospital.stay("3")
    hospital.stay("4", admit_type_cd=None)
    hospital.call("3", None)
    hospital.drug("both", "60", "82", "999")
    hospital.drug("one", "60")
    hospital.add(
        "mltm_drug_categories", multum_category_id="60", category_name="narcotics"
    )
    add_duplicate_row(hospital, hospital.order("1", None, "both"), "med_orders")
    for stay_id, drug in [
        ("1", "one"),
        ("2", "one"),
        ("2", "ONE"),
        ("3", "one"),
        ("4", "one"),
    ]:
        hospital.order(stay_id, 1, drug)
    assert_same_rows(
        medications.category_order_counts(spark, hospital.write()).collect(),
        [
            (False, "60", "narcotics", 3, 2),
            (False, "82", None, 1, 1),
            (True, "60", "narcotics", 1, 1),
        ],
    )


def test_readings_between_calls(spark, hospital):
    for hours in (10, 10, None):
        hospital.call("1", hours)
    hospital.call("1", 60, **WITHDRAWN)
    hospital.call("2", 10, **WITHDRAWN)
    add_duplicate_row(hospital, hospital.event("1", PULSE, 1, "?"))
    for hours in (9.999, 10, 10.001, 30, 59, 60, 61, None):
        hospital.event("1", PULSE, hours, 70)
        hospital.event("2", PULSE, hours, 70)
    hospital.event("1", STUDY.vitals["co2"], 5, 40)
    assert_same_rows(
        vitals.readings_between_calls(spark, hospital.write()).collect(),
        [
            ("1", 0, hours_to_epoch_ms(10), PULSE, 2),
            ("1", hours_to_epoch_ms(10), hours_to_epoch_ms(60), PULSE, 3),
        ],
    )


def test_vitals_timeseries(spark, hospital):
    hospital.stay("1")
    hospital.stay("no call")
    add_duplicate_row(hospital, hospital.event("1", PULSE, 1, 60))
    hospital.event("1", PULSE, 1.0002, 71, **WITHDRAWN)
    for stay_id, hours, value in [
        ("1", 1, "?"),
        ("1", 3, "?"),
        ("1", None, 9),
        ("no call", 1, 9),
    ]:
        hospital.event(stay_id, PULSE, hours, value)
    hospital.call("1", 2)
    for text in ("b", "B", "b", None):
        hospital.reason("1", 2, text)
    timeseries_df = vitals.vitals_timeseries(spark, hospital.write())
    assert_same_rows(
        timeseries_df.select(
            "performed_at", "pulse", "sbp", "is_call", "rrt_reason"
        ).collect(),
        [
            ("2016-07-30 01:00:00", 65.5, None, False, None),
            ("2016-07-30 02:00:00", None, None, True, "B | b"),
        ],
    )


def test_event_timeline(spark, hospital):
    hospital.codes(PULSE, "7")
    hospital.call("1", None, clinical_event_id="1")
    hospital.event("1", PULSE, 5, clinical_event_id="9", result_units_cd="7")
    add_duplicate_row(
        hospital, hospital.event("1", PULSE, 5, clinical_event_id="10", **WITHDRAWN)
    )
    hospital.event("1", SBP, 4, clinical_event_id="99", result_units_cd="8")
    hospital.event("1", "unlisted", 1)
    hospital.event("no call", PULSE, 1)
    timeline_df = vitals.event_timeline(spark, hospital.write())
    actual_df = timeline_df.select(
        "seq", "clinical_event_id", "event_description", "result_units_display"
    )
    assert sorted(actual_df.collect()) == [
        (1, "99", None, None),
        (2, "10", f"Code {PULSE}", None),
        (3, "9", f"Code {PULSE}", "<7>"),
        (4, "1", None, None),
    ]


def test_vital_pairs(spark, hospital):
    hospital.stay("1")
    hospital.stay("one vital")
    hospital.stay("elsewhere", loc_facility_cd="4382264")
    hospital.call("1", 500)
    add_duplicate_row(hospital, hospital.event("1", SBP, 49, 120))
    for hours, value in [(48, 999), (143, 125), (144, 999), (50, "high"), (None, 999)]:
        hospital.event("1", SBP, hours, value)
    for stay_id in ("1", "one vital", "elsewhere"):
        hospital.event(stay_id, DBP, 60, 80, **WITHDRAWN)
    hospital.event("elsewhere", SBP, 60, 120)
    pairs_df = vitals.vital_pairs(spark, hospital.write())
    assert pairs_df.collect() == [(SBP, DBP, "1", True, 122.5, 80.0)]


def test_vital_coverage_by_call(spark, hospital):
    hospital.codes(PULSE)
    for stay_id in "12345":
        hospital.stay(stay_id)
    hospital.stay("clinic", loc_facility_cd="9")
    hospital.call("1", None)
    hospital.call("1", 2)
    for stay_id in ("1", "2", "2", "clinic", "unknown"):
        add_duplicate_row(hospital, hospital.event(stay_id, PULSE, None, **WITHDRAWN))
    facility_and_vital = (MAIN_FACILITY, None, PULSE, f"Code {PULSE}")
    assert_same_rows(
        vitals.compute_vital_coverage_by_call(spark, hospital.write()).collect(),
        [
            (*facility_and_vital, True, 1, 1, 1, 1.0),
            (*facility_and_vital, False, 2, 1, 4, 0.25),
        ],
    )


def test_suspect_stays(spark, hospital):
    for stay_id, hours in {"a": None, "b": -1, "c": 0, "d": 6, "e": 12, "f": 5}.items():
        hospital.stay(stay_id, hours)
    hospital.stay("g", 5, admit_type_cd=None)
    add_check_ins(hospital, "f", -1, -7, None)
    add_duplicate_row(hospital, hospital.call("c", 1))
    assert sorted(stays.suspect_stays(spark, hospital.write()).collect()) == [
        ("a", None, "missing", False, True),
        ("b", -1.0, "negative", False, True),
        ("c", 0.0, "under_6h", True, True),
        ("d", 6.0, "under_12h", False, True),
        ("g", 5.0, "under_6h", False, False),
    ]


def test_call_reason_text_counts(spark, hospital):
    hospital.stay("1")
    add_duplicate_row(hospital, hospital.reason("1", 1, "OTHER: a, b"))
    for text in (
        " other",
        "Mother",
        "Staff concern for patient, fall",
        "staff concern",
        "",
        None,
    ):
        hospital.reason("1", None, text)
    hospital.reason("unknown", 1, "other")
    counts_df = calls.call_reason_text_counts(spark, hospital.write())
    assert_same_rows(counts_df.collect(), [(6, 1, 2, 1, 1, 8 / 6)])


def test_call_rates_by_period(spark, hospital, tmp_path):
    hospital.stay("long", 600)
    hospital.stay("leaves at the start", 48)
    hospital.stay("checked in", 54, arrive_dt_tm=hours_to_epoch_ms(60))
    hospital.stay("open", None, loc_facility_cd="9")
    hospital.stay("nowhere", loc_facility_cd=None)
    add_check_ins(hospital, "checked in", 40)
    add_duplicate_row(hospital, hospital.call("long", 48))
    for stay_id, hours in [
        ("long", 288),
        ("leaves at the start", 50),
        ("checked in", 200),
    ]:
        hospital.call(stay_id, hours)
    period = ("2016:8:1", "2016:8:11")
    reversed_period = ("2016:8:2", "2016:8:1:12")
    invalid_periods = [
        ("2016:2:30", "2016:3:5"),
        (None, "2016:3:5"),
        ("2016:8:1", "2016:8:1:24"),
    ]
    options = {
        "periods": [period, period, reversed_period, *invalid_periods],
        "output": str(tmp_path),
    }
    assert_same_rows(
        calls.compute_call_rates_by_period(
            spark, hospital.write(), **options
        ).collect(),
        [
            (
                *period,
                MAIN_FACILITY,
                hours_to_epoch_ms(48),
                hours_to_epoch_ms(288),
                2,
                10.25,
                2,
                2000 / 10.25,
            ),
            (
                *period,
                "9",
                hours_to_epoch_ms(48),
                hours_to_epoch_ms(288),
                0,
                0.0,
                0,
                None,
            ),
            *(
                (
                    *reversed_period,
                    facility,
                    hours_to_epoch_ms(72),
                    hours_to_epoch_ms(60),
                    0,
                    0.0,
                    0,
                    None,
                )
                for facility in (MAIN_FACILITY, "9")
            ),
        ],
    )
    assert len(pd.read_parquet(tmp_path / "rejected_periods")) == 3


def test_race_counts(spark, hospital):
    for code in "12":
        hospital.add("code_value", code_value=code, description="Pooled")
    for stay_id, race in {
        "case": "1",
        "control": "2",
        "unknown": "3",
        "no vitals": "1",
    }.items():
        hospital.stay(stay_id)
        hospital.rows["person"][-1]["race_cd"] = race
        for code in STUDY.modeled_vitals.values() if stay_id != "no vitals" else ():
            hospital.event(stay_id, code, 45, 50)
    add_duplicate_row(hospital, hospital.call("case", 50))
    hospital.call("case", 51)
    assert preparation.count_by_race(spark, hospital.write()).collect() == [
        ("Pooled", 3, 2, 1)
    ]


def add_patient_with_transfers(hospital):
    """Add a control patient with a window from hour 37 to 49 and transfers at 37, 40 and 49."""
    hospital.codes("1", "2", "3", MAIN_FACILITY, STUDY.inpatient_class)
    hospital.add("code_value", code_value="4", display="<3>")
    hospital.stay("1")
    hospital.stay("still")
    hospital.past_state("1", 40, 49, location_cd="4", alt_lvl_care_cd="2")
    add_duplicate_row(
        hospital, hospital.past_state("1", None, 37, location_cd="2"), "encntr_loc_hist"
    )
    hospital.past_state("1", 37, 40, location_cd="3")
    hospital.past_state("1", 38, 39, location_cd="2", active_ind="0")
    hospital.past_state("1", 38, 39, location_cd="unknown")
    return hospital.write()


def test_location_transition_counts(spark, hospital):
    counts_df = movements.location_transition_counts(
        spark, add_patient_with_transfers(hospital)
    )
    assert sorted(counts_df.collect()) == [
        ("alt_lvl_care", "from:[<1>] to:[<2>]", 1),
        ("alt_lvl_care", "from:[<2>] to:[<1>]", 1),
        ("location", "from:[<2>] to:[<3>]", 1),
        ("location", "from:[<3>] to:[<1>]", 1),
    ]


def test_code_lookup_matches_for_broadcast_and_shuffle_joins(
    spark, hospital, configure
):
    source = add_patient_with_transfers(hospital)
    changes_df = movements.location_changes(spark, source)
    broadcast_rows = changes_df.collect()
    final_plan = get_physical_plan(changes_df).partition("Initial Plan")[0]
    assert (
        "hashpartitioning" not in final_plan
        and final_plan.count("- BroadcastExchange") == 1
    )
    assert_same_rows(
        [
            (row.location_display, row.location_description, row.next_location_display)
            for row in broadcast_rows
        ],
        [("<2>", "Code 2", "<3>"), ("<3>", "Code 3", "<3>"), ("<3>", None, "<1>")],
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(
        movements.location_changes(spark, source).collect(), broadcast_rows
    )


def test_moves_before_anchor(spark, hospital):
    assert sorted(
        movements.moves_before_anchor(
            spark, add_patient_with_transfers(hospital)
        ).collect()
    ) == [
        ("control:1", 0, 2, 2, 1, 1, 10.0),
        ("control:still", 0, 0, 0, 0, 0, None),
    ]
