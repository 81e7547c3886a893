"""Tests for cohort counts, example stays and drug lookups against hand-computed results."""

from tests.comparing import assert_same_rows
from tests.hospital import (
    OPEN_MS,
    PULSE,
    STUDY,
    WITHDRAWN,
    hours_to_epoch_ms,
    add_check_ins,
    add_duplicate_row,
)
from wardsignal.plans import calls, cohort, features, medications, stays


def add_mixed_cohort(hospital):
    """Write a cohort with five completed main-hospital stays; "twice", "untimed" and "clinic" have calls."""
    hospital.codes("1")
    for stay_id in ("twice", "untimed", "quiet"):
        hospital.stay(stay_id)
    hospital.stay("clinic", encntr_type_class_cd="7", admit_type_cd="0")
    hospital.stay("untyped", admit_type_cd=None)
    hospital.stay("open", encntr_complete_dt_tm=OPEN_MS)
    hospital.stay("undated", encntr_complete_dt_tm=None)
    hospital.stay("elsewhere", loc_facility_cd="9")
    add_duplicate_row(hospital, hospital.call("twice", 5))
    hospital.call("untimed", None)
    hospital.call("quiet", 5, **WITHDRAWN)
    for stay_id in ("twice", "clinic", "open", "unknown", None):
        hospital.call(stay_id, 6)
    return hospital.write()


def test_cohort_sizes(spark, hospital):
    assert cohort.cohort_sizes(spark, add_mixed_cohort(hospital)).collect() == [
        (5, 2, 3, 2, 1)
    ]


def test_cohort_breakdown(spark, hospital):
    assert_same_rows(
        cohort.cohort_breakdown(spark, add_mixed_cohort(hospital)).collect(),
        [
            (True, "admit_type_cd", "1", "Code 1", 2, 2),
            (True, "admit_type_cd", "0", None, 1, 0),
            (False, "admit_type_cd", "1", "Code 1", 1, 1),
            (False, "admit_type_cd", None, None, 1, 1),
            (True, "encntr_type_class_cd", "391", None, 2, 2),
            (True, "encntr_type_class_cd", "7", None, 1, 0),
            (False, "encntr_type_class_cd", "391", None, 2, 2),
            (True, "encntr_type_cd", "1", "Code 1", 3, 2),
            (False, "encntr_type_cd", "1", "Code 1", 2, 2),
            (True, "admit_src_cd", None, None, 3, 2),
            (False, "admit_src_cd", None, None, 2, 2),
        ],
    )


def test_capped_controls(spark, hospital):
    for stay_id, hours in {"99": 30, "9": 40, "1": 26, "10": None, "11": 50}.items():
        hospital.stay(stay_id, hours)
    hospital.stay("100", depart_dt_tm=hours_to_epoch_ms(26) + 1)
    add_duplicate_row(hospital, hospital.call("11", None))
    source = hospital.write()
    expected = [
        (1, "100", hours_to_epoch_ms(13) + 1),
        (2, "9", hours_to_epoch_ms(20)),
        (3, "99", hours_to_epoch_ms(15)),
    ]
    assert_same_rows(cohort.capped_controls(spark, source).collect(), expected)
    assert_same_rows(
        cohort.capped_controls(spark, source, cap=2).collect(), expected[:2]
    )


def test_latest_discharges(spark, hospital):
    hospital.codes("5")
    hospital.stay("9", 48)
    hospital.rows["person"][-1] |= {"sex_cd": STUDY.female_code, "race_cd": "5"}
    hospital.stay("10", 48, arrive_dt_tm=hours_to_epoch_ms(0.5))
    hospital.rows["person"][-1] |= {"birth_dt_tm": None, "race_cd": "unknown"}
    hospital.stay("third", 40)
    hospital.stay("exactly 36 hours", 90, arrive_dt_tm=hours_to_epoch_ms(54))
    hospital.stay("no arrival", 90, arrive_dt_tm=None)
    hospital.stay("stranger", 90, person_id="nobody")
    assert_same_rows(
        cohort.latest_discharges(spark, hospital.write(), count=2).collect(),
        [
            (
                1,
                "10",
                hours_to_epoch_ms(0.5),
                hours_to_epoch_ms(48),
                47.5,
                "2016-09-09 15:00:00",
                None,
                "M",
                None,
            ),
            (
                2,
                "9",
                hours_to_epoch_ms(0),
                hours_to_epoch_ms(48),
                48.0,
                "2016-09-09 15:00:00",
                46,
                "F",
                "Code 5",
            ),
        ],
    )


def test_arrival_time_comparison(spark, hospital):
    hospital.stay("tracked")
    hospital.stay("untracked")
    hospital.stay("unknown", arrive_dt_tm=None)
    hospital.stay("outpatient", encntr_type_class_cd="1")
    add_check_ins(hospital, "tracked", 3, None, 1.5, 1.5)
    call_rows = [
        hospital.call(stay["encntr_id"], None) for stay in hospital.rows["encounter"]
    ]
    add_duplicate_row(hospital, call_rows[0])
    assert_same_rows(
        calls.arrival_time_comparison(spark, hospital.write()).collect(),
        [
            (
                "1",
                "tracked",
                "2016-07-30 00:00:00",
                "2016-07-30 01:30:00",
                hours_to_epoch_ms(0),
                hours_to_epoch_ms(1.5),
                hours_to_epoch_ms(1.5),
            ),
            (
                "2",
                "untracked",
                "2016-07-30 00:00:00",
                None,
                hours_to_epoch_ms(0),
                None,
                hours_to_epoch_ms(0),
            ),
            ("3", "unknown", None, None, None, None, None),
        ],
    )


def test_ordered_drug_catalog(spark, hospital):
    hospital.add(
        "mltm_drug_categories", multum_category_id="1", category_name="Thinners"
    )
    hospital.drug("d1", "1", "2")
    for drug in ("d2", "d3", "d4"):
        hospital.drug(drug, "1")
    add_duplicate_row(hospital, hospital.order(None, None, "d1"), "med_orders")
    for drug in ("d1", "D2", "d3 ", "uncategorized"):
        hospital.order("1", 1, drug)
    hospital.order("1", 1, "d4")["cki"] = None
    result_df = medications.ordered_drug_catalog(spark, hospital.write())
    assert_same_rows(result_df.collect(), [("d1", "1", "Thinners"), ("d1", "2", None)])


def test_drug_name_search(spark, hospital):
    names = ["NALOXONE", "x-naloxone", "Naloxone", "nal oxone", "náloxone", None]
    synonyms = [(name, "F") for name in names] + [
        ("naloxone", obsolete_flag) for obsolete_flag in ("T", "f", None)
    ]
    for synonym_id, (name, obsolete_flag) in enumerate(synonyms):
        row = {
            "drug_synonym_id": str(synonym_id),
            "drug_name": name,
            "is_obsolete": obsolete_flag,
        }
        hospital.add("mltm_drug_name", **row)
    for synonym_id, drug in [("0", "d1"), ("0", "d2"), ("1", "d2"), ("6", "d1")]:
        hospital.add("mltm_drug_id", drug_synonym_id=synonym_id, drug_identifier=drug)
    hospital.drug("d1", "1", "2")
    hospital.add(
        "mltm_drug_categories", multum_category_id="1", category_name="Antidotes"
    )
    source = hospital.write()
    assert_same_rows(
        medications.drug_name_search(spark, source).collect(),
        [
            ("0", "NALOXONE", "d1", "1", "Antidotes"),
            ("0", "NALOXONE", "d1", "2", None),
            ("0", "NALOXONE", "d2", None, None),
            ("1", "x-naloxone", "d2", None, None),
            ("2", "Naloxone", None, None, None),
        ],
    )
    assert medications.drug_name_search(spark, source, text="n%e").collect() == []


def test_control_subset_comparison(spark, hospital):
    for stay_id, hours in {"called": 10, "called again": 30, "untimed": None}.items():
        hospital.stay(stay_id, hours)
        add_duplicate_row(hospital, hospital.call(stay_id, 1))
    hospital.stay("tied", 10, admit_type_cd=None, encntr_complete_dt_tm=OPEN_MS)
    hospital.stay("negative", -2, encntr_type_class_cd="1")
    hospital.stay("neither", 4, admit_type_cd="0", encntr_type_class_cd=None)
    hospital.stay("elsewhere", 5, loc_facility_cd="9")
    assert_same_rows(
        stays.control_subset_comparison(spark, hospital.write()).collect(),
        [
            ("all", 2, 3, 20.0, 4.0, 1, 2 / 3),
            ("admitted", 2, 1, 20.0, -2.0, 1, 1.0),
            ("inpatient", 2, 1, 20.0, 10.0, 0, 0.5),
            ("both", 2, 0, 20.0, None, 0, None),
        ],
    )


def test_window_setting_sweep(spark, hospital):
    for stay_id in ("case", "control"):
        hospital.stay(stay_id)
    for hours in (20, 24):
        hospital.call("case", hours)
    add_duplicate_row(hospital, hospital.event("case", PULSE, 15, 60))
    for hours, value in ((18, 80), (18, 100), (19, 110), (None, 999)):
        hospital.event("case", PULSE, hours, value)
    result_df = features.window_setting_sweep(
        spark, hospital.write(), settings=[(5, 1), (8, 0)]
    )
    assert result_df.count() == 2 * 2 * 7
    assert_same_rows(
        result_df.filter("vital = 'pulse'").collect(),
        [
            (5, 1, 1, "pulse", 2, 1, 90.0, 90.0),
            (8, 0, 1, "pulse", 2, 2, (350 / 4 + 290 / 3) / 2, 110.0),
            *((*setting, 0, "pulse", 1, 0, None, None) for setting in ((5, 1), (8, 0))),
        ],
    )
