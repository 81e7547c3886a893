"""Tests for case-control matching by length of stay."""

import random

import pandas as pd
import pytest

from tests.comparing import assert_same_rows
from tests.hospital import hours_to_epoch_ms
from wardsignal.operators import matching
from wardsignal.plans import stays
from wardsignal.sources.literals import create_local_dataframe


def is_within_tolerance(a, b, tolerance_pct):
    return 100 * max(a, b) <= (100 + tolerance_pct) * min(a, b)


def max_matching_size(cases, controls, tolerance_pct):
    """Return the size of a maximum bipartite matching, found using augmenting paths."""
    case_by_control = {}

    def try_augment(case, visited):
        for control, size in enumerate(controls):
            if control not in visited and is_within_tolerance(
                cases[case], size, tolerance_pct
            ):
                visited.add(control)
                if control not in case_by_control or try_augment(
                    case_by_control[control], visited
                ):
                    case_by_control[control] = case
                    return True
        return False

    return sum(try_augment(case, set()) for case in range(len(cases)))


def collect_matched_pairs(spark, rows, tolerance_pct):
    df = create_local_dataframe(spark, rows, "id int, is_case boolean, size long")
    return sorted(matching.match_by_size(df, tolerance_pct).collect())


@pytest.mark.parametrize("percent", [0, 10])
def test_matching_has_maximum_cardinality(spark, many_partitions, monkeypatch, percent):
    monkeypatch.setattr(matching, "_TURNS_PER_BLOCK", 7)
    rng = random.Random(percent)
    sizes = [
        100 if i % 3 == 0 else round(rng.lognormvariate(4.5, 1)) + 1 for i in range(600)
    ]
    rows = [
        (i, rng.random() < min(size / 220, 0.7), size) for i, size in enumerate(sizes)
    ]
    pairs = collect_matched_pairs(spark, rows, percent)

    assert len({member for pair in pairs for member in pair}) == 2 * len(pairs)
    for case, control in pairs:
        assert (
            rows[case][1]
            and not rows[control][1]
            and is_within_tolerance(sizes[case], sizes[control], percent)
        )
    cases, controls = (
        [size for _, is_case, size in rows if is_case is flag] for flag in (True, False)
    )
    assert (
        len(pairs)
        == max_matching_size(cases, controls, percent)
        < min(len(cases), len(controls))
    )
    assert collect_matched_pairs(spark, rows[::-1], percent) == pairs


def test_prefers_equal_size_matches_with_surplus_controls(spark):
    rows = [(size, False, size) for size in range(1, 2000)]
    rows += [(-size, True, size) for size in (500, 1000, 1500)]
    assert collect_matched_pairs(spark, rows, 10) == [
        (-1500, 1500),
        (-1000, 1000),
        (-500, 500),
    ]


def test_matches_stays_at_millisecond_precision_and_reports_balance(
    spark, hospital, tmp_path
):
    case_hours = {"a": 100, "b": 110, "c": 10, "d": 1000, "zero": 0, "open": None}
    for stay_id, hours in (
        case_hours | {"w": 91, "x": 101, "y": 10.5, "negative": -1}
    ).items():
        hospital.stay(stay_id, hours)
    hospital.stay("z", depart_dt_tm=hours_to_epoch_ms(1100) + 1)
    hospital.stay("outpatient", 1000, encntr_type_class_cd="1")
    hospital.add("tracking_item", tracking_id="t", encntr_id="y")
    hospital.add(
        "tracking_checkin", tracking_id="t", checkin_dt_tm=hours_to_epoch_ms(-0.5)
    )
    for stay_id in [*case_hours, "a"]:
        hospital.call(stay_id, None)

    result_df = stays.match_stays_by_length(
        spark, hospital.write(), output=str(tmp_path)
    )
    assert result_df.columns == [
        "encntr_id",
        "stay_hours",
        "control_encntr_id",
        "control_hours",
    ]
    expected = [
        ("a", 100.0, "w", 91.0),
        ("b", 110.0, "x", 101.0),
        ("c", 10.0, "y", 11.0),
    ]
    assert_same_rows(result_df.collect(), [*expected, ("d", 1000.0, None, None)])
    balance = pd.read_parquet(tmp_path / "balance").to_numpy().tolist()
    assert balance == [[False, 3, 1, 96.0, 91.0], [True, 3, 1, 105.0, 100.0]]


def test_empty_source_returns_no_rows(spark, empty_source):
    assert stays.match_stays_by_length(spark, empty_source).collect() == []
