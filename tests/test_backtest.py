"""Tests for the hourly replay against a point-in-time reference implementation."""

import random
from statistics import fmean

from tests.comparing import assert_same_rows, get_file_mtimes
from tests.hospital import OPEN_MS, PULSE, STUDY, hours_to_epoch_ms
from wardsignal import open_records
from wardsignal.functions.predicates import stay_exceeds_hours
from wardsignal.models.families import BoostedTrees
from wardsignal.models.risk_model import RiskModel
from wardsignal.operators import replay
from wardsignal.operators.features import scoring_features
from wardsignal.operators.model_input import model_rows
from wardsignal.plans import backtest
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.workspace import stage

IV_EVENT_CODE = STUDY.treatments["on_iv"]


def test_hourly_features_are_point_in_time_correct(spark, hospital):
    rng = random.Random(0)
    hospital.stay("1", 60.5)
    hospital.stay("open", None)
    hospital.drug("opiate", "60")
    rows = []
    for code in [PULSE] * 120 + [IV_EVENT_CODE] * 3:
        event_hour, value = rng.randrange(-4, 80) / 2, rng.choice([60, 70, 85, None])
        valid_from = event_hour + rng.choice([-1, 0, 0.5, 3, 20])
        valid_until = valid_from + rng.choice(
            [0, 1, 2.5, 5, 999 if code == PULSE else 9]
        )
        validity = {
            "valid_from_dt_tm": hours_to_epoch_ms(valid_from),
            "valid_until_dt_tm": hours_to_epoch_ms(valid_until),
        }
        hospital.add(
            "clinical_event", **hospital.event("1", code, event_hour, value, **validity)
        )
        rows.append((code, event_hour, value, valid_from, valid_until))
    hospital.event("1", PULSE, 5, 999, valid_from_dt_tm=None)
    hospital.event("1", PULSE, 5, 999, result_status_cd="31")
    hospital.call("1", 20, valid_from_dt_tm=hours_to_epoch_ms(30))
    hospital.call("1", 41.5)
    for hours in (3, 3, 10.5, None):
        hospital.add("med_orders", **hospital.order("1", hours, "opiate"))

    expected = []
    for hour in range(1, 61):
        visible_events = [
            row[:3] for row in rows if row[1] < hour and row[3] <= hour < row[4]
        ]
        pulses = [
            (t, value)
            for code, t, value in visible_events
            if code == PULSE and t > hour - 12
        ]
        pulse_values = [value for _, value in pulses if value]
        latest_values = {
            value for t, value in pulses if value and t == max(t for t, _ in pulses)
        }
        means = [
            fmean(values) if values else None
            for values in (pulse_values, latest_values)
        ]
        order_count = sum(hour - 12 < t < hour for t in (3, 3, 10.5))
        counts = [
            any(code == IV_EVENT_CODE for code, *_ in visible_events),
            hour >= 30,
            order_count,
        ]
        expected.append(
            (
                hour,
                hours_to_epoch_ms(hour),
                int(hour in (19, 40)),
                *means,
                *map(float, counts),
            )
        )
    features_df = replay.build_hourly_features(
        open_records(spark, hospital.write()), STUDY
    )
    columns = "hour_nbr timeend label pulse_mean pulse_recent on_iv prev_rrt narcotics".split()
    assert_same_rows(features_df.select(*columns).collect(), expected)


def test_replay_matches_scoring_windows_without_late_data(spark, awkward_source):
    records = open_records(spark, awkward_source)
    current_events_df = records["clinical_event"].filter(
        f"valid_until_dt_tm >= {OPEN_MS}"
    )
    records = records.replace(
        clinical_event=current_events_df.selectExpr(
            "* EXCEPT (valid_from_dt_tm)", "0L AS valid_from_dt_tm"
        ),
        encounter=records["encounter"]
        .filter(f"depart_dt_tm < {OPEN_MS}")
        .filter(stay_exceeds_hours(36)),
    )
    columns = ["encntr_id", "timeend", *STUDY.model_features]
    hourly_df = replay.build_hourly_features(records, STUDY).filter(
        "hour_nbr IN (12, 24, 36)"
    )
    expected = scoring_features(records, STUDY).select(*columns).collect()
    assert len(expected) > 10
    assert_same_rows(hourly_df.select(*columns).collect(), expected)


def test_lead_times_use_inclusive_bounds_and_require_probability_above_half(spark):
    cases = [
        ("a", "1", hours_to_epoch_ms(30)),
        ("b", "1", hours_to_epoch_ms(30.5)),
        ("c", "2", hours_to_epoch_ms(30)),
    ]
    hourly_scores = [
        (5, 0.9, 9),
        (6, 0.6, 6),
        (7, 0.5, 5),
        (28, 0.7, 7),
        (29, 0.1, 1),
        (30, 1.0, 10),
    ]
    result_df = replay.compute_lead_times(
        create_local_dataframe(
            spark, cases, "anchor_id string, encntr_id string, anchor_ms long"
        ),
        create_local_dataframe(
            spark,
            [
                ("1", hours_to_epoch_ms(hour), *scores)
                for hour, *scores in hourly_scores
            ],
            "encntr_id string, timeend long, model_probability_of_rrt double, score int",
        ),
        earliest_h=24,
        latest_h=1,
    )
    assert [row[3:] for row in sorted(result_df.collect())] == [
        (4, 2, 24.0, hours_to_epoch_ms(29), 1),
        (3, 1, 2.5, hours_to_epoch_ms(29), 1),
        (0, 0, None, None, None),
    ]


def test_lead_times_write_replay_once_and_use_saved_split(
    spark, small_source, tmp_path
):
    paths = {"model": str(tmp_path / "model"), "output": str(tmp_path / "backtest")}
    model_input_df = stage(model_rows(open_records(spark, small_source), STUDY))
    model = RiskModel.train(model_input_df, STUDY, BoostedTrees(trees=3), split_seed=1)
    model.save(spark, paths["model"])

    first_run_df = backtest.call_lead_times(spark, small_source, **paths)
    assert first_run_df.filter("warning_hours > 0").count() > 0
    assert_same_rows(first_run_df.collect(), model.with_split(first_run_df).collect())
    mtimes_before = get_file_mtimes(paths["output"])
    rerun_df = backtest.call_lead_times(spark, small_source, **paths)
    assert (
        rerun_df.count() == first_run_df.count()
        and get_file_mtimes(paths["output"]) == mtimes_before
    )

    hourly_df = backtest.backtest_hourly_risk(spark, small_source, **paths)
    assert (
        hourly_df.count()
        == hourly_df.select("encntr_id", "hour_nbr").distinct().count()
        > 0
    )
    assert hourly_df.columns[4:] == [
        *STUDY.model_features,
        "model_probability_of_rrt",
        "score",
    ]
