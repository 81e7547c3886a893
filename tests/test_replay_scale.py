"""Tests for the hourly replay's shuffle volume and its results across week and batch boundaries."""

import random
from statistics import fmean

import pytest

from tests.comparing import assert_same_rows
from tests.hospital import PULSE, STUDY, hours_to_epoch_ms, add_duplicate_row
from tests.measuring import make_pulse_events_df, collect_shuffle_metrics
from wardsignal import open_records
from wardsignal.operators import replay


def test_readings_are_shuffled_once_and_hourly_rows_are_not_shuffled(
    spark, hospital, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for stay in range(20):
        hospital.stay(str(stay), 500)
    events_df = make_pulse_events_df(spark, 10_000, stays=20, every_ms=3_600_000)
    records = open_records(spark, hospital.write()).replace(clinical_event=events_df)

    def run_replay():
        hourly_rows = replay.build_hourly_features(records, STUDY).collect()
        assert [(row.pulse_mean, row.pulse_recent) for row in hourly_rows] == [
            (70, 70)
        ] * 10_000

    assert (
        sum(task.rows_written for task in collect_shuffle_metrics(spark, run_replay))
        < 13_000
    )


@pytest.mark.parametrize("most_rows", [1000, 60], ids=["gathered", "busy"])
def test_features_are_correct_across_week_and_batch_boundaries(
    spark, hospital, configure, monkeypatch, most_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(replay, "MOST_ROWS_PER_TASK", most_rows)
    rng, readings = random.Random(1), []
    hospital.stay("1", 700)
    hospital.event("1", STUDY.treatments["on_iv"], 3.5)
    for _ in range(300):
        event_hour, value = rng.randrange(60) * 5.5, rng.choice([60, 70, 85, None])
        valid_from = event_hour + rng.choice([0, 0.5, 3])
        valid_until = valid_from + rng.choice([1, 5, 999])
        validity = {
            "valid_from_dt_tm": hours_to_epoch_ms(valid_from),
            "valid_until_dt_tm": hours_to_epoch_ms(valid_until),
        }
        add_duplicate_row(
            hospital, hospital.event("1", PULSE, event_hour, value, **validity)
        )
        readings.append((event_hour, value, valid_from, valid_until))

    expected = []
    for hour in range(1, 701):
        visible = [
            row[:2]
            for row in readings
            if hour - 12 < row[0] < hour and row[2] <= hour < row[3]
        ]
        window_values = [value for _, value in visible if value]
        latest_values = {
            value for t, value in visible if value and t == max(t for t, _ in visible)
        }
        means = [
            fmean(values) if values else None
            for values in (window_values, latest_values)
        ]
        expected.append((hour, float(hour > 3), *means))
    features_df = replay.build_hourly_features(
        open_records(spark, hospital.write()), STUDY
    )
    actual_df = features_df.select("hour_nbr", "on_iv", "pulse_mean", "pulse_recent")
    assert_same_rows(actual_df.collect(), expected)
