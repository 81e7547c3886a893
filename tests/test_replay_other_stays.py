"""Test that the replay filters out stays it does not cover before shuffling."""

from tests.hospital import STUDY
from tests.measuring import make_pulse_events_df, collect_shuffle_metrics
from wardsignal import open_records
from wardsignal.operators import replay


def test_readings_of_other_stays_are_not_shuffled(spark, hospital):
    for stay in range(2):
        hospital.stay(str(stay), 100)
    events_df = make_pulse_events_df(spark, 20_000, stays=200, every_ms=3_600_000)
    records = open_records(spark, hospital.write()).replace(clinical_event=events_df)

    def run_replay():
        hourly_rows = replay.build_hourly_features(records, STUDY).collect()
        assert [row.pulse_mean for row in hourly_rows] == [70] * 200

    assert (
        sum(task.rows_written for task in collect_shuffle_metrics(spark, run_replay))
        < 2000
    )
