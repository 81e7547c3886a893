"""Window aggregation tasks stay bounded in size as the number of chart events grows."""

from tests.hospital import STUDY
from tests.measuring import make_pulse_events_df, collect_shuffle_metrics
from wardsignal import open_records
from wardsignal.operators.features import scoring_features


def test_window_aggregation_bounds_rows_per_task(spark, hospital, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    for stay_id in range(200):
        hospital.stay(str(stay_id))
    events_df = make_pulse_events_df(spark, 400_000, stays=200, every_ms=60_000)
    records = open_records(spark, hospital.write()).replace(clinical_event=events_df)

    def run():
        windows = scoring_features(records, STUDY, ["pulse_mean"]).collect()
        assert [window.pulse_mean for window in windows] == [70] * 600

    assert max(task.rows_read for task in collect_shuffle_metrics(spark, run)) < 300_000
