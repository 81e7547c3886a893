"""Test that no single task processes both the readings and the orders for its windows."""

from tests.hospital import PULSE, STUDY
from tests.measuring import collect_shuffle_metrics
from wardsignal import open_records, session
from wardsignal.operators.features import scoring_features

NUM_POINTS = 1000


def test_readings_and_orders_are_aggregated_in_separate_tasks(
    spark, configure, hospital, monkeypatch
):
    # Simulate a large dataset: no broadcast joins, and equal task counts for readings and orders.
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    monkeypatch.setattr(session, "FEWEST_ROWS_PER_TASK", 1)
    hospital.stay("1")
    hospital.drug("d", *STUDY.drug_groups["chemo"])
    for _ in range(NUM_POINTS):
        hospital.event("1", PULSE, 1, 70)
        hospital.order("1", 1, "d")
    features_df = scoring_features(open_records(spark, hospital.write()), STUDY)

    def collect_and_check_features():
        actual = {
            row.obs_nbr: (row.pulse_mean, row.chemo) for row in features_df.collect()
        }
        assert actual == {1: (70, NUM_POINTS), 2: (None, 0), 3: (None, 0)}

    assert (
        NUM_POINTS
        <= max(
            task.rows_read
            for task in collect_shuffle_metrics(spark, collect_and_check_features)
        )
        < 2 * NUM_POINTS
    )
