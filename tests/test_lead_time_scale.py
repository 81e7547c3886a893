"""Tests that computing lead times shuffles only the hourly scores in a call's lookback window."""

from tests.measuring import collect_shuffle_metrics
from wardsignal.config import HOUR_MS
from wardsignal.operators.replay import compute_lead_times


def test_scores_outside_lookback_window_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hourly_scores_df = spark.range(20_000).selectExpr(
        *("string(id % 100) AS encntr_id", f"id div 100 * {HOUR_MS} AS timeend"),
        *("9 AS score", "0.9D AS model_probability_of_rrt"),
    )
    cases_df = spark.range(99, 101).selectExpr(
        "id AS anchor_id", "string(id) AS encntr_id", f"{50 * HOUR_MS}L AS anchor_ms"
    )

    def check_lead_times():
        actual = sorted(compute_lead_times(cases_df, hourly_scores_df, 24, 1).collect())
        expected = [(24, 24, 24.0, 49 * HOUR_MS, 9), (0, 0, None, None, None)]
        assert [case[3:] for case in actual] == expected

    assert (
        sum(
            task.rows_written
            for task in collect_shuffle_metrics(spark, check_lead_times)
        )
        < 2000
    )
