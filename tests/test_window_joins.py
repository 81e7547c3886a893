"""Points far outside every window are filtered out before the join."""

import pytest

from tests.measuring import collect_shuffle_metrics
from wardsignal.operators import intervals


@pytest.mark.parametrize("most_joined", [32, 0], ids=["joined", "swept"])
def test_points_far_outside_windows_are_not_shuffled(spark, configure, most_joined):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    points_df = spark.range(40_000).selectExpr(
        *("id AS point_id", "string(id % 20) AS encntr_id", "'x' AS series"),
        *("id div 20 AS at_ms", "double(id div 20) AS number"),
    )
    windows_df = spark.range(20).selectExpr(
        "string(id) encntr_id", "5L timestart", "15L timeend"
    )
    staged_windows = intervals.stage_windows(
        windows_df.selectExpr("*", "encntr_id id"), 10, most_joined
    )

    def run():
        summaries = intervals.summarize_series(
            staged_windows, ["id"], points_df, ["x"]
        ).collect()
        assert [summary[2:] for summary in summaries] == [(9, 10, 14, 14)] * 20

    assert sum(task.rows_written for task in collect_shuffle_metrics(spark, run)) < 5000
