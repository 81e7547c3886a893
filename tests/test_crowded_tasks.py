"""Test that a skewed stay with many windows does not inflate other stays' aggregation tasks."""

from pyspark.sql import functions as F

from wardsignal import session
from wardsignal.operators import intervals


def test_output_partition_sizes_are_bounded_with_skewed_stay(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(session, "MOST_ROWS_PER_TASK", 500)
    windows_df = spark.range(2000).selectExpr(
        "id",
        "string(greatest(id, 50)) AS encntr_id",
        "0L AS timestart",
        "9L AS timeend",
    )
    points_df = spark.range(2000).selectExpr(
        "id AS point_id",
        "string(id) AS encntr_id",
        "'x' AS series",
        "5L AS at_ms",
        "1D AS number",
    )
    staged_windows = intervals.stage_windows(windows_df, 9)
    summaries_df = intervals.summarize_series(
        staged_windows, ["id"], points_df, ["x"]
    ).filter("readings = 1")
    partition_sizes = [
        size
        for _, size in summaries_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 600
