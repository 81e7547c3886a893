"""Tests that deduplicating by key keeps task input size bounded as the table grows."""

from tests.measuring import collect_shuffle_metrics
from wardsignal.sources.keyed_table import KeyedTable


def test_merge_and_read_sort_bounded_rows_per_task(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "1"})
    table = KeyedTable(spark, str(tmp_path), ["key"], precedence=["entered"])

    def merge_and_read():
        table.merge(
            0, spark.range(400_010).selectExpr("id % 400000 AS key", "id AS entered")
        )
        assert table.read().selectExpr("count(*)", "min(entered)").first() == (
            400_000,
            10,
        )

    assert (
        max(task.rows_read for task in collect_shuffle_metrics(spark, merge_and_read))
        < 300_000
    )
