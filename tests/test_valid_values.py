"""Deduplicating chart events keeps task size bounded, with or without a heavily duplicated row."""

import pytest

from tests.measuring import make_pulse_events_df, collect_shuffle_metrics
from wardsignal.plans.source_data import valid_event_values


@pytest.mark.parametrize("copies", [0, 400_000])
def test_deduplication_bounds_rows_per_task(spark, configure, tmp_path, copies):
    configure({"spark.sql.shuffle.partitions": "1"})
    num_events = 1000 if copies else 400_000
    events_df = make_pulse_events_df(spark, num_events, stays=200, every_ms=60_000)
    duplicates_df = (
        spark.range(copies)
        .crossJoin(events_df.filter("clinical_event_id = '0'"))
        .drop("id")
    )
    events_df.union(duplicates_df).write.parquet(
        str(tmp_path / "clinical_event.parquet")
    )

    def run():
        assert valid_event_values(spark, str(tmp_path)).count() == num_events

    assert max(task.rows_read for task in collect_shuffle_metrics(spark, run)) < 300_000
