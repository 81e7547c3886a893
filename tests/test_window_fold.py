"""Small windows are aggregated with a single sort, giving the same results as large windows."""

from tests.comparing import assert_same_rows, get_physical_plan
from wardsignal.operators import intervals
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.workspace import stage

POINTS_SCHEMA = "id string, series string, at_ms long, number double, point_id string"
POINTS = [
    *[("copies", "x", 1, 10.0, "a")] * 2,
    *[("copies", "x", 2, 20.0, "b")] * 3,
    ("copies", "x", 2, 20.0, "c"),
    ("copies", "x", 2, 50.0, "d"),
    ("copies", "x", 2, None, "e"),
    ("copies", "y", 1, 1.0, "a"),
    ("stale", "x", 1, 10.0, "f"),
    ("stale", "x", 2, None, "g"),
    ("no id", "x", 1, 10.0, None),
]
EXPECTED = [
    ("copies", "x", 4, 25.0, 2, 35.0),
    ("copies", "y", 1, 1.0, 1, 1.0),
    ("stale", "x", 1, 10.0, 2, None),
    ("no id", "x", 0, None, 1, 10.0),
]


def test_small_window_is_aggregated_only_once(spark):
    summaries = intervals.summarize_assigned_points(
        stage(create_local_dataframe(spark, POINTS, POINTS_SCHEMA)), ["id"]
    )
    assert get_physical_plan(summaries).count("HashAggregate") == 2
    assert_same_rows(summaries.collect(), EXPECTED)


def test_large_window_fallback_produces_same_summary(spark, monkeypatch):
    monkeypatch.setattr(intervals, "MOST_GATHERED_POINTS", 0)
    summaries = intervals.summarize_assigned_points(
        stage(create_local_dataframe(spark, POINTS, POINTS_SCHEMA)), ["id"]
    )
    assert_same_rows(summaries.collect(), EXPECTED)
