"""Tests for order-dependent operators against brute force, with groups spanning partitions."""

import random
from statistics import fmean

import pytest

from tests.comparing import assert_same_rows
from wardsignal.operators import intervals, ordered
from wardsignal.sources.literals import create_local_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_STAY_IDS = ["hot"] * 6 + ["a", "b", "c"]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals(spark, by, descending):
    rng = random.Random(0)
    rows = [
        (rng.choice([*SKEWED_STAY_IDS, None]), i, rng.choice([None, *range(-9, 99)]))
        for i in range(400)
    ]
    aggregates = {
        "sum": ordered.sum_of("x"),
        "max": ordered.max_of("x"),
        "min": ordered.min_of("x"),
    }
    df = create_local_dataframe(spark, rows, "key string, place int, x long")
    result_df = ordered.with_running_totals(
        df, by, ["place"], aggregates, descending=descending
    )

    expected = []
    for key, position, x in rows:
        group = [(p, v) for k, p, v in rows if v is not None and (k == key or not by)]
        group_values = [v for _, v in group]
        preceding_values = [
            v for p, v in group if (p > position if descending else p < position)
        ]
        extrema = [
            f(values, default=None)
            for f in (max, min)
            for values in (preceding_values, group_values)
        ]
        expected.append(
            (key, position, x, sum(preceding_values), sum(group_values), *extrema)
        )
    assert_same_rows(result_df.collect(), expected)


def test_next_values_preserve_nulls_and_respect_group_boundaries(spark):
    values = [None if i % 7 == 0 else f"v{i}" for i in range(200)]
    rows = [("hot", i, value) for i, value in enumerate(values)] + [("other", 0, "z")]
    df = create_local_dataframe(spark, rows, "key string, place int, x string")
    result_df = ordered.with_next_values(df, ["key"], ["place"], ["x"])
    next_values = [*values[1:], None, None]
    assert_same_rows(
        result_df.collect(), [(*r, n) for r, n in zip(rows, next_values, strict=True)]
    )


def test_most_frequent_breaks_ties_by_key(spark):
    counts_df = create_local_dataframe(
        spark, [("b", 2), ("a", 2), ("c", 5), ("d", 1)], "key string, n int"
    )
    marked_df = ordered.mark_most_frequent(counts_df, "key", "n", 2)
    assert [row.in_top_2 for row in sorted(marked_df.collect())] == [
        True,
        False,
        True,
        False,
    ]


@pytest.fixture
def points():
    rng = random.Random(1)
    values = [None, 1.0, 2.5, 4.0, 36.6]
    rows = [
        (
            str(i),
            rng.choice(SKEWED_STAY_IDS),
            rng.choice("xy"),
            rng.randrange(-25, 60),
            rng.choice(values),
        )
        for i in range(600)
    ]
    return [
        *rows,
        *rows[:80],
        ("untimed", "hot", "x", None, 1.0),
        ("stray", None, "x", 5, 1.0),
    ]


@pytest.fixture
def windows():
    rng = random.Random(2)
    starts = [
        (rng.choice([*SKEWED_STAY_IDS, "empty"]), rng.randrange(-40, 60))
        for _ in range(150)
    ]
    return [
        (i, stay_id, s, s + rng.choice([10, 10, 11, 35]))
        for i, (stay_id, s) in enumerate(starts)
    ]


def make_window_and_point_dfs(spark, windows, points):
    point_schema = (
        "point_id string, encntr_id string, series string, at_ms long, number double"
    )
    return (
        create_local_dataframe(
            spark, windows, "id int, encntr_id string, timestart long, timeend long"
        ),
        create_local_dataframe(spark, points, point_schema),
    )


@pytest.mark.parametrize("most_joined", [0, 12, 1000], ids=["swept", "mixed", "joined"])
def test_window_summaries_match_for_sweep_and_join_strategies(
    spark, windows, points, most_joined
):
    windows_df, points_df = make_window_and_point_dfs(spark, windows, points)
    staged_windows = intervals.stage_windows(windows_df, 10, most_joined)
    result_df = intervals.summarize_series(
        staged_windows, ["id"], points_df, ["x", "y"]
    )

    expected = []
    timestamped_points = [point[1:] for point in set(points) if point[3] is not None]
    for window_id, stay_id, start, end in windows:
        for series in "xy":
            series_points = [
                point[2:]
                for point in timestamped_points
                if point[:2] == (stay_id, series)
            ]
            window_points = [(t, n) for t, n in series_points if start < t < end]
            if window_points:
                window_values = [n for _, n in window_points if n is not None]
                latest_ms = max(t for t, _ in window_points)
                latest_values = {
                    n for t, n in window_points if t == latest_ms and n is not None
                }
                means = [
                    fmean(values) if values else None
                    for values in (window_values, latest_values)
                ]
                expected.append(
                    (
                        window_id,
                        series,
                        len(window_values),
                        means[0],
                        latest_ms,
                        means[1],
                    )
                )
    assert_same_rows(result_df.collect(), expected)


def test_left_window_join_returns_one_row_per_empty_window(spark, windows, points):
    result_df = intervals.join_windows(
        *make_window_and_point_dfs(spark, windows, points), 10, "left"
    )
    expected = []
    for window_id, stay_id, start, end in windows:
        matched_ids = [
            p[0]
            for p in points
            if p[1] == stay_id and p[3] is not None and start < p[3] < end
        ]
        expected += [(window_id, point_id) for point_id in matched_ids or [None]]
    assert_same_rows(result_df.select("id", "point_id").collect(), expected)


@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_totals_exclude_points_at_cutoff_timestamp(spark, windows, points, ahead):
    windows_df, points_df = make_window_and_point_dfs(spark, windows, points)
    aggregates = {"n": ordered.sum_of("1"), "last": ordered.max_of("at_ms")}
    result_df = intervals.with_totals_as_of(
        windows_df, "timeend", points_df, aggregates, ahead=ahead
    )
    expected = []
    for window_id, stay_id, _, end in windows:
        timestamps = [p[3] for p in points if p[1] == stay_id and p[3] is not None]
        timestamps = [t for t in timestamps if (t > end if ahead else t < end)]
        expected.append((window_id, len(timestamps), max(timestamps, default=None)))
    assert_same_rows(result_df.select("id", "n", "last").collect(), expected)
