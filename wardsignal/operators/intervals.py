"""Range joins and aggregations between point events and time windows of the same stay.

Points have ``encntr_id`` and ``at_ms``. Windows have ``encntr_id``, ``timestart`` and ``timeend``,
with both bounds exclusive. Joining on the stay alone would compare every window of a long,
high-volume stay with every one of its points in a single task. To avoid this, time is divided
into buckets and the bucket is included in every join key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsignal.functions.values import exact_mean, mean_from_millionths, to_millionths
from wardsignal.operators.joins import join_lookup, apply_bloom_filter, union_all
from wardsignal.operators.ordered import (
    MergeableAggregate,
    max_of,
    with_running_totals,
    sum_of,
)
from wardsignal.session import estimate_num_partitions
from wardsignal.sources.workspace import stage

# Maximum join fan-out per point. Stays with more windows in one bucket use a sweep line instead.
MAX_JOINED_WINDOWS = 32

# Maximum points per window to aggregate in one task. Larger windows are spread over all tasks.
MOST_GATHERED_POINTS = 5000
_MAX_BROADCAST_KEYS = 1_000_000


class StagedWindows(NamedTuple):
    """Staged windows, their bucket size, and any stays that exceed the join fan-out limit."""

    rows: DataFrame
    bucket_ms: int
    crowded_stays: DataFrame | None


def stage_windows(
    windows: DataFrame, min_window_ms: int, max_joined_windows: int = MAX_JOINED_WINDOWS
) -> StagedWindows:
    """Stage windows at least ``min_window_ms`` long, using that length as the bucket size."""
    rows = stage(windows)
    bucket_counts = (
        _explode_buckets(rows, min_window_ms).groupBy("encntr_id", "_bucket").count()
    )
    skewed_ids = bucket_counts.filter(f"count > {max_joined_windows:d}").select(
        "encntr_id"
    )
    skewed_stays = None if skewed_ids.isEmpty() else stage(skewed_ids.distinct())
    return StagedWindows(rows, min_window_ms, skewed_stays)


def join_windows(
    windows: DataFrame, points: DataFrame, bucket_ms: int, how: str = "inner"
) -> DataFrame:
    """Join each window to the points it contains. ``how="left"`` also keeps empty windows."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    window_buckets = _explode_buckets(windows, bucket_ms)
    candidates = _prefilter_points(points, window_buckets, bucket_ms).withColumnRenamed(
        "encntr_id", "_stay"
    )
    matched = candidates.join(window_buckets, _window_join_condition(bucket_ms)).drop(
        "_stay", "_bucket"
    )
    if how == "inner":
        return matched
    matched = stage(matched)
    unmatched = windows.subtract(matched.select(*windows.columns).distinct())
    return matched.unionByName(unmatched, allowMissingColumns=True)


def summarize_series(
    windows: StagedWindows,
    keys: Sequence[str],
    points: DataFrame,
    series: Sequence[str],
) -> DataFrame:
    """Return one row per window and series that has points, identified by the window's ``keys``.

    Points also need a ``point_id`` for deduplication, one of the ``series`` and a ``number``.
    ``readings`` and ``mean_value`` cover the non-null numbers. ``recent_value`` is the mean of the
    distinct numbers at ``recent_ms``, the latest point's timestamp. It is null if there are none,
    so that a stale reading is never reported as the latest.

    Cost is linear in windows plus points, regardless of how much the windows overlap.
    """
    rows = windows.rows.selectExpr(*keys, "encntr_id", "timestart", "timeend")
    bucket_ms = windows.bucket_ms
    skewed_stays = windows.crowded_stays
    if skewed_stays is None:
        return _finalize_aggregates(
            _aggregate_by_join(rows, keys, points, bucket_ms), keys
        )
    regular, skewed = (
        rows.join(skewed_stays, "encntr_id", how) for how in ("left_anti", "left_semi")
    )
    parts = _aggregate_by_join(regular, keys, points, bucket_ms).unionByName(
        _aggregate_by_sweep(skewed, keys, points, series, bucket_ms)
    )
    num_partitions = estimate_num_partitions(
        rows.sparkSession, rows.count() * len(series)
    )
    return _finalize_aggregates(
        _merge_partial_aggregates(parts.repartition(num_partitions, *keys), keys), keys
    )


def summarize_assigned_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``summarize_series``, for staged points that already have their window's ``keys``."""
    return _finalize_aggregates(_aggregate_per_series(points, keys), keys)


def _finalize_aggregates(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parts.select(
        *(*keys, "series", "readings"),
        mean_from_millionths("total", "readings").alias("mean_value"),
        F.col("at_ms").alias("recent_ms"),
        F.col("value").alias("recent_value"),
    )


def _merge_partial_aggregates(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parts.groupBy(*keys, "series").agg(
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.max("at_ms").alias("at_ms"),
        F.max_by("value", "at_ms").alias("value"),
    )


def _aggregate_by_join(
    windows: DataFrame, keys: Sequence[str], points: DataFrame, bucket_ms: int
) -> DataFrame:
    """Aggregate points per window and series using a bucketed range join."""
    return _aggregate_per_series(
        _stage_points(join_windows(windows, points, bucket_ms), keys), keys
    )


def _aggregate_by_sweep(
    windows: DataFrame,
    keys: Sequence[str],
    points: DataFrame,
    series: Sequence[str],
    bucket_ms: int,
) -> DataFrame:
    """Compute partial aggregates per window, series and bucket without forming window-point pairs.

    A window covers a suffix of its first bucket and a prefix of each later one. A marker row in
    each bucket reads the running totals, scanning backward for a suffix and forward for a prefix.
    """
    window_buckets = _explode_buckets(windows, bucket_ms)
    spans = window_buckets.groupBy(F.col("encntr_id").alias("_stay"), "_bucket").agg(
        F.min("timestart").alias("timestart"), F.max("timeend").alias("timeend")
    )
    bucket_keys = ["encntr_id", "_bucket"]
    candidates = join_lookup(
        _prefilter_points(points, window_buckets, bucket_ms),
        spans,
        _window_join_condition(bucket_ms),
    )
    instant_aggs = _aggregate_per_instant(candidates, bucket_keys)
    is_first_bucket = F.expr(f"_bucket = {_bucket_sql('timestart', bucket_ms)}")
    markers = window_buckets.select(
        *keys,
        *bucket_keys,
        F.explode(F.lit(list(series))).alias("series"),
        F.when(is_first_bucket, F.col("timestart"))
        .otherwise(F.col("timeend"))
        .alias("at_ms"),
        is_first_bucket.alias("_looks_ahead"),
    )
    bidirectional_aggs = instant_aggs.selectExpr(
        "*",
        "struct(at_ms, value) AS last",
        "explode(array(true, false)) AS _looks_ahead",
    )
    # Markers sort before points with the same timestamp because window bounds are exclusive.
    rows = bidirectional_aggs.unionByName(markers, allowMissingColumns=True).selectExpr(
        "*",
        "if(_looks_ahead, -at_ms, at_ms) AS _turn",
        "last IS NOT NULL AS _is_instant",
    )
    aggregates = {
        "readings": sum_of("readings"),
        "total": sum_of("total"),
        "last": max_of("last"),
    }
    sweep_keys = [*bucket_keys, "series", "_looks_ahead"]
    return (
        with_running_totals(
            stage(rows), sweep_keys, ["_turn", "_is_instant", *keys], aggregates
        )
        .filter("NOT _is_instant AND last_before IS NOT NULL")
        .selectExpr(
            *keys,
            "series",
            "readings_before AS readings",
            "total_before AS total",
            "last_before.*",
        )
    )


def _stage_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return stage(points.selectExpr(*keys, "series", "at_ms", "number", "point_id"))


def _aggregate_per_instant(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    splits = _split_by_skew(_stage_points(points, keys), keys)
    return union_all(
        _aggregate_instants(split, keys) for split in splits if split is not None
    )


def _aggregate_per_series(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one partial aggregate per key and series of the staged ``points``."""
    regular, skewed = _split_by_skew(points, keys)
    parts = _aggregate_sorted_points(regular, keys)
    return (
        parts
        if skewed is None
        else parts.unionByName(
            _merge_partial_aggregates(_aggregate_instants(skewed, keys), keys)
        )
    )


def _aggregate_sorted_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count and sum the numbers, and average the distinct ones at the latest timestamp.

    A single sort makes duplicates adjacent and puts the latest timestamp first. Grouping by point,
    number and timestamp instead would hold a task's rows in several hash tables at once.
    """
    window_spec = Window.partitionBy(*keys, "series").orderBy(
        F.desc("at_ms"), "number", "point_id"
    )

    def equals_previous(column: str) -> Column:
        return F.lag(column).over(window_spec).eqNullSafe(F.col(column))

    flagged = points.select(
        "*",
        (equals_previous("at_ms") & equals_previous("number")).alias("_same_number"),
        equals_previous("point_id").alias("_same_id"),
        F.first("at_ms")
        .over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_last_ms"),
    )
    deduped_number = F.expr(
        "if(point_id IS NULL OR (_same_number AND _same_id), NULL, number)"
    )
    latest_number = F.expr("if(at_ms <=> _last_ms AND NOT _same_number, number, NULL)")
    return flagged.groupBy(*keys, "series").agg(
        F.count(deduped_number).alias("readings"),
        F.sum(to_millionths(deduped_number)).alias("total"),
        F.max("at_ms").alias("at_ms"),
        F.when(F.max("at_ms").isNotNull(), exact_mean(latest_number)).alias("value"),
    )


def _aggregate_instants(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each timestamp, count and sum the numbers and average the distinct ones."""
    instant_keys = [*keys, "series", "at_ms"]
    return (
        points.groupBy(*instant_keys, "number")
        .agg(F.expr("count(DISTINCT point_id) AS points"))
        .groupBy(*instant_keys)
        .agg(
            F.expr("sum(if(number IS NULL, 0, points)) AS readings"),
            F.sum(F.col("points") * to_millionths("number")).alias("total"),
            exact_mean("number").alias("value"),
        )
    )


def _split_by_skew(
    points: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split staged points into those with regular keys and those with hot keys (or ``None``).

    A key identifies a window or a bucket. Regular keys are shuffled once, and all later groupings
    by key reuse that partitioning. Hot keys need a multi-stage aggregation across all tasks.
    """
    num_partitions = estimate_num_partitions(points.sparkSession, points.count())
    hot_keys = points.groupBy(*keys).count().filter(f"count > {MOST_GATHERED_POINTS:d}")
    if hot_keys.isEmpty():
        return points.repartition(num_partitions, *keys), None
    hot_keys = stage(hot_keys)
    if hot_keys.count() <= _MAX_BROADCAST_KEYS:
        hot_keys = F.broadcast(hot_keys)
    regular, skewed = (
        points.join(hot_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return regular.repartition(num_partitions, *keys), skewed


def with_totals_as_of(
    rows: DataFrame,
    time: str,
    points: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    ahead: bool = False,
) -> DataFrame:
    """Add ``aggregates`` over the stay's points strictly before ``time``, with unbounded lookback.

    With ``ahead``, use the points strictly after it. Rows and points are unioned and sorted
    instead of joined, so the cost is linear. Rows with a null ``time`` are dropped.
    """
    # Rows sort before points with the same timestamp. The hash is a salt to split up tied rows.
    query_rows = rows.selectExpr(
        "*", f"{time} AS _at", "0 AS _turn", "xxhash64(*) AS _spread"
    )
    instant_aggs = (
        points.filter("encntr_id IS NOT NULL")
        .groupBy("encntr_id", F.col("at_ms").alias("_at"))
        .agg(
            *(
                F.call_function(agg.function, agg.value).alias(f"_{name}")
                for name, agg in aggregates.items()
            )
        )
        .withColumn("_turn", F.lit(-1 if ahead else 1))
    )
    running_totals = with_running_totals(
        query_rows.unionByName(instant_aggs, allowMissingColumns=True).filter(
            "_at IS NOT NULL"
        ),
        ["encntr_id"],
        ["_at", "_turn", "_spread"],
        {
            name: agg._replace(value=F.col(f"_{name}"))
            for name, agg in aggregates.items()
        },
        descending=ahead,
    )
    output_exprs = [f"{name}_before AS {name}" for name in aggregates]
    return running_totals.filter("_turn = 0").selectExpr(*rows.columns, *output_exprs)


def _bucket_sql(time: str, bucket_ms: int) -> str:
    return f"floor({time} / {bucket_ms:d})"


def _explode_buckets(windows: DataFrame, bucket_ms: int) -> DataFrame:
    first, last = (_bucket_sql(bound, bucket_ms) for bound in ("timestart", "timeend"))
    return windows.selectExpr("*", f"explode(sequence({first}, {last})) AS _bucket")


def _prefilter_points(
    points: DataFrame, window_buckets: DataFrame, bucket_ms: int
) -> DataFrame:
    """Drop nearly all points in buckets with no window, using a Bloom filter to avoid a shuffle."""
    keys = ["encntr_id", _bucket_sql("at_ms", bucket_ms)]
    return apply_bloom_filter(
        points, keys, window_buckets.select("encntr_id", "_bucket")
    )


def _window_join_condition(bucket_ms: int) -> Column:
    keys_match = f"encntr_id = _stay AND {_bucket_sql('at_ms', bucket_ms)} = _bucket"
    return F.expr(f"{keys_match} AND at_ms > timestart AND at_ms < timeend")
