"""Sessionize closely spaced calls into episodes so that duplicate entries count as one emergency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, HOUR_MS, Study
from wardsignal.functions.predicates import is_valid_event
from wardsignal.sources.keyed_table import PERIOD_MS, KeyedTable
from wardsignal.sources.workspace import stage
from wardsignal.streaming.feed import StreamingTable, start_batches


def maintain_call_episodes(
    chart_stream: DataFrame,
    output: str,
    *,
    gap_ms: int = HOUR_MS,
    every: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> StreamingTable:
    """Maintain one row per episode: consecutive calls in a stay that are less than ``gap_ms`` apart.

    A late call can extend an episode or merge two; the superseded rows are deleted. An episode is
    stored in every weekly partition it overlaps, so a batch reads only the weeks around its calls.
    """
    keys = ["encntr_id", "first_ms", "week_ms"]
    table = KeyedTable(
        chart_stream.sparkSession, f"{output}/table", keys, time="week_ms"
    )

    def merge_batch(batch_id: int, calls_df: DataFrame) -> None:
        spans_df = calls_df.selectExpr(
            "encntr_id", "at_ms AS first_ms", "at_ms AS last_ms", "1L AS calls"
        )
        replaced_df = None
        if batch_id > 0:
            lookup_keys_df = (
                _explode_by_week(spans_df, gap_ms)
                .select("encntr_id", "week_ms")
                .distinct()
            )
            existing_df = stage(
                table.read(before=batch_id, matching=lookup_keys_df)
                .drop("week_ms")
                .distinct()
            )
            spans_df = spans_df.unionByName(existing_df)
            replaced_df = _explode_by_week(existing_df)
        table.merge(
            batch_id,
            _explode_by_week(stage(merge_spans(spans_df, gap_ms))),
            replacing=replaced_df,
        )

    calls_stream = (
        chart_stream.filter(
            is_valid_event(study) & (F.col("event_cd") == study.call_code)
        )
        .selectExpr("clinical_event_id", "encntr_id", "event_end_dt_tm AS at_ms")
        .dropna()
        .distinct()
    )
    query = start_batches(calls_stream, output, merge_batch, every)
    columns = ["encntr_id", "first_ms", "last_ms", "calls"]
    return StreamingTable(query, table, columns, condition="week_ms <= first_ms")


def _explode_by_week(spans_df: DataFrame, margin_ms: int = 0) -> DataFrame:
    """Emit one row per span and week within ``margin_ms`` of it, with the week start as ``week_ms``."""
    start_sql = f"first_ms - {margin_ms:d}"
    end_sql = f"last_ms + {margin_ms:d}"
    week_starts_sql = f"sequence({start_sql} - pmod({start_sql}, {PERIOD_MS}), {end_sql}, {PERIOD_MS})"
    return spans_df.selectExpr("*", f"explode({week_starts_sql}) AS week_ms")


def merge_spans(spans_df: DataFrame, gap_ms: int) -> DataFrame:
    """Merge call spans within a stay that overlap or are less than ``gap_ms`` apart.

    Spans that start in the same ``gap_ms`` bucket always merge. Pre-aggregating them leaves at most
    one row per stay and bucket to sort, regardless of how many calls a stay has.
    """
    span_aggs = (
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("calls").alias("calls"),
    )
    window_spec = Window.partitionBy("encntr_id").orderBy("first_ms")
    previous_max_end = F.max("last_ms").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.groupBy("encntr_id", F.floor(F.col("first_ms") / gap_ms))
        .agg(*span_aggs)
        .withColumn("starts_anew", F.col("first_ms") - previous_max_end >= gap_ms)
        .withColumn("episode", F.count_if("starts_anew").over(window_spec))
        .groupBy("encntr_id", "episode")
        .agg(*span_aggs)
        .drop("episode")
    )
