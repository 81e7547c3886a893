"""Point-in-time features for every hour of every stay.

Chart rows arrive late and are corrected afterwards, so the current chart would leak information
the ward did not have. Each row applies to one contiguous run of hours: from when it has both
occurred and been entered until it is superseded or leaves the window. Rows are shuffled once, by
stay and week, and expanded to hours batch by batch within each task, so the full reading-by-hour
expansion is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.config import HOUR_MS, STILL_OPEN_MS, Study
from wardsignal.functions.clock import age_years
from wardsignal.functions.predicates import is_not_withdrawn, matches_rule
from wardsignal.functions.values import (
    MILLION,
    to_millionths,
    map_code_to_name,
    to_number,
    matching_condition_names,
)
from wardsignal.operators.cohort import get_calls, get_eligible_stays, with_demographics
from wardsignal.operators.history import history_codes
from wardsignal.operators.joins import apply_bloom_filter, union_all
from wardsignal.operators.medications import get_orders_by_drug_group
from wardsignal.operators.vitals import select_events
from wardsignal.session import MOST_ROWS_PER_TASK, estimate_num_partitions
from wardsignal.sources.records import Records
from wardsignal.sources.workspace import stage

_WEEK_MS = 7 * 24 * HOUR_MS
_WEEK_KEYS = ["encntr_id", "week"]
_STAY_COLUMNS = ["encntr_id", "arrive_dt_tm", "birth_dt_tm", "is_male"]
_CASE_COLUMNS = ["anchor_id", "encntr_id", "anchor_ms"]


def build_hourly_features(records: Records, study: Study) -> DataFrame:
    """Build unimputed features at each full hour after arrival for every eligible, completed stay.

    ``label`` is 1 if a call occurs in the hour after the study's gap, regardless of when it was
    entered.
    """
    if study.obesity != "charted":
        raise ValueError("only the charted form of obesity can be replayed")
    completed_stays = get_eligible_stays(records, study).filter(
        F.col("depart_dt_tm") < STILL_OPEN_MS
    )
    stays = stage(
        with_demographics(completed_stays, records, study, "arrive_dt_tm")
        .selectExpr(
            *("encntr_id", "arrive_dt_tm", "birth_dt_tm", "is_male"),
            f"(depart_dt_tm - arrive_dt_tm) div {HOUR_MS} AS hours",
        )
        .filter("hours > 0")
    )
    events = (
        records["clinical_event"]
        .filter(is_not_withdrawn(study))
        .dropna(subset=["event_end_dt_tm", "valid_from_dt_tm", "valid_until_dt_tm"])
        .withColumn(
            "from_ms", F.expr("greatest(event_end_dt_tm + 1, valid_from_dt_tm)")
        )
    )

    flag_columns = ["label", *study.history_rules]
    count_columns = [*flag_columns, *study.drug_groups]
    vitals = list(study.modeled_vitals)
    event_spans = _clip_to_stay(_build_event_spans(records, events, study), stays)
    reading_spans = apply_bloom_filter(
        _build_reading_spans(events, study), ["encntr_id"], stays.select("encntr_id")
    )
    runs = _build_weekly_runs(
        stage(event_spans).unionByName(reading_spans), stays, count_columns + vitals
    )
    flag_columns = count_columns if study.medications == "flag" else flag_columns
    return (
        _aggregate_per_hour(runs, count_columns, vitals)
        .withColumns({name: F.col(name) > 0 for name in flag_columns})
        .withColumn("timeend", F.expr(f"arrive_dt_tm + hour_nbr * {HOUR_MS}"))
        .withColumn("age", age_years("birth_dt_tm", "timeend"))
        .selectExpr(
            *(
                "encntr_id",
                "int(hour_nbr) AS hour_nbr",
                "timeend",
                "int(label) AS label",
            ),
            *(f"double({name}) AS {name}" for name in study.model_features),
        )
    )


def compute_lead_times(
    cases: DataFrame, hourly_scores: DataFrame, earliest_h: int, latest_h: int
) -> DataFrame:
    """Compute each case's warnings and lead time, ``earliest_h`` to ``latest_h`` hours ahead."""
    start_sql, end_sql = (
        f"(anchor_ms - {offset_h * HOUR_MS}L)" for offset_h in (earliest_h, latest_h)
    )
    clock_hours = (
        f"sequence(floor({start_sql} / {HOUR_MS}), floor({end_sql} / {HOUR_MS}))"
    )
    case_hours = stage(cases.select(*_CASE_COLUMNS)).selectExpr(
        "*", f"explode({clock_hours}) AS clock_hour"
    )
    join_keys = ["encntr_id", f"floor(timeend / {HOUR_MS})"]
    scored = apply_bloom_filter(
        hourly_scores, join_keys, case_hours.select("encntr_id", "clock_hour")
    ).selectExpr(
        "encntr_id AS stay",
        "timeend",
        "score",
        "model_probability_of_rrt > 0.5 AS warns",
    )
    join_condition = f"""encntr_id = stay AND clock_hour = floor(timeend / {HOUR_MS})
        AND timeend BETWEEN {start_sql} AND {end_sql}"""
    return (
        case_hours.join(scored, F.expr(join_condition), "left")
        .groupBy(*_CASE_COLUMNS)
        .agg(
            F.count("timeend").alias("scored_hours"),
            F.count_if("warns").alias("warning_hours"),
            F.expr(
                f"max(if(warns, anchor_ms - timeend, NULL)) / {HOUR_MS} AS lead_hours"
            ),
            F.max("timeend").alias("last_scored_ms"),
            F.max_by("score", "timeend").alias("last_score"),
        )
    )


def _build_event_spans(records: Records, events: DataFrame, study: Study) -> DataFrame:
    """Build the spans in which history rows, orders and calls affect flags, drug groups or labels."""
    matched_rules = matching_condition_names(
        {name: matches_rule(rule) for name, rule in study.history_rules.items()}
    )
    event_columns = ("clinical_event_id", "encntr_id", "event_end_dt_tm")
    history = select_events(events, history_codes(study)).select(
        *event_columns, F.explode(matched_rules), "from_ms", "valid_until_dt_tm"
    )
    order_duration_ms = (
        study.scoring_window_ms if study.medications == "count" else STILL_OPEN_MS
    )
    orders = get_orders_by_drug_group(records, study.drug_groups).selectExpr(
        "order_id",
        "encntr_id",
        "at_ms",
        "drug_group",
        "at_ms + 1",
        f"at_ms + {order_duration_ms}L",
    )
    label_until_ms = F.col("event_end_dt_tm") - study.gap_h * HOUR_MS + 1
    labels = get_calls(records, study).select(
        *event_columns, F.lit("label"), label_until_ms - HOUR_MS, label_until_ms
    )
    columns = ("row_id", "encntr_id", "at_ms", "kind", "from_ms", "until_ms")
    spans = union_all(df.toDF(*columns) for df in (history, orders, labels))
    return spans.filter("at_ms IS NOT NULL").withColumn("number", F.lit(1.0))


def _clip_to_stay(spans: DataFrame, stays: DataFrame) -> DataFrame:
    """Clip spans, which may be open-ended, to the hours of their stay."""
    bounds = {
        "from_ms": F.expr("greatest(from_ms, arrive_dt_tm)"),
        "until_ms": F.expr(f"least(until_ms, arrive_dt_tm + hours * {HOUR_MS} + 1)"),
    }
    return spans.join(stays, "encntr_id").withColumns(bounds).select(*spans.columns)


def _build_reading_spans(events: DataFrame, study: Study) -> DataFrame:
    """Build the span in which each reading contributes to its vital's features."""
    window_expiry_ms = F.col("event_end_dt_tm") + study.scoring_window_ms
    return select_events(events, study.modeled_vitals.values()).select(
        F.col("clinical_event_id").alias("row_id"),
        "encntr_id",
        F.col("event_end_dt_tm").alias("at_ms"),
        map_code_to_name("event_cd", study.modeled_vitals).alias("kind"),
        "from_ms",
        F.least(window_expiry_ms, "valid_until_dt_tm").alias("until_ms"),
        (to_number("result_val") + 0.0).alias("number"),
    )


def _build_weekly_runs(
    spans: DataFrame, stays: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Join each week of each stay to its distinct overlapping spans, sorted within partitions.

    A week covers ``hours`` hours starting at ``first_hr``. A span applies to the hours that end in
    ``[from_ms, until_ms)``: a run of ``length`` hours at offset ``skipped``. It adds ``readings``
    and ``total`` to those hours' sums, and its ``number`` is a candidate for their latest value.
    """

    def explode_weeks_sql(first_ms: str, last_ms: str) -> str:
        first_week, last_week = (
            f"floor(({ms}) / {_WEEK_MS})" for ms in (first_ms, last_ms)
        )
        return f"explode(sequence({first_week}, {last_week})) AS week"

    def hour_number_sql(ms: str) -> str:
        return f"ceil(({ms} - arrive_dt_tm) / {HOUR_MS})"

    stay_bounds = (f"arrive_dt_tm + {hour} * {HOUR_MS}" for hour in ("1", "hours"))
    weeks = stays.selectExpr("*", explode_weeks_sql(*stay_bounds)).selectExpr(
        *(*_STAY_COLUMNS, "week"),
        f"greatest({hour_number_sql(f'week * {_WEEK_MS}')}, 1) AS first_hr",
        f"least({hour_number_sql(f'(week + 1) * {_WEEK_MS}')}, hours + 1) AS past_hr",
    )
    # Store bounds as offsets from the event time: they repeat, so they compress well in the shuffle.
    weekly_spans = spans.filter("from_ms < until_ms").select(
        *("row_id", "encntr_id", "at_ms", "number"),
        (F.array_position(F.lit(list(kinds)), F.col("kind")) - 1).alias("kind"),
        *(F.expr(f"{bound}_ms - at_ms AS {bound}_lag") for bound in ("from", "until")),
        F.expr(explode_weeks_sql("from_ms", "until_ms - 1")),
    )
    start_hour = f"greatest({hour_number_sql('at_ms + from_lag')}, first_hr)"
    end_hour = f"least({hour_number_sql('at_ms + until_lag')}, past_hr)"

    def to_runs(joined: DataFrame) -> DataFrame:
        return joined.withColumn("number", to_millionths("number")).selectExpr(
            *(
                *_STAY_COLUMNS,
                "first_hr",
                "past_hr - first_hr AS hours",
                "zeroifnull(kind) AS kind",
            ),
            f"{start_hour} - first_hr AS skipped",
            f"if(kind IS NULL, 0, greatest({end_hour} - {start_hour}, 0)) AS length",
            *("zeroifnull(at_ms) AS at_ms", "number"),
            *("bigint(number IS NOT NULL) AS readings", "zeroifnull(number) AS total"),
        )

    span_counts = stage(weekly_spans.groupBy(*_WEEK_KEYS).count())
    [total_spans] = span_counts.selectExpr("zeroifnull(sum(count))").first()
    num_partitions = estimate_num_partitions(
        spans.sparkSession, total_spans + stays.count()
    )

    def build_sorted_runs(weeks: DataFrame, weekly_spans: DataFrame) -> DataFrame:
        deduplicated = (
            weekly_spans.repartition(num_partitions, *_WEEK_KEYS)
            .distinct()
            .hint("merge")
        )
        joined = weeks.repartition(num_partitions, *_WEEK_KEYS).join(
            deduplicated, _WEEK_KEYS, "left"
        )
        return to_runs(joined.sortWithinPartitions(*_WEEK_KEYS))

    skewed_keys = span_counts.filter(f"count > {MOST_ROWS_PER_TASK:d}")
    if skewed_keys.isEmpty():
        return build_sorted_runs(weeks, weekly_spans)
    non_skewed = (
        df.join(F.broadcast(skewed_keys), _WEEK_KEYS, "left_anti")
        for df in (weeks, weekly_spans)
    )
    skewed_weeks = F.broadcast(
        stage(weeks.join(F.broadcast(skewed_keys), _WEEK_KEYS, "left_semi"))
    )
    return build_sorted_runs(*non_skewed).unionByName(
        _preaggregate_skewed_runs(
            to_runs(weekly_spans.join(skewed_weeks, _WEEK_KEYS).distinct())
        )
    )


def _preaggregate_skewed_runs(runs: DataFrame) -> DataFrame:
    """Pre-aggregate runs with the same key across tasks, for weeks too large for a single task."""
    run_keys = [*_STAY_COLUMNS, "first_hr", "hours", "kind", "skipped", "length"]
    sums = [F.sum(name).alias(name) for name in ("readings", "total")]
    return (
        runs.groupBy(*run_keys, "at_ms")
        .agg(*sums, F.collect_set("number").alias("numbers"))
        .groupBy(*run_keys)
        .agg(*sums, F.max(F.struct("at_ms", "numbers")).alias("last"))
        .selectExpr("*", "posexplode_outer(last.numbers) AS (place, number)")
        .selectExpr(
            *(*run_keys, "last.at_ms", "number"),
            *(f"if(place > 0, 0, {name}) AS {name}" for name in ("readings", "total")),
        )
        .repartition("encntr_id", "first_hr")
        .sortWithinPartitions("encntr_id", "first_hr")
    )


def _aggregate_per_hour(
    runs: DataFrame, count_columns: Sequence[str], vitals: Sequence[str]
) -> DataFrame:
    """Aggregate ``_build_weekly_runs`` output to each kind's hourly count, or mean and latest value.

    A cell is one (hour, kind) pair. The last week of a batch may continue in the next batch, so its
    cells' sums and latest values are carried over instead of buffering its rows.
    """
    num_kinds = len(count_columns) + len(vitals)
    vital_columns = [
        f"{vital}_{stat}" for vital in vitals for stat in ("mean", "recent")
    ]

    def expand_ranges(
        starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        range_idx = np.repeat(np.arange(len(lengths)), lengths)
        return (
            range_idx,
            np.arange(len(range_idx))
            + (starts + lengths - np.cumsum(lengths))[range_idx],
        )

    def sum_by_cell(
        cell: np.ndarray, readings: np.ndarray, total: np.ndarray, num_cells: int
    ) -> np.ndarray:
        return np.array(
            [np.bincount(cell, values, num_cells) for values in (readings, total)],
            float,
        )

    def get_latest_by_cell(
        cell: np.ndarray, at_ms: np.ndarray, number: np.ndarray, num_cells: int
    ) -> list:
        latest_ms = np.full(num_cells, np.iinfo(np.int64).min)
        np.maximum.at(latest_ms, cell, at_ms)
        indices = np.flatnonzero(at_ms == latest_ms[cell])
        bits = number.view(np.int64)
        indices = indices[np.lexsort((bits[indices], cell[indices]))]
        indices = indices[
            (np.diff(cell[indices], prepend=-1) != 0)
            | (np.diff(bits[indices], prepend=0) != 0)
        ]
        return [cell[indices], at_ms[indices], number[indices]]

    def build_output_batch(
        weeks: pa.RecordBatch, sums: np.ndarray, latest: list
    ) -> pa.RecordBatch:
        week_idx, hour_nbr = expand_ranges(
            weeks["first_hr"].to_numpy(), weeks["hours"].to_numpy()
        )
        cell, _, number = latest
        is_number = ~np.isnan(number)
        latest_sums = sum_by_cell(
            cell, is_number, np.where(is_number, number, 0), sums.shape[1]
        )
        aggregates = [
            cells.reshape(2, -1, num_kinds)[:, : len(week_idx)]
            for cells in (sums, latest_sums)
        ]
        columns = [aggregates[0][0, :, kind] for kind in range(len(count_columns))]
        for kind in range(len(count_columns), num_kinds):
            for count, total in (cells[:, :, kind] for cells in aggregates):
                columns.append(
                    pa.array(total / (np.maximum(count, 1) * MILLION), mask=count == 0)
                )
        stay_arrays = weeks.select(_STAY_COLUMNS).take(week_idx).columns
        return pa.record_batch(
            [*stay_arrays, hour_nbr, *columns],
            [*_STAY_COLUMNS, "hour_nbr", *count_columns, *vital_columns],
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_week, pending_sums = [], np.zeros((2, 0))
        latest = [np.zeros(0, dtype) for dtype in (np.int64, np.int64, float)]
        for batch in filter(len, batches):
            week_rows = pa.concat_batches(
                [*pending_week, batch.select([*_STAY_COLUMNS, "first_hr", "hours"])]
            )
            keys = [
                week_rows["encntr_id"].dictionary_encode().indices,
                week_rows["first_hr"],
            ]
            is_new_week = np.append(
                True, np.diff([key.to_numpy() for key in keys]).any(axis=0)
            )
            weeks = week_rows.filter(is_new_week)
            week_offsets = np.append(0, np.cumsum(weeks["hours"].to_numpy()))
            pending_offset, num_cells = week_offsets[-2:] * num_kinds

            kind, skipped, length, at_ms, number, readings, total = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in (
                    "kind",
                    "skipped",
                    "length",
                    "at_ms",
                    "number",
                    "readings",
                    "total",
                )
            )
            row_idx, hour_idx = expand_ranges(
                week_offsets[np.cumsum(is_new_week) - 1][len(pending_week) :] + skipped,
                length,
            )
            cell, at_ms, number = (
                hour_idx * num_kinds + kind[row_idx],
                at_ms[row_idx],
                number[row_idx],
            )
            sums = sum_by_cell(cell, readings[row_idx], total[row_idx], num_cells)
            sums[:, : pending_sums.shape[1]] += pending_sums
            candidates = map(
                np.concatenate, zip(latest, (cell, at_ms, number), strict=True)
            )
            cell, at_ms, number = latest = get_latest_by_cell(*candidates, num_cells)
            if len(weeks) > 1:
                yield build_output_batch(weeks[:-1], sums, latest)
            pending_week = [weeks[-1:]]
            pending_sums = sums[:, pending_offset:]
            latest = [
                values[cell >= pending_offset]
                for values in (cell - pending_offset, at_ms, number)
            ]
        if pending_week:
            yield build_output_batch(*pending_week, pending_sums, latest)

    stay_fields = [
        f"{name} {dtype}" for name, dtype in runs.select(*_STAY_COLUMNS).dtypes
    ]
    aggregate_fields = [f"{name} double" for name in (*count_columns, *vital_columns)]
    return runs.mapInArrow(
        aggregate_partition,
        ", ".join([*stay_fields, "hour_nbr long", *aggregate_fields]),
    )
