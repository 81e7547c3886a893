"""Medication orders by drug group, and doses by hour of the stay."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.config import Study
from wardsignal.functions.clock import format_timestamp, ordinal_hour
from wardsignal.functions.sql_text import is_in
from wardsignal.functions.text import extract_drug_name
from wardsignal.functions.values import matching_condition_names
from wardsignal.operators.cohort import (
    get_eligible_stays,
    build_training_anchors,
    get_valid_events,
    with_first_checkin,
)
from wardsignal.operators.intervals import StagedWindows, summarize_series
from wardsignal.operators.joins import join_lookup
from wardsignal.sources.records import Records

STAY_HOUR_KEYS = ["enc_id", "med_evt_ordinal_hr"]

# Maps each formatted stay timestamp column to its source column.
_STAY_TIME_COLUMNS = {
    "enc_checkin_dt_tm": "checkin_dt_tm",
    "enc_arrive_dt_tm": "arrive_dt_tm",
    "enc_reg_dt_tm": "reg_dt_tm",
    "enc_start_dt_tm": "start_ms",
}


def get_orders_by_drug_group(
    records: Records, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each order row once per ``drug_group`` that includes one of its drug's categories."""
    matching_groups = matching_condition_names(
        {g: is_in("multum_category_id", ids) for g, ids in groups.items()}
    )
    drugs = (
        records["mltm_category_drug_xref"]
        .select("drug_identifier", F.explode(matching_groups).alias("drug_group"))
        .distinct()
    )
    orders = records["med_orders"].select(
        "order_id",
        "encntr_id",
        F.col("orig_order_dt_tm").alias("at_ms"),
        extract_drug_name("cki").alias("drug_identifier"),
    )
    return orders.join(drugs, "drug_identifier").drop("drug_identifier")


def with_order_counts(
    rows: DataFrame, windows: StagedWindows, records: Records, study: Study
) -> DataFrame:
    """Add each drug group's distinct order count within the window, joined on ``anchor_id``."""
    groups = list(study.drug_groups)
    orders = get_orders_by_drug_group(records, study.drug_groups).selectExpr(
        "order_id AS point_id",
        "encntr_id",
        "at_ms",
        "drug_group AS series",
        "1D AS number",
    )
    counts = (
        summarize_series(windows, ["anchor_id"], orders, groups)
        .groupBy("anchor_id")
        .agg(
            *(
                F.expr(f"sum(readings) FILTER (WHERE series = '{g}') AS {g}")
                for g in groups
            )
        )
    )
    return join_lookup(rows, counts, "anchor_id", "left").fillna(0, groups)


def get_stay_starts(records: Records, study: Study) -> DataFrame:
    """Return eligible stays with ``start_ms`` (the ordinal hour origin) and its source times."""
    stays = with_first_checkin(get_eligible_stays(records, study), records).withColumn(
        "start_ms", F.coalesce("true_arrival_ms", "reg_dt_tm")
    )
    formatted_times = [
        format_timestamp(column).alias(name)
        for name, column in _STAY_TIME_COLUMNS.items()
    ]
    return stays.select("encntr_id", "start_ms", *formatted_times)


def get_dose_events(records: Records, study: Study) -> DataFrame:
    """Return valid drug administration events, without deduplicating them."""
    doses = get_valid_events(records, study).filter(
        F.col("event_class_cd") == study.dose_class
    )
    return doses.select(
        "clinical_event_id",
        "encntr_id",
        "event_end_dt_tm",
        "event_title_text",
        "event_tag",
    )


def build_dose_history(
    records: Records, study: Study, stay_starts: DataFrame
) -> DataFrame:
    """Return deduplicated doses with their ordinal hour, for the stays from ``get_stay_starts``."""
    return join_lookup(
        get_dose_events(records, study).distinct(), stay_starts, "encntr_id"
    ).select(
        F.col("encntr_id").alias("enc_id"),
        *_STAY_TIME_COLUMNS,
        F.col("clinical_event_id").alias("med_evt_id"),
        format_timestamp("event_end_dt_tm").alias("med_evt_dt_tm"),
        F.col("event_title_text").alias("med_evt_text"),
        F.col("event_tag").alias("med_evt_tag"),
        ordinal_hour("event_end_dt_tm", "start_ms").alias("med_evt_ordinal_hr"),
    )


def count_hourly_doses(history: DataFrame) -> DataFrame:
    """Count doses and distinct drugs per stay and hour."""
    return history.groupBy(*STAY_HOUR_KEYS).agg(
        F.count("*").alias("cnt"),
        F.count_distinct("med_evt_text").alias("distinct_cnt"),
    )


def compute_anchor_hours(
    records: Records, study: Study, stay_starts: DataFrame
) -> DataFrame:
    """Return cases and controls with their ordinal hour. Controls get 'NA' for the call details."""
    anchors = build_training_anchors(records, study, "event_title_text", "event_tag")
    return join_lookup(anchors, stay_starts, "encntr_id").select(
        F.col("encntr_id").alias("enc_id"),
        *_STAY_TIME_COLUMNS,
        F.expr("if(label = 1, clinical_event_id, 'NA') AS rrt_evt_id"),
        format_timestamp("anchor_ms").alias("rrt_evt_dt_tm"),
        F.expr("if(label = 1, event_title_text, 'NA') AS rrt_evt_text"),
        F.expr("if(label = 1, event_tag, 'NA') AS rrt_evt_tag"),
        ordinal_hour("anchor_ms", "start_ms").alias("rrt_evt_ordinal_hr"),
        "label",
    )


def explode_lagged_hours(anchors: DataFrame, num_lags: int) -> DataFrame:
    """Return one row per anchor and zero-based ``lag``, with the anchor's hour minus that lag."""
    return anchors.withColumn(
        "lag", F.expr(f"explode(sequence(0, {num_lags - 1}))")
    ).withColumn("med_evt_ordinal_hr", F.expr("rrt_evt_ordinal_hr - lag"))


def pivot_lag_counts(
    lagged_anchors: DataFrame, hourly_counts: DataFrame, count: str, num_lags: int
) -> DataFrame:
    """Pivot hourly ``count`` by lag into ``c0``, ``c1``, ... for ``explode_lagged_hours`` anchors.

    ``c0`` covers the anchor's whole hour, including the minutes after the anchor, so it leaks
    future data and must not be used as a model feature.
    """
    return (
        lagged_anchors.join(hourly_counts, STAY_HOUR_KEYS, "left")
        .groupBy(*lagged_anchors.drop("lag", "med_evt_ordinal_hr").columns)
        .agg(
            *(
                F.expr(f"max({count}) FILTER (WHERE lag = {k}) AS c{k}")
                for k in range(num_lags)
            )
        )
    )
