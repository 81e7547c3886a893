"""Patient movements during a stay, and their use as predictors of rapid response team calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.functions.clock import format_timestamp, hours_between
from wardsignal.operators import movements
from wardsignal.operators.cohort import build_training_anchors
from wardsignal.operators.intervals import with_totals_as_of
from wardsignal.operators.joins import decode_wide
from wardsignal.operators.ordered import max_of, sum_of
from wardsignal.sources.records import Records, open_records
from wardsignal.sources.sinks import store_parquet
from wardsignal.sources.workspace import resolve_output_dir


def location_states(
    spark: SparkSession,
    source: str,
    *,
    strict: bool = True,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Combine each stay's past and current locations and care levels into a single history."""
    return movements.get_location_states(
        open_records(spark, source), study, strict=strict
    )


def location_changes(
    spark: SparkSession,
    source: str,
    *,
    strict: bool = True,
    stay_ids: Sequence[str] | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the location states that ended in a change, and return them formatted for display.

    The result has decoded codes and formatted timestamps. If ``strict`` is False, states with an
    unknown code are included.
    """
    records = open_records(spark, source).of_stays(stay_ids)
    changes_df = _write_location_changes(
        records, study, strict, resolve_output_dir(spark, output, "movements")
    )
    code_prefixes = {
        name: name.removesuffix("_cd")
        for name in changes_df.columns
        if name.endswith("_cd")
    }
    formatted_timestamps = {
        name: format_timestamp(name)
        for name in changes_df.columns
        if name.endswith("_dt_tm")
    }
    decoded_df = decode_wide(
        changes_df, records["code_value"], code_prefixes, ["display", "description"]
    )
    return decoded_df.withColumns(formatted_timestamps)


def location_transition_counts(
    spark: SparkSession,
    source: str,
    *,
    strict: bool = True,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Count patient transitions between locations, services, room types, care levels and units."""
    records = open_records(spark, source)
    changes_df = _write_location_changes(
        records, study, strict, resolve_output_dir(spark, output, "movements")
    )
    return movements.count_transitions(changes_df, records["code_value"])


def moves_before_anchor(
    spark: SparkSession,
    source: str,
    *,
    strict: bool = True,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build candidate features from movements up to the end of, and within, each anchor window."""
    records = open_records(spark, source)
    changes_df = movements.find_location_changes(
        movements.get_location_states(records, study, strict=strict)
    )
    # Look up cumulative totals at both window bounds; their difference is the in-window count.
    window_bounds_df = build_training_anchors(records, study).selectExpr(
        *("anchor_id", "encntr_id", "label", "anchor_ms"),
        "stack(2, 1, timeend, -1, timestart + 1) AS (sign, until_ms)",
    )
    aggregations = {
        "moves": sum_of("1"),
        "of_place": sum_of("location_cd_chg"),
        "of_level": sum_of("alt_lvl_care_cd_chg"),
        "last_ms": max_of("at_ms"),
    }
    change_events_df = changes_df.withColumnRenamed("depart_dt_tm", "at_ms")
    return (
        with_totals_as_of(window_bounds_df, "until_ms", change_events_df, aggregations)
        .groupBy("anchor_id", "label")
        .agg(
            F.max("moves").alias("prior_changes"),
            F.max("of_place").alias("prior_location_changes"),
            F.max("of_level").alias("prior_care_level_changes"),
            F.expr("sum(sign * moves) AS window_changes"),
            hours_between(F.max("last_ms"), F.max("anchor_ms")).alias(
                "hours_since_change"
            ),
        )
    )


def _write_location_changes(
    records: Records, study: Study, strict: bool, folder: str
) -> DataFrame:
    states_df = movements.get_location_states(records, study, strict=strict)
    return store_parquet(
        movements.find_location_changes(states_df), f"{folder}/location_changes"
    )
