"""Mean and latest vital signs per stay and window, including ongoing stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.functions.predicates import is_valid_event
from wardsignal.operators.intervals import summarize_assigned_points
from wardsignal.operators.vitals import select_vital_readings
from wardsignal.sources.keyed_table import KeyedTable
from wardsignal.sources.records import Records
from wardsignal.sources.workspace import stage
from wardsignal.streaming.feed import StreamingTable, start_batches

_WINDOW_KEY_COLUMNS = ["encntr_id", "obs_nbr"]
_RESULT_COLUMNS = (
    *_WINDOW_KEY_COLUMNS,
    "vital",
    "readings",
    "mean_value",
    "recent_value",
)


def maintain_window_vitals(
    chart_stream: DataFrame,
    records: Records,
    output: str,
    *,
    every: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> StreamingTable:
    """Maintain one row per stay, tumbling window and modeled vital.

    Windows start at arrival and continue indefinitely. Readings are stored under ``output``,
    partitioned by week, and each window affected by a batch is re-aggregated from them. This avoids
    streaming state, which would have to retain every reading.
    """
    spark = chart_stream.sparkSession
    readings_table = KeyedTable(
        spark, f"{output}/readings", ["point_id", "timeend"], time="timeend"
    )
    summaries_table = KeyedTable(
        spark, f"{output}/table", [*_WINDOW_KEY_COLUMNS, "vital"]
    )

    def merge_batch(batch_id: int, readings_df: DataFrame) -> None:
        if batch_id > 0 and not readings_table.versions(before=batch_id):
            raise FileNotFoundError(
                f"the readings of earlier batches are not at {readings_table.path}"
            )
        readings_table.merge(
            batch_id,
            _assign_windows(readings_df, records["encounter"], study.scoring_window_ms),
        )
        affected_windows_df = stage(
            readings_table.merged_rows(since=batch_id)
            .select(*_WINDOW_KEY_COLUMNS, "timeend")
            .distinct()
        )
        summaries_df = summarize_assigned_points(
            readings_table.merged_rows(near=affected_windows_df), _WINDOW_KEY_COLUMNS
        )
        updates_df = summaries_df.join(
            affected_windows_df, _WINDOW_KEY_COLUMNS, "left_semi"
        ).withColumnRenamed("series", "vital")
        summaries_table.merge(batch_id, updates_df.select(*_RESULT_COLUMNS))

    readings_stream = select_vital_readings(
        chart_stream.filter(is_valid_event(study)), study.modeled_vitals
    )
    filtered_stream = readings_stream.dropna(subset=["encntr_id", "at_ms"])
    return StreamingTable(
        start_batches(filtered_stream, output, merge_batch, every),
        summaries_table,
        _RESULT_COLUMNS,
    )


def _assign_windows(
    readings_df: DataFrame, stays_df: DataFrame, window_ms: int
) -> DataFrame:
    """Return readings strictly inside a window of their stay, as points with its number and end time."""
    elapsed_ms = F.col("at_ms") - F.col("arrive_dt_tm")
    window_number = F.ceil(elapsed_ms / window_ms)
    return (
        readings_df.join(stays_df.select("encntr_id", "arrive_dt_tm"), "encntr_id")
        .filter((elapsed_ms > 0) & (elapsed_ms % window_ms != 0))
        .select(
            F.col("clinical_event_id").alias("point_id"),
            "encntr_id",
            window_number.cast("int").alias("obs_nbr"),
            (F.col("arrive_dt_tm") + window_number * window_ms).alias("timeend"),
            F.col("vital").alias("series"),
            "at_ms",
            "number",
        )
    )
