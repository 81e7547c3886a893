"""Helpers for collecting per-task shuffle metrics from Spark's status store."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tests.hospital import OPEN_MS, PULSE, START_MS
from wardsignal.sources.schemas import SCHEMAS


class TaskShuffleMetrics(NamedTuple):
    rows_read: int
    rows_written: int


def collect_shuffle_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[TaskShuffleMetrics]:
    """Run ``action`` and return the shuffle read and write row counts for each of its tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, metrics = sc.statusTracker(), []
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = sc._jsc.sc().statusStore().taskList(stage_id, 0, 1000)
        for task_metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            read_metrics = task_metrics.shuffleReadMetrics()
            write_metrics = task_metrics.shuffleWriteMetrics()
            metrics.append(
                TaskShuffleMetrics(
                    read_metrics.recordsRead(), write_metrics.recordsWritten()
                )
            )
    return metrics


def make_pulse_events_df(
    spark: SparkSession, num_rows: int, stays: int, every_ms: int
) -> DataFrame:
    """Generate evenly spaced pulse readings of 70, assigned round-robin to stays "0", "1", etc."""
    timestamp_expr = f"{START_MS + 1} + id div {stays} * {every_ms}"
    column_exprs = {
        "clinical_event_id": "id",
        "encntr_id": f"id % {stays}",
        "event_cd": PULSE,
        "event_class_cd": 1,
        "result_status_cd": 1,
        "result_val": 70,
        "event_end_dt_tm": timestamp_expr,
        "valid_from_dt_tm": timestamp_expr,
        "valid_until_dt_tm": OPEN_MS,
    }
    return spark.range(0, num_rows, 1, 4).selectExpr(
        *(
            f"cast({column_exprs.get(field.name, 'NULL')} AS {field.dataType.typeName()}) AS {field.name}"
            for field in SCHEMAS["clinical_event"]
        )
    )
