"""Run a streaming job over a landing directory of chart files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.models.risk_model import RiskModel
from wardsignal.plans.risk_model import ensure_model
from wardsignal.sources.records import open_records
from wardsignal.streaming.call_episodes import maintain_call_episodes
from wardsignal.streaming.current_events import maintain_current_events
from wardsignal.streaming.feed import read_chart_stream
from wardsignal.streaming.hourly_doses import maintain_hourly_doses
from wardsignal.streaming.risk_scores import maintain_risk_scores
from wardsignal.streaming.window_vitals import maintain_window_vitals


def follow_chart(
    spark: SparkSession,
    source: str,
    *,
    table: str,
    landing: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    model: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Incrementally update a table under ``output`` from chart files arriving in ``landing``.

    ``table`` is current_events, call_episodes, hourly_doses, window_vitals or risk_scores. The
    other source tables are read from ``source``. ``every`` is the trigger interval; if omitted,
    the job processes all available files and stops.
    """
    chart_stream = read_chart_stream(spark, landing, files_per_batch)
    records = open_records(spark, source)
    options = {"every": every, "study": study}
    match table:
        case "current_events":
            live_table = maintain_current_events(chart_stream, output, **options)
        case "call_episodes":
            live_table = maintain_call_episodes(chart_stream, output, **options)
        case "hourly_doses":
            live_table = maintain_hourly_doses(chart_stream, records, output, **options)
        case "window_vitals":
            live_table = maintain_window_vitals(
                chart_stream, records, output, **options
            )
        case "risk_scores":
            risk_model = RiskModel.load(
                spark, ensure_model(spark, source, model, study)
            )
            live_table = maintain_risk_scores(
                chart_stream, records, risk_model, output, **options
            )
        case _:
            raise ValueError(f"there is no stream for a table named {table!r}")
    return live_table.finish()
