"""Risk scores updated incrementally from the chart event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.functions.sql_text import is_in
from wardsignal.models.risk_model import RiskModel
from wardsignal.operators.cohort import scoring_windows
from wardsignal.operators.features import get_feature_events
from wardsignal.operators.history import body_measure_codes, history_codes
from wardsignal.operators.joins import apply_bloom_filter
from wardsignal.sources.keyed_table import KeyedTable
from wardsignal.sources.records import Records
from wardsignal.sources.workspace import stage
from wardsignal.streaming.feed import StreamingTable, start_batches


def maintain_risk_scores(
    chart_stream: DataFrame,
    records: Records,
    model: RiskModel,
    output: str,
    *,
    every: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> StreamingTable:
    """Rescore the windows of each stay that has new events in a batch.

    Chart events that can affect a score are stored under ``output``. Each stay is rescored from all
    of its events using the batch scoring code, so streaming and batch results are identical.
    """
    spark = chart_stream.sparkSession
    study = model.adapt(study)
    stay_keys = ["encntr_id", "timeend"]
    events_table = KeyedTable(
        spark, f"{output}/chart", [*stay_keys, "clinical_event_id"], time="timeend"
    )
    scores_table = KeyedTable(spark, f"{output}/table", ["encntr_id", "obs_nbr"])
    last_windows_df = scoring_windows(records, study).filter(
        f"obs_nbr = {study.scoring_windows}"
    )

    def merge_batch(batch_id: int, events_df: DataFrame) -> None:
        new_events_df = stage(
            events_df.join(last_windows_df.select(*stay_keys), "encntr_id")
            .filter("event_end_dt_tm < timeend")
            .distinct()
        )
        events_table.merge(batch_id, new_events_df)
        affected_stays_df = stage(new_events_df.select(*stay_keys).distinct())
        stay_events_df = stage(
            events_table.read(matching=affected_stays_df).drop("timeend")
        )
        affected_records = records.of_stays(affected_stays_df).replace(
            clinical_event=stay_events_df
        )
        scores_df = stage(model.score_windows(affected_records, study))
        scores_table.merge(
            batch_id, scores_df, replacing=scoring_windows(affected_records, study)
        )

    streaming_records = records.replace(clinical_event=chart_stream)
    events_stream = get_feature_events(
        streaming_records, study, *study.modeled_vitals.values()
    )
    filtered_stream = _filter_events_near_windows(
        events_stream, scoring_windows(records, study), study
    )
    return StreamingTable(
        start_batches(filtered_stream, output, merge_batch, every), scores_table
    )


def _filter_events_near_windows(
    events_df: DataFrame, windows_df: DataFrame, study: Study
) -> DataFrame:
    """Prefilter events to the stays and time buckets in ``windows_df`` using a Bloom filter.

    A few false positives may remain. Medical history events are relevant regardless of age, so they
    are matched without a time bucket.
    """
    non_expiring_codes = {*history_codes(study)}
    if study.obesity == "bmi":
        non_expiring_codes.update(body_measure_codes(study).values())
    start_bucket, end_bucket, event_bucket = (
        f"floor({time_column} / {study.scoring_window_ms})"
        for time_column in ("timestart", "timeend", "event_end_dt_tm")
    )
    lookup_keys_df = windows_df.selectExpr(
        "encntr_id", f"explode(array(NULL, {start_bucket}, {end_bucket})) AS _bucket"
    )
    bucketed_df = events_df.withColumn(
        "_bucket",
        F.when(~is_in("event_cd", sorted(non_expiring_codes)), F.expr(event_bucket)),
    )
    return apply_bloom_filter(bucketed_df, lookup_keys_df.columns, lookup_keys_df).drop(
        "_bucket"
    )
