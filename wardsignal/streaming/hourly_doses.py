"""Dose counts and distinct drug counts per stay and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, HOUR_MS, Study
from wardsignal.functions.clock import ordinal_hour
from wardsignal.operators.medications import get_dose_events, get_stay_starts
from wardsignal.sources.keyed_table import KeyedTable
from wardsignal.sources.records import Records
from wardsignal.sources.workspace import stage
from wardsignal.streaming.feed import StreamingTable, start_batches

_HOURLY_KEY_COLUMNS = ("enc_id", "med_evt_ordinal_hr", "hour_ms")


def maintain_hourly_doses(
    chart_stream: DataFrame,
    records: Records,
    output: str,
    *,
    every: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> StreamingTable:
    """Maintain hourly counts for the stays present in ``records`` when the stream starts.

    The streaming query only deduplicates doses. They are joined to stays within each batch, where
    Spark can split skewed partitions. A second table tracks the drugs already seen in each hour.
    """
    stay_starts_df = stage(
        get_stay_starts(records, study).select("encntr_id", "start_ms")
    )
    drugs_table = KeyedTable(
        chart_stream.sparkSession,
        f"{output}/drugs",
        [*_HOURLY_KEY_COLUMNS, "drug"],
        time="hour_ms",
    )
    counts_table = KeyedTable(
        chart_stream.sparkSession,
        f"{output}/table",
        _HOURLY_KEY_COLUMNS,
        time="hour_ms",
    )

    def merge_batch(batch_id: int, doses_df: DataFrame) -> None:
        dose_counts_df = stage(_count_doses_per_drug(doses_df, stay_starts_df))
        counts_df = dose_counts_df.selectExpr(
            *_HOURLY_KEY_COLUMNS, "cnt", "0 AS distinct_cnt"
        )
        new_drugs_df = dose_counts_df.drop("cnt")
        if batch_id > 0:
            existing_drugs_df = drugs_table.read(before=batch_id, matching=new_drugs_df)
            existing_counts_df = counts_table.read(
                before=batch_id,
                matching=dose_counts_df.select(*_HOURLY_KEY_COLUMNS).distinct(),
            )
            counts_df = counts_df.unionByName(existing_counts_df)
            new_drugs_df = stage(new_drugs_df.subtract(existing_drugs_df))
        new_drug_counts_df = new_drugs_df.selectExpr(
            *_HOURLY_KEY_COLUMNS, "0 AS cnt", "int(isnotnull(drug)) AS distinct_cnt"
        )
        sum_aggs = (F.sum(name).alias(name) for name in ("cnt", "distinct_cnt"))
        drugs_table.merge(batch_id, new_drugs_df)
        counts_table.merge(
            batch_id,
            counts_df.unionByName(new_drug_counts_df)
            .groupBy(*_HOURLY_KEY_COLUMNS)
            .agg(*sum_aggs),
        )

    doses_stream = get_dose_events(
        records.replace(clinical_event=chart_stream), study
    ).drop("event_tag")
    query = start_batches(
        doses_stream.filter("encntr_id IS NOT NULL").distinct(),
        output,
        merge_batch,
        every,
    )
    return StreamingTable(
        query, counts_table, ["enc_id", "med_evt_ordinal_hr", "cnt", "distinct_cnt"]
    )


def _count_doses_per_drug(doses_df: DataFrame, stay_starts_df: DataFrame) -> DataFrame:
    hour = ordinal_hour("event_end_dt_tm", "start_ms")
    return (
        doses_df.join(stay_starts_df, "encntr_id")
        .groupBy(
            F.col("encntr_id").alias("enc_id"),
            hour.alias("med_evt_ordinal_hr"),
            (F.col("start_ms") + hour * HOUR_MS).alias("hour_ms"),
            F.col("event_title_text").alias("drug"),
        )
        .agg(F.count("*").alias("cnt"))
    )
