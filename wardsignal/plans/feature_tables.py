"""Feature table outputs: catalog tables, CSV exports and incrementally updated tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, STILL_OPEN_MS, Study
from wardsignal.functions.clock import instant_ms
from wardsignal.operators.features import anchor_features, feature_schema
from wardsignal.operators.impute import fill_means
from wardsignal.sources.catalog import append_table, loading_table, overwrite_table
from wardsignal.sources.csv_files import read_cohort_csv, write_cohort_csv, write_csv
from wardsignal.sources.keyed_table import KeyedTable
from wardsignal.sources.records import Records, open_records
from wardsignal.sources.workspace import resolve_output_dir, stage

log = logging.getLogger(__name__)

# Imputed for calls with no recorded reason.
UNKNOWN_REASON = "Staff Concern/Unknown -- Imputation"


def training_table(
    spark: SparkSession,
    source: str,
    *,
    table: str = "training_table",
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build the imputed modeling table and write it both as a catalog table and as CSV."""
    folder = resolve_output_dir(spark, output, "training_table")
    paths = {"table_path": f"{folder}/table", "csv_path": f"{folder}/csv"}
    return write_training_table(spark, source, table=table, study=study, **paths)


def write_training_table(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    table_path: str | None = None,
    csv_path: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build the imputed modeling table and overwrite ``table``, the CSV at ``csv_path``, or both.

    The table stores features as floats; the returned DataFrame keeps full precision. Missing
    values are imputed with means over all rows, so use the raw features for model evaluation
    to avoid data leakage.
    """
    if not table and not csv_path:
        raise ValueError("give an output table, a CSV path or both")
    features = _build_imputed_features(open_records(spark, source), study)
    row_count = (
        overwrite_table(features, table, get_training_column_types(study), table_path)
        if table
        else features.count()
    )
    if csv_path:
        write_csv(features, csv_path)
    log.info(
        "the modeling table has %d rows and %d columns",
        row_count,
        len(features.columns),
    )
    return features


def typed_table_append(
    spark: SparkSession,
    source: str,
    *,
    table: str = "modeling_table",
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Recreate the typed modeling table and append cases and controls as two batches.

    Readers see the previous table until both batches are loaded, never a partial load.
    """
    features = _build_imputed_features(open_records(spark, source), study)
    path = f"{resolve_output_dir(spark, output, 'modeling_table')}/table"
    with loading_table(
        features, table, get_training_column_types(study), replace=True, path=path
    ) as staging_table:
        for batch_name, label in (("cases", 1), ("controls", 0)):
            inserted_count = append_table(
                features.filter(F.col("label") == label), staging_table
            )
            log.info("inserted %d %s into %s", inserted_count, batch_name, table)
    return spark.table(table)


def get_training_column_types(study: Study) -> dict[str, str]:
    """Return the storage type of each column in the modeling table."""
    base_types = {
        "anchor_id": "string",
        "encntr_id": "string",
        "label": "int",
        "rrt_reason": "string",
    }
    return {**base_types, **dict.fromkeys(study.model_features, "float")}


def _build_imputed_features(records: Records, study: Study) -> DataFrame:
    """Build and impute features for cases and controls together, so their schemas match.

    Only cases can have a null reason.
    """
    raw_features = stage(
        anchor_features(records, study, ["rrt_reason", *study.model_features])
    )
    return fill_means(raw_features, study.model_features).fillna(
        UNKNOWN_REASON, "rrt_reason"
    )


def round_trip_features_csv(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Export the raw features to case and control CSV files, then read them back."""
    folder = resolve_output_dir(spark, output, "feature_csv")
    write_cohort_csv(stage(anchor_features(open_records(spark, source), study)), folder)
    return read_cohort_csv(spark, folder, feature_schema(study))


def update_feature_table(
    spark: SparkSession,
    source: str,
    *,
    output: str,
    since: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Create a raw feature table at ``output``, or refresh it incrementally if ``since`` is set.

    ``since`` is the timestamp of the extract the table was last built from, e.g. ``2016:8:1:6:30``.
    """
    records = open_records(spark, source)
    if since is None:
        return create_feature_table(spark, records, output, study).read()
    return refresh_features(
        _open_feature_table(spark, output), records, instant_ms(since), study
    )


def _open_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["anchor_id"])


def create_feature_table(
    spark: SparkSession, records: Records, path: str, study: Study = DEFAULT_STUDY
) -> KeyedTable:
    """Create a feature table at ``path`` that ``refresh_features`` can update incrementally."""
    table = _open_feature_table(spark, path)
    table.merge(0, anchor_features(records, study))
    return table


def refresh_features(
    table: KeyedTable, records: Records, since_ms: int, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Recompute features only for stays with chart rows inserted or expired since ``since_ms``.

    Their anchors are upserted or deleted in an idempotent merge. Returns the updated table, with
    ``is_new`` marking newly inserted anchors.
    """
    is_inserted = F.col("valid_from_dt_tm") >= since_ms
    is_expired = F.col("valid_until_dt_tm").between(since_ms, STILL_OPEN_MS - 1)
    changed_events = records["clinical_event"].filter(is_inserted | is_expired)
    affected_stays = stage(changed_events.select("encntr_id").distinct())
    previous_snapshot = table.read(before=since_ms)
    recomputed = stage(anchor_features(records.of_stays(affected_stays), study))
    table.merge(
        since_ms,
        recomputed,
        replacing=previous_snapshot.join(affected_stays, "encntr_id", "left_semi"),
    )
    existing_anchors = previous_snapshot.selectExpr("anchor_id", "false AS is_new")
    return (
        table.read().join(existing_anchors, "anchor_id", "left").fillna(True, "is_new")
    )
