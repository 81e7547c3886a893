"""Resumable end-to-end pipeline from raw records to the ward report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.models.families import BoostedTrees
from wardsignal.operators.joins import union_all
from wardsignal.operators.model_input import DEFAULT_SEED
from wardsignal.plans import risk_model, scoring
from wardsignal.plans.features import anchor_features
from wardsignal.sources import files
from wardsignal.sources.sinks import store_parquet
from wardsignal.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


class _Stage(NamedTuple):
    name: str
    path: str
    run: Callable[[], DataFrame]


def records_to_report(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    stop_after: str | None = None,
    settings: BoostedTrees = risk_model.RISK_MODEL_SETTINGS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the features, model, scores and report stages, skipping any already completed.

    A stage is recorded in the ledger under ``output`` only after its output is fully written, so
    rerunning resumes an interrupted run. Returns one row per completed stage, with the number of
    the run that completed it and its output row count.
    """
    folder = resolve_output_dir(spark, output, "records_to_report")
    stages = _build_stages(spark, source, folder, settings, study)
    if stop_after is not None:
        stages = stages[: [stage.name for stage in stages].index(stop_after) + 1]
    ledger = f"{folder}/ledger"
    run_nbr = _register_run(spark, ledger, repr((str(source), settings, study)))

    summaries = []
    for stage_nbr, stage in enumerate(stages, 1):
        entry_path = f"{ledger}/stage-{stage_nbr}-{stage.name}.json"
        if files.exists(spark, entry_path):
            log.info("stage %s is already finished", stage.name)
        else:
            schema = stage.run().schema.jsonValue()
            files.create_json_atomic(
                spark, entry_path, {"run_nbr": run_nbr, "schema": schema}
            )
        entry = files.read_json(spark, entry_path)
        stage_output = spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            stage.path
        )
        summaries.append(
            stage_output.selectExpr(
                f"{stage_nbr} AS stage_nbr",
                f"'{stage.name}' AS stage",
                f"{entry['run_nbr']:d} AS run_nbr",
                "count(*) AS output_rows",
            )
        )
    return union_all(summaries)


def _build_stages(
    spark: SparkSession, source: str, folder: str, settings: BoostedTrees, study: Study
) -> list[_Stage]:
    features_path = f"{folder}/features"
    model_path = f"{folder}/model"
    scores_path = scoring.get_scores_path(folder)

    def build_features() -> DataFrame:
        return store_parquet(anchor_features(spark, source, study=study), features_path)

    def train_model() -> DataFrame:
        features = spark.read.parquet(features_path)
        return risk_model.train_on_features(
            features, model_path, model_path, settings, DEFAULT_SEED, study
        )

    def score_stays() -> DataFrame:
        return scoring.score_stays(
            spark, source, model=model_path, output=folder, study=study
        )

    def build_report() -> DataFrame:
        return scoring.risk_report_changes(
            spark, source, scores=scores_path, output=folder, study=study
        )

    return [
        _Stage("features", features_path, build_features),
        _Stage("model", risk_model.get_predictions_path(model_path), train_model),
        _Stage("scores", scores_path, score_stays),
        _Stage("report", scoring.get_report_deltas_path(folder), build_report),
    ]


def _register_run(spark: SparkSession, ledger: str, arguments: str) -> int:
    """Record this run in the ledger and return its number. Arguments must match previous runs."""
    previous_runs = [
        name for name in files.list_dir(spark, ledger) if name.startswith("run-")
    ]
    if (
        previous_runs
        and files.read_json(spark, f"{ledger}/{previous_runs[0]}")["arguments"]
        != arguments
    ):
        raise ValueError(
            f"{ledger} belongs to a run with another source or other settings"
        )
    run_nbr = len(previous_runs) + 1
    files.create_json_atomic(
        spark, f"{ledger}/run-{run_nbr:05d}.json", {"arguments": arguments}
    )
    return run_nbr
