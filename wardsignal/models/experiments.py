"""Concurrent model training and evaluation, on a single split or with cross-validation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from itertools import batched
from statistics import fmean
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.models.boosted_grid import fit_path_group, group_paths
from wardsignal.models.encoding import TrainingSet, training_task_count, training_set
from wardsignal.models.families import BoostedPath, BoostedTrees, ModelFamily
from wardsignal.models.logistic_path import LogisticPath
from wardsignal.operators.joins import union_all
from wardsignal.operators.metrics import binary_metrics
from wardsignal.sources.workspace import scratch_scope, stage

# Each fit is a long sequence of short Spark jobs, so run several at once to keep the cluster busy.
CONCURRENT_FITS = 10

# Maximum number of fitted models held in memory and evaluated in one Spark job.
_FITS_PER_EVALUATION = 4 * CONCURRENT_FITS

_EVALUATION_COLUMNS = ("candidate", "label", "probability")


class Trial(NamedTuple):
    """A run that fits ``family`` on ``training``, scores ``rows`` and adds ``tags`` as columns."""

    tags: Mapping[str, Any]
    family: ModelFamily
    training: TrainingSet
    rows: DataFrame


class SearchResult(NamedTuple):
    """Cross-validation AUC per candidate and fold, with None for skipped folds."""

    fold_aucs: list[list[float | None]]

    @property
    def mean_aucs(self) -> list[float | None]:
        valid_aucs = (
            [auc for auc in aucs if auc is not None] for aucs in self.fold_aucs
        )
        return [fmean(aucs) if aucs else None for aucs in valid_aucs]

    @property
    def best(self) -> int:
        """Index of the first candidate with the highest mean AUC."""
        means = [-1.0 if mean is None else mean for mean in self.mean_aucs]
        return means.index(max(means))


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Map ``func`` over ``items``, running their Spark jobs concurrently and preserving order."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)


def run_trials(trials: Sequence[Trial], columns: Sequence[str]) -> DataFrame:
    """Run all trials and union their predictions, selecting the tags followed by ``columns``."""

    def run_trial(trial: Trial) -> DataFrame:
        if trial.training.size == 0:
            raise ValueError("there are no rows to train on")
        scored_df = trial.family.fit(trial.training).score(
            trial.training.encoder.encode(trial.rows)
        )
        tag_cols = [F.lit(tag).alias(name) for name, tag in trial.tags.items()]
        return scored_df.select(*tag_cols, *columns)

    return union_all(map_concurrently(trials[0].rows.sparkSession, run_trial, trials))


def search_boosted_trees(
    rows: DataFrame,
    num_folds: int,
    features: Sequence[str],
    candidates: Sequence[BoostedTrees],
) -> SearchResult:
    """Cross-validate boosted trees, fitting once for candidates that differ only in tree count.

    If any fold needs more than one task, folds and candidates share data passes where possible.
    """
    spark = rows.sparkSession
    trainings = _build_fold_training_sets(rows, num_folds, features)
    groups, ungrouped = [], build_boosted_paths(dict(enumerate(candidates)))
    if any(
        training_task_count(spark, training.size) > 1 for training in trainings.values()
    ):
        groups, ungrouped = group_paths(ungrouped)
    group_steps = (
        partial(_score_path_group, rows, trainings, group) for group in groups
    )
    return _evaluate_candidates(
        spark,
        [*group_steps, *_build_scoring_steps(rows, trainings, ungrouped)],
        num_folds,
        len(candidates),
    )


def build_boosted_paths(candidates: Mapping[int, BoostedTrees]) -> list[BoostedPath]:
    """Group candidates that differ only in tree count, so that each group needs a single fit."""
    paths: dict[BoostedTrees, dict[int, BoostedTrees]] = defaultdict(dict)
    for candidate_id, candidate in candidates.items():
        paths[replace(candidate, trees=0)][candidate_id] = candidate
    return list(map(BoostedPath, paths.values()))


def search_penalties(
    rows: DataFrame, num_folds: int, features: Sequence[str], penalties: Sequence[float]
) -> SearchResult:
    """Cross-validate logistic regression, fitting all penalties in the same data passes."""
    scoring_steps = _build_scoring_steps(
        rows,
        _build_fold_training_sets(rows, num_folds, features),
        [LogisticPath(penalties)],
    )
    return _evaluate_candidates(
        rows.sparkSession, scoring_steps, num_folds, len(penalties)
    )


def _build_fold_training_sets(
    rows: DataFrame, num_folds: int, features: Sequence[str]
) -> dict[int, TrainingSet]:
    """Build a training set for each ``fold`` of the staged rows from the remaining folds.

    Training sets that lack either class are skipped. Imputation and encoding run once per fold,
    and all candidates share the result.
    """
    trainings = map_concurrently(
        rows.sparkSession,
        lambda fold: training_set(rows.filter(f"fold <> {fold}"), features),
        range(num_folds),
    )
    return {
        fold: training
        for fold, training in enumerate(trainings)
        if training.has_both_labels
    }


def _build_scoring_steps(
    rows: DataFrame, trainings: Mapping[int, TrainingSet], paths: Iterable[ModelFamily]
) -> list[Callable[[], DataFrame]]:
    """Build batched steps that fit each (path, fold) pair separately and score the held-out fold."""
    trials = (
        Trial({"fold": fold}, path, training, rows.filter(f"fold = {fold}"))
        for path in paths
        for fold, training in trainings.items()
    )
    batches = batched(trials, _FITS_PER_EVALUATION)
    return [partial(run_trials, batch, _EVALUATION_COLUMNS) for batch in batches]


def _score_path_group(
    rows: DataFrame, trainings: Mapping[int, TrainingSet], paths: Sequence[BoostedPath]
) -> DataFrame:
    fold_scores = []
    for fold, fitted in zip(
        trainings, fit_path_group(list(trainings.values()), paths), strict=True
    ):
        validation_df = trainings[fold].encoder.encode(rows.filter(f"fold = {fold}"))
        scored_df = fitted.score(validation_df.select("fold", "label", "features"))
        fold_scores.append(scored_df.select("fold", *_EVALUATION_COLUMNS))
    return stage(union_all(fold_scores))


def _evaluate_candidates(
    spark: SparkSession,
    scoring_steps: Iterable[Callable[[], DataFrame]],
    num_folds: int,
    num_candidates: int,
) -> SearchResult:
    """Run the scoring steps sequentially and compute the AUC per candidate and fold."""
    fold_aucs: list[list[float | None]] = [
        [None] * num_folds for _ in range(num_candidates)
    ]
    for step in scoring_steps:
        with scratch_scope(spark):
            for metrics in binary_metrics(step(), ["candidate", "fold"]).collect():
                fold_aucs[metrics.candidate][metrics.fold] = metrics.auc
    return SearchResult(fold_aucs)
