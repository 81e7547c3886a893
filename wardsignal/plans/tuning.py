"""Hyperparameter tuning by AUC on held-out stays.

Under ``output``, each search writes the fold or round assignment of every stay, the score of every
candidate, and the best candidate refitted on all rows used in the search.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.models.encoding import training_set
from wardsignal.models.experiments import (
    SearchResult,
    search_boosted_trees,
    search_penalties,
)
from wardsignal.models.families import BoostedTrees
from wardsignal.models.halving import (
    assign_stays_to_rounds,
    count_rounds,
    successive_halving,
)
from wardsignal.models.logistic_path import LogisticPath
from wardsignal.models.risk_model import RiskModel
from wardsignal.operators.model_input import (
    DEFAULT_SEED,
    model_rows,
    with_folds,
    with_split,
)
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.outputs import claim_output_dir
from wardsignal.sources.records import open_records
from wardsignal.sources.sinks import (
    dataset_exists,
    read_dataset,
    store_parquet,
    write_report,
)
from wardsignal.sources.workspace import resolve_output_dir, stage

# Ten values of c, evenly spaced on a log scale from 0.0001 to 10,000.
PENALTIES = tuple(10 ** (-4 + 8 * step / 9) for step in range(10))

# Full boosted-tree parameter grid: 576 combinations.
FULL_GRID = {
    "trees": (100, 200, 300),
    "learning_rate": (0.01, 0.05, 0.1, 0.2),
    "max_depth": (3, 4, 5, 6),
    "min_leaf_rows": (1, 2),
    "subsample": (0.75, 0.85, 1.0),
    "split_features": ("all", "sqrt"),
}

# Reduced grid for routine grid searches: 4 combinations.
SHORT_GRID = {"trees": (100,), "learning_rate": (0.05, 0.1), "max_depth": (3, 4)}

# Reduced grid for routine successive-halving searches: 9 combinations.
HALVING_GRID = {
    "trees": (100,),
    "learning_rate": (0.05, 0.1, 0.2),
    "max_depth": (3, 4, 5),
}

_GRID_SCHEMA = (
    "trees int, learning_rate double, max_depth int, min_leaf_rows int, subsample double,"
    " split_features string"
)


def tune_logistic_penalty(
    spark: SparkSession,
    source: str,
    *,
    penalties: Sequence[float] = PENALTIES,
    folds: int = 5,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Cross-validate logistic regression on the unscaled features for each value of c."""
    output_dir = resolve_output_dir(spark, output, "penalty_search")
    train_df = stage(with_folds(model_rows(open_records(spark, source), study), folds))
    result = search_penalties(train_df, folds, study.model_features, penalties)

    train_set = training_set(train_df, study.model_features)
    if train_set.has_both_labels:
        [best_model] = LogisticPath([penalties[result.best]]).solve(train_set)
        terms = best_model.terms(study.model_features)
        coefficients_df = create_local_dataframe(
            spark, terms, "term string, coefficient double"
        )
        write_report(coefficients_df, f"{output_dir}/best")
    param_rows = list(enumerate(penalties))
    return _write_search_results(
        train_df, result, param_rows, "candidate int, c double", output_dir
    )


def tune_boosted_trees(
    spark: SparkSession,
    source: str,
    *,
    grid: Mapping[str, Sequence] = FULL_GRID,
    folds: int = 5,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run a cross-validated grid search on the risk model's training split and save the best model.

    Parameters omitted from ``grid`` keep the risk model's defaults.
    """
    output_dir = resolve_output_dir(spark, output, "grid_search")
    split_df = with_split(model_rows(open_records(spark, source), study))
    train_df = stage(with_folds(split_df.filter("NOT is_test"), folds))
    candidates = _expand_param_grid(grid)
    result = search_boosted_trees(train_df, folds, study.model_features, candidates)

    RiskModel.train(train_df, study, candidates[result.best]).save(
        spark, f"{output_dir}/best"
    )
    return _write_search_results(
        train_df,
        result,
        list(map(_get_param_values, candidates)),
        _GRID_SCHEMA,
        output_dir,
    )


def run_default_grid_search(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run ``tune_boosted_trees`` over two learning rates and two depths."""
    return tune_boosted_trees(
        spark, source, grid=SHORT_GRID, output=output, study=study
    )


def tune_by_successive_halving(
    spark: SparkSession,
    source: str,
    *,
    grid: Mapping[str, Sequence] = FULL_GRID,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Search ``grid`` by successive halving, training fewer candidates on more stays each round.

    Writes ``stays`` (role assignments), ``rows`` (search input), ``trials`` (with validation
    probabilities) and the ``best`` model under ``output``. A rerun with the same ``output`` resumes
    from the saved rows and skips completed trials.
    """
    output_dir = resolve_output_dir(spark, output, "halving_search")
    candidates = _expand_param_grid(grid)
    claim_output_dir(
        spark, output_dir, "halving_search", str(source), candidates, seed, study
    )
    if not dataset_exists(spark, f"{output_dir}/rows"):
        split_df = with_split(model_rows(open_records(spark, source), study))
        train_df = stage(split_df.filter("NOT is_test").drop("is_test"))
        assignments_df = assign_stays_to_rounds(
            train_df, count_rounds(len(candidates)), seed
        )
        stays_df = store_parquet(assignments_df, f"{output_dir}/stays")
        store_parquet(train_df.join(stays_df, "encntr_id"), f"{output_dir}/rows")
    search_df = read_dataset(spark, f"{output_dir}/rows")
    model_path = f"{output_dir}/best"

    def refit(best_params: BoostedTrees) -> None:
        is_up_to_date = (
            RiskModel.is_saved(spark, model_path)
            and RiskModel.load(spark, model_path).settings == best_params
        )
        if not is_up_to_date and not search_df.isEmpty():
            RiskModel.train(search_df, study, best_params).save(spark, model_path)

    trials_dir = f"{output_dir}/trials"
    trials = successive_halving(
        search_df, study.model_features, candidates, trials_dir, refit
    )
    trial_rows = [
        (*trial[:2], *_get_param_values(trial.settings), *trial[3:]) for trial in trials
    ]
    schema = f"round_nbr int, position int, {_GRID_SCHEMA}, fit_stays long, auc double"
    return create_local_dataframe(spark, trial_rows, schema)


def run_default_halving_search(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run ``tune_by_successive_halving`` over three learning rates and three depths."""
    return tune_by_successive_halving(
        spark, source, grid=HALVING_GRID, output=output, study=study
    )


def _expand_param_grid(grid: Mapping[str, Sequence]) -> list[BoostedTrees]:
    combinations = dict.fromkeys(product(*grid.values()))
    if not combinations:
        raise ValueError("every setting in the grid needs at least one value")
    return [
        BoostedTrees(**dict(zip(grid, values, strict=True))) for values in combinations
    ]


def _get_param_values(settings: BoostedTrees) -> tuple:
    return tuple(getattr(settings, name) for name in FULL_GRID)


def _write_search_results(
    rows: DataFrame,
    result: SearchResult,
    settings: Sequence[tuple],
    columns: str,
    folder: str,
) -> DataFrame:
    """Write fold assignments and per-fold AUCs, and return one summary row per candidate."""
    spark = rows.sparkSession
    store_parquet(rows.select("encntr_id", "fold").distinct(), f"{folder}/stay_folds")
    fold_rows = [
        (*params, fold, auc)
        for params, aucs in zip(settings, result.fold_aucs, strict=True)
        for fold, auc in enumerate(aucs)
    ]
    fold_aucs_df = create_local_dataframe(
        spark, fold_rows, f"{columns}, fold int, auc double"
    )
    write_report(fold_aucs_df, f"{folder}/fold_aucs")
    best_index = result.best
    mean_aucs = result.mean_aucs
    summary_rows = [
        (*params, mean_aucs[i], i == best_index) for i, params in enumerate(settings)
    ]
    return create_local_dataframe(
        spark, summary_rows, f"{columns}, mean_auc double, is_best boolean"
    )
