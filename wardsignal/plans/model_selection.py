"""Model selection experiments comparing model families and feature sets with the risk model.

All jobs use the risk model's dataset, train/test split and imputation. Results are written to
``scores`` and ``metrics`` under ``output``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import combinations, product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import (
    DEFAULT_STUDY,
    MEDICATION_FORMS,
    OBESITY_FORMS,
    Study,
    vital_columns,
)
from wardsignal.models.discriminant import LinearDiscriminant
from wardsignal.models.encoding import training_set
from wardsignal.models.experiments import Trial, map_concurrently, run_trials
from wardsignal.models.families import BoostedTrees, ModelFamily, Logistic, RandomForest
from wardsignal.models.risk_model import RiskModel
from wardsignal.models.svm import KernelSvm, LinearSvm
from wardsignal.operators import history
from wardsignal.operators.bootstrap import auc_differences, replicate_aucs
from wardsignal.operators.joins import union_all
from wardsignal.operators.metrics import binary_metrics
from wardsignal.operators.model_input import DEFAULT_SEED, model_rows, with_split
from wardsignal.plans.risk_model import RISK_MODEL_SETTINGS
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.records import open_records
from wardsignal.sources.sinks import (
    dataset_exists,
    read_dataset,
    store_parquet,
    write_report,
)
from wardsignal.sources.workspace import get_cache_dir, resolve_output_dir, stage

COMPARISON_BOOSTED_TREES = BoostedTrees(trees=100, learning_rate=0.1, min_leaf_rows=1)

# Model families to compare, each with its scaling options: scaled, unscaled or both.
CANDIDATE_MODELS = {
    "logistic": (Logistic(), (True, False)),
    "random_forest": (RandomForest(), (True, False)),
    "boosted_trees": (COMPARISON_BOOSTED_TREES, (True, False)),
    "linear_svm": (LinearSvm(), (True,)),
    "rbf_svm": (KernelSvm("rbf"), (True,)),
    "cubic_svm": (KernelSvm("cubic"), (True,)),
    "discriminant": (LinearDiscriminant(), (True,)),
}

_TEST_SCORE_COLUMNS = ("anchor_id", "label", "probability")


def model_comparison(
    spark: SparkSession,
    source: str,
    *,
    contenders: Mapping[str, tuple[ModelFamily, Sequence[bool]]] = CANDIDATE_MODELS,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Evaluate each model family on the same test set to select the risk model."""
    split_df = _build_train_test_split(spark, source, study)
    training_sets = {
        scaled: training_set(
            split_df.filter("NOT is_test"), study.model_features, scaled=scaled
        )
        for scaled in (True, False)
    }
    trials = [
        Trial(
            {"model": name, "scaled": scaled},
            family,
            training_sets[scaled],
            split_df.filter("is_test"),
        )
        for name, (family, scaling_options) in contenders.items()
        for scaled in scaling_options
    ]
    output_dir = output or get_cache_dir(
        spark, "model_comparison", str(source), contenders, study
    )
    scores_df = run_trials(trials, [*_TEST_SCORE_COLUMNS, "encntr_id"])
    return _write_scores_and_metrics(scores_df, ["model", "scaled"], output_dir).drop(
        "anchors", "cases"
    )


def bootstrap_auc_differences(
    spark: SparkSession,
    source: str,
    *,
    replicates: int = 1000,
    seed: int = DEFAULT_SEED,
    contenders: Mapping[str, tuple[ModelFamily, Sequence[bool]]] = CANDIDATE_MODELS,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Bootstrap 95% confidence intervals for each model pair's test AUCs and their difference.

    Resampling is done by stay because anchors within a stay are correlated. Reads the test
    probabilities that ``model_comparison`` wrote under ``output``, running it first if needed.
    """
    if replicates < 1:
        raise ValueError("replicates must be positive")
    output_dir = output or get_cache_dir(
        spark, "model_comparison", str(source), contenders, study
    )
    if not dataset_exists(spark, f"{output_dir}/scores"):
        model_comparison(
            spark, source, contenders=contenders, output=output_dir, study=study
        )
    model_keys = sorted(
        (name, scaled)
        for name, (_, scaling_options) in contenders.items()
        for scaled in scaling_options
    )
    indexed_models = [(index, *model_key) for index, model_key in enumerate(model_keys)]
    model_index_df = create_local_dataframe(
        spark, indexed_models, "model int, name string, scaled boolean"
    )
    scores_df = read_dataset(spark, f"{output_dir}/scores").withColumnRenamed(
        "model", "name"
    )
    aucs_df = replicate_aucs(
        scores_df.join(model_index_df, ["name", "scaled"]), replicates, seed
    )
    pairs_df = create_local_dataframe(
        spark,
        [(*a, *b) for a, b in combinations(indexed_models, 2)],
        "a int, model_a string, scaled_a boolean, b int, model_b string, scaled_b boolean",
    )
    return auc_differences(aucs_df, pairs_df).drop("a", "b")


def score_random_forests(
    spark: SparkSession,
    source: str,
    *,
    settings: Sequence[tuple[str, int]] = (
        ("gini", 10),
        ("entropy", 10),
        ("entropy", 100),
    ),
    min_leaf_rows: int = 1,
    max_rows: int = RandomForest.max_rows,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Predict probabilities for all rows with one random forest per (impurity, tree count) pair.

    Each forest is fitted on at most ``max_rows`` training rows.
    """
    row_limits = {"min_leaf_rows": min_leaf_rows, "max_rows": max_rows}
    param_grid = [
        {"impurity": impurity, "trees": num_trees} for impurity, num_trees in settings
    ]
    forests = [(params, RandomForest(**params, **row_limits)) for params in param_grid]
    output_dir = resolve_output_dir(spark, output, "random_forests")
    return _fit_and_score(
        spark, source, forests, ["probability"], output_dir, study, scaled=False
    )


def score_linear_svm(
    spark: SparkSession,
    source: str,
    *,
    c: float = 1.0,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute the margin and probability of every row with a linear SVM."""
    output_dir = resolve_output_dir(spark, output, "linear_svm")
    output_columns = ["margin", "probability"]
    return _fit_and_score(
        spark, source, [({}, LinearSvm(c))], output_columns, output_dir, study
    )


def score_kernel_svms(
    spark: SparkSession,
    source: str,
    *,
    settings: Sequence[tuple[str, float]] = (("rbf", 1), ("rbf", 100), ("cubic", 1)),
    landmarks: int = KernelSvm.landmarks,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute the margin and probability of every row with each kernel SVM.

    Models are fitted on all training rows, using ``landmarks`` of them to approximate the kernel.
    """
    svms = [
        ({"kernel": kernel, "c": c}, KernelSvm(kernel, c, landmarks))
        for kernel, c in settings
    ]
    output_dir = resolve_output_dir(spark, output, "kernel_svms")
    return _fit_and_score(
        spark, source, svms, ["margin", "probability"], output_dir, study
    )


def score_lda(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Score all rows using linear discriminant analysis, with and without shrinkage."""
    variants = [
        ({"variant": "plain"}, LinearDiscriminant()),
        ({"variant": "shrunk"}, LinearDiscriminant(shrink=True)),
    ]
    output_dir = resolve_output_dir(spark, output, "discriminants")
    return _fit_and_score(
        spark, source, variants, ["shrinkage", "probability"], output_dir, study
    )


def compute_logistic_coefficients(
    spark: SparkSession,
    source: str,
    *,
    c: float = 1.0,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Fit a logistic regression on all rows and return its standardized coefficients.

    A feature's coefficient is the change in the log odds of a rapid response team (RRT) call per
    standard deviation. Writes each row's margin and probability to ``scores`` and the solver's
    convergence status to ``fit``.
    """
    schema = "term string, coefficient double"
    input_df = stage(model_rows(open_records(spark, source), study))
    training = training_set(input_df, study.model_features, scaled=True)
    if not training.has_both_labels:
        return create_local_dataframe(spark, [], schema)
    family = Logistic(c, tolerance=1e-12)
    hyperplane, iterations = family.solve(training)

    output_dir = resolve_output_dir(spark, output, "logistic")
    store_parquet(
        hyperplane.fitted().score(training.vectors).drop("features"),
        f"{output_dir}/scores",
    )
    convergence_rows = [(iterations, iterations < family.max_iterations)]
    write_report(
        create_local_dataframe(
            spark, convergence_rows, "iterations int, converged boolean"
        ),
        f"{output_dir}/fit",
    )
    return create_local_dataframe(spark, hyperplane.terms(study.model_features), schema)


def evaluate_sparse_vitals(
    spark: SparkSession,
    source: str,
    *,
    vitals: Sequence[str] = ("co2", "gcs"),
    settings: BoostedTrees = RISK_MODEL_SETTINGS,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compare test AUC with and without each rarely charted vital, on rows where it is present."""
    split_df = _build_train_test_split(spark, source, study, *vital_columns(*vitals))
    subset_counts, trials = [], []
    for vital in vitals:
        subset_df = split_df.filter(f"{vital}_mean IS NOT NULL")
        *counts, num_split_label_pairs = subset_df.selectExpr(
            "count(*)",
            "count_if(label = 1)",
            "count_if(is_test)",
            "count(DISTINCT is_test, label)",
        ).first()
        subset_counts.append((vital, *counts))
        has_both_labels_per_split = num_split_label_pairs == 4
        if has_both_labels_per_split:
            for extra_features in ([], vital_columns(vital)):
                training = training_set(
                    subset_df.filter("NOT is_test"),
                    study.model_features + extra_features,
                )
                tags = {"vital": vital, "with_vital": bool(extra_features)}
                trials.append(
                    Trial(tags, settings, training, subset_df.filter("is_test"))
                )

    aucs = {}
    if trials:
        output_dir = resolve_output_dir(spark, output, "sparse_vitals")
        metrics_df = _write_scores_and_metrics(
            run_trials(trials, _TEST_SCORE_COLUMNS), ["vital", "with_vital"], output_dir
        )
        aucs = {(row.vital, row.with_vital): row.auc for row in metrics_df.collect()}
    return create_local_dataframe(
        spark,
        [
            (v, *counts, aucs.get((v, False)), aucs.get((v, True)))
            for v, *counts in subset_counts
        ],
        "vital string, anchors long, cases long, test_rows long,"
        " auc_without double, auc_with double",
    )


def compare_feature_variants(
    spark: SparkSession,
    source: str,
    *,
    settings: BoostedTrees = RISK_MODEL_SETTINGS,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Train and evaluate the risk model on each variant of the medication and obesity features.

    Each model is saved under ``models`` and can be used directly for scoring.
    """
    output_dir = resolve_output_dir(spark, output, "feature_variants")
    variant_keys = ["medications", "obesity"]
    variants_df = _build_variant_datasets(spark, source, study)

    def train_and_score_variant(variant: tuple[str, str]) -> DataFrame:
        medications, obesity = variant
        subset_df = variants_df.filter(
            f"medications = '{medications}' AND obesity = '{obesity}'"
        )
        variant_study = replace(study, medications=medications, obesity=obesity)
        model = RiskModel.train(subset_df, variant_study, settings)
        model.save(spark, f"{output_dir}/models/{medications}_{obesity}")
        return model.score(subset_df.filter("is_test")).select(
            *variant_keys, *_TEST_SCORE_COLUMNS
        )

    scores_df = union_all(
        map_concurrently(
            spark, train_and_score_variant, product(MEDICATION_FORMS, OBESITY_FORMS)
        )
    )
    is_medicated = " OR ".join(f"{group} > 0" for group in study.drug_groups)
    counts_df = variants_df.groupBy(*variant_keys).agg(
        F.expr("count_if(obese = 1) AS obese_anchors"),
        F.expr(f"count_if({is_medicated}) AS medicated_anchors"),
    )
    return counts_df.join(
        _write_scores_and_metrics(scores_df, variant_keys, output_dir).select(
            *variant_keys, "auc"
        ),
        variant_keys,
        "left",
    )


def _build_variant_datasets(
    spark: SparkSession, source: str, study: Study
) -> DataFrame:
    """Union the train/test datasets of all feature variants, computing the shared vitals once."""
    records = open_records(spark, source)
    study = replace(study, medications="count", obesity="charted")
    drug_counts_df = _build_train_test_split(
        spark, source, study, "timeend", "birth_dt_tm"
    )
    drug_flags_df = history.with_prior_drug_flags(
        drug_counts_df.drop(*study.drug_groups), records, study
    )
    charted_obesity_df = union_all(
        df.withColumn("medications", F.lit(variant))
        for variant, df in (("count", drug_counts_df), ("flag", drug_flags_df))
    )
    bmi_obesity_df = history.with_body_mass(charted_obesity_df, records, study).fillna(
        0, "obese"
    )
    return stage(
        union_all(
            df.select(*charted_obesity_df.columns).withColumn("obesity", F.lit(variant))
            for variant, df in (
                ("charted", charted_obesity_df),
                ("bmi", bmi_obesity_df),
            )
        )
    )


def _build_train_test_split(
    spark: SparkSession, source: str, study: Study, *more_columns: str
) -> DataFrame:
    return stage(
        with_split(model_rows(open_records(spark, source), study, *more_columns))
    )


def _fit_and_score(
    spark: SparkSession,
    source: str,
    families: Sequence[tuple[Mapping[str, Any], ModelFamily]],
    outputs: Sequence[str],
    folder: str,
    study: Study,
    *,
    scaled: bool = True,
) -> DataFrame:
    """Fit each tagged model family on the training set, score all rows and write test metrics."""
    split_df = _build_train_test_split(spark, source, study)
    training = training_set(
        split_df.filter("NOT is_test"), study.model_features, scaled=scaled
    )
    trials = [Trial(tags, family, training, split_df) for tags, family in families]
    scores_df = run_trials(trials, ["anchor_id", "label", "is_test", *outputs])
    scores_df = store_parquet(scores_df, f"{folder}/scores")
    write_report(
        binary_metrics(scores_df.filter("is_test"), list(trials[0].tags)),
        f"{folder}/metrics",
    )
    return scores_df


def _write_scores_and_metrics(
    test_scores_df: DataFrame, group_columns: Sequence[str], folder: str
) -> DataFrame:
    stored_scores_df = store_parquet(test_scores_df, f"{folder}/scores")
    return write_report(
        binary_metrics(stored_scores_df, group_columns), f"{folder}/metrics"
    )
