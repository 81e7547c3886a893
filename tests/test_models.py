"""Tests for model families against NumPy reference solutions and held-out data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.comparing import pairwise_auc
from tests.solvers import hinge_lower_bound, hinge_objective, solve_logistic_regression
from wardsignal.models.discriminant import LinearDiscriminant
from wardsignal.models.encoding import training_set
from wardsignal.models.experiments import (
    SearchResult,
    Trial,
    run_trials,
    search_penalties,
)
from wardsignal.models.families import (
    BoostedPath,
    BoostedTrees,
    ConvergenceError,
    Logistic,
    RandomForest,
)
from wardsignal.models.logistic_path import LogisticPath
from wardsignal.models.svm import KernelSvm, LinearSvm, kernel_features, get_kernel
from wardsignal.sources.literals import create_local_dataframe

FEATURES = ["a", "b", "c", "flat"]


def make_training_df(spark, x, labels):
    rows = [
        (f"{i:04d}", i % 3, label, *row)
        for i, (label, row) in enumerate(zip(labels, x))
    ]
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return create_local_dataframe(
        spark, rows, f"anchor_id string, fold int, label int, {feature_schema}"
    )


@pytest.fixture(scope="module")
def linear():
    """Return correlated features of different scales, plus a constant feature, and noisy labels."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3)) @ [[1, 0.5, 0], [0, 1, 2], [0, 0, 5]]
    labels = (x @ [1, -1, 0.1] + rng.normal(size=300) > 0.5).astype(int)
    return np.column_stack([x, np.full(300, 7.0)]), labels


def fit_and_score(family, training):
    return family.fit(training).score(training.vectors).orderBy("anchor_id").toPandas()


def test_imputation_and_scaling_use_only_training_statistics(spark):
    train_df = make_training_df(spark, [[1, None, None, 7], [3, 4, None, 7]], [0, 1])
    test_df = make_training_df(spark, [[None] * 4, [5, 6, 7, 8]], [0, 1]).select(
        *FEATURES[::-1]
    )

    def encode_test_rows(scaled):
        encoder = training_set(train_df, FEATURES, scaled=scaled).encoder
        return [list(row.features) for row in encoder.encode(test_df).collect()]

    assert encode_test_rows(False) == [[2, 4, 0, 7], [5, 6, 7, 8]]
    assert encode_test_rows(True) == [[0, 0, 0, 0], [3, 0, 0, 0]]


@pytest.mark.parametrize("c", [0.001, 1.0])
def test_logistic_regression_converges_to_optimum(spark, linear, c):
    model = (
        Logistic(c).fit(training_set(make_training_df(spark, *linear), FEATURES)).model
    )
    coefficients = [*model.weights, model.intercept]
    assert coefficients == pytest.approx(
        solve_logistic_regression(*linear, c), rel=1e-3, abs=1e-5
    )


def test_regularization_path_converges_to_optimum_for_each_penalty(spark, linear):
    x, labels = linear
    penalties = [1e-4, 1.0, 1e4]
    scores = fit_and_score(
        LogisticPath(penalties),
        training_set(make_training_df(spark, *linear), FEATURES),
    )
    for index, c in enumerate(penalties):
        *weights, intercept = solve_logistic_regression(x, labels, c)
        margins = scores.margin[scores.candidate == index]
        assert list(margins) == pytest.approx(x @ weights + intercept, abs=1e-4)


@pytest.mark.parametrize("separable", [False, True])
def test_linear_svm_is_near_optimal_with_monotonic_probabilities(
    spark, linear, separable
):
    x, labels = linear
    labels = (x[:, 0] > x[:, 1]).astype(int) if separable else labels
    training = training_set(make_training_df(spark, x, labels), FEATURES)
    repartitioned_df = training.vectors.repartition(3).checkpoint()
    fitted = LinearSvm().fit(replace(training, vectors=repartitioned_df))
    assert hinge_objective(x, labels, *fitted.model) <= 1.01 * hinge_lower_bound(
        x, labels
    )
    scores = (
        fitted.score(training.vectors)
        .orderBy("margin")
        .select("probability")
        .toPandas()
    )
    assert scores.probability.is_monotonic_increasing
    assert scores.probability.mean() == pytest.approx(labels.mean(), abs=0.01)


@pytest.mark.parametrize("shrink", [False, True])
def test_linear_discriminant_matches_gaussian_posterior(spark, linear, shrink):
    x, labels = linear[0][:, :3], linear[1]
    means = np.array([x[labels == label].mean(axis=0) for label in (0, 1)])
    residuals = x - means[labels]
    covariance = residuals.T @ residuals / len(x)
    standardized = residuals / residuals.std(axis=0)
    correlation = np.corrcoef(standardized.T)
    sampling_variance = (
        sum(((np.outer(row, row) - correlation) ** 2).sum() for row in standardized)
        / len(x) ** 2
    )
    shrinkage = (
        sampling_variance / ((correlation - np.eye(3)) ** 2).sum() if shrink else 0
    )
    precision = np.linalg.inv(
        (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance))
    )
    densities = [
        (labels == label).mean()
        * np.exp(-((x - mean) @ precision * (x - mean)).sum(axis=1) / 2)
        for label, mean in enumerate(means)
    ]

    training = training_set(make_training_df(spark, *linear), FEATURES, scaled=True)
    scores = fit_and_score(LinearDiscriminant(shrink), training)
    assert list(scores.shrinkage) == pytest.approx([shrinkage] * len(x))
    assert list(scores.probability) == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize("name", ["rbf", "cubic"])
def test_kernel_features_reproduce_kernel_matrix_on_landmarks(spark, linear, name):
    x = linear[0][:30] / 5
    vectors_df = training_set(
        make_training_df(spark, x, [0] * 30), FEATURES
    ).vectors.orderBy("anchor_id")
    embedding_col = vector_to_array(kernel_features(get_kernel(name), x))
    embeddings = np.array(
        [row[0] for row in vectors_df.select(embedding_col).collect()]
    )
    squared_distances = ((x[:, None] - x) ** 2).sum(axis=2)
    kernel = np.exp(-squared_distances / 4) if name == "rbf" else (x @ x.T / 4) ** 3
    assert embeddings @ embeddings.T == pytest.approx(kernel, abs=1e-6)


def test_nonlinear_models_outperform_logistic_regression_on_nonlinear_data(spark):
    x = np.random.default_rng(1).normal(size=(900, 4))
    df = make_training_df(
        spark, x, (x[:, 0] * (x[:, 1] ** 2 - x[:, 2] ** 2) > 0).astype(int)
    )
    training = training_set(df.where("fold > 0"), FEATURES, scaled=True)
    families = {
        "line": Logistic(),
        "rbf": KernelSvm("rbf", 100, landmarks=100),
        "cubic": KernelSvm("cubic", landmarks=100),
        "forest": RandomForest(30, "entropy"),
    }
    trials = [
        Trial({"name": n}, f, training, df.where("fold = 0"))
        for n, f in families.items()
    ]
    scores = run_trials(trials, ["label", "probability"]).collect()
    aucs = {
        name: pairwise_auc(row for row in scores if row.name == name)
        for name in families
    }
    assert aucs.pop("line") < 0.6
    assert min(aucs.values()) > 0.8, aucs


@pytest.mark.parametrize("label", [0, 1])
def test_all_model_families_handle_single_class_data(spark, linear, label):
    df = make_training_df(spark, linear[0][:12], [label] * 12)
    training = training_set(df, FEATURES, scaled=True)
    families = [Logistic(), LinearSvm(), KernelSvm(), LinearDiscriminant()]
    families += [RandomForest(), BoostedTrees(trees=2)]
    trials = [Trial({}, family, training, df) for family in families]
    assert {round(row[0]) for row in run_trials(trials, ["probability"]).collect()} == {
        label
    }


def test_boosted_trees_are_deterministic_across_row_order_and_partitioning(
    spark, linear
):
    df = make_training_df(spark, *linear)
    original_scores, shuffled_scores = (
        list(
            fit_and_score(
                BoostedTrees(trees=3), training_set(input_df, FEATURES)
            ).probability
        )
        for input_df in (df, df.orderBy(F.desc("a")).repartition(5))
    )
    assert original_scores == shuffled_scores


def test_truncated_boosted_model_matches_fit_with_fewer_trees(spark, linear):
    training = training_set(make_training_df(spark, *linear), FEATURES)
    candidates = {trees: BoostedTrees(trees, split_features="sqrt") for trees in (2, 5)}
    path_scores = fit_and_score(BoostedPath(candidates), training)
    for key, candidate in candidates.items():
        standalone_scores = fit_and_score(candidate, training)
        assert list(path_scores.probability[path_scores.candidate == key]) == list(
            standalone_scores.probability
        )


def test_cross_validation_matches_per_fold_reference_fits(spark, linear):
    x, labels = linear
    penalties = [0.0001, 10.0]
    search = search_penalties(make_training_df(spark, *linear), 3, FEATURES, penalties)
    for c, fold_aucs in zip(penalties, search.fold_aucs, strict=True):
        for fold in range(3):
            is_held_out = np.arange(len(x)) % 3 == fold
            margins = (
                x[is_held_out]
                @ solve_logistic_regression(x[~is_held_out], labels[~is_held_out], c)[
                    :-1
                ]
            )
            is_concordant = (
                np.subtract.outer(
                    margins[labels[is_held_out] == 1], margins[labels[is_held_out] == 0]
                )
                > 0
            )
            assert fold_aucs[fold] == pytest.approx(is_concordant.mean(), abs=0.002)
    assert search.best == 1


def test_best_candidate_is_first_with_highest_mean_auc():
    search = SearchResult([[None, None], [0.5, 0.7], [None, 0.8], [0.8, 0.8]])
    assert (search.mean_aucs, search.best) == ([None, 0.6, 0.8, 0.8], 2)
    assert SearchResult([[None], [None]]).best == 0


@pytest.mark.parametrize(
    "family",
    [
        LinearSvm(max_passes=2),
        LogisticPath([0.1, 10], max_passes=2),
        Logistic(max_iterations=2),
    ],
)
def test_fit_raises_when_not_converged(spark, linear, family):
    with pytest.raises(ConvergenceError):
        family.fit(training_set(make_training_df(spark, *linear), FEATURES))


def test_random_forest_grows_pure_leaves_from_capped_sample_and_scores_all_rows(
    spark, linear
):
    training = training_set(make_training_df(spark, *linear), FEATURES[:3])
    fitted = RandomForest(trees=3, max_rows=120).fit(training)
    assert fitted.score(training.vectors).count() == training.size
    for tree in fitted.model.trees:
        predictions = tree.setLeafCol("leaf").transform(training.vectors).collect()
        class_counts = np.array(
            list(
                {row.leaf: row.rawPrediction.toArray() for row in predictions}.values()
            )
        )
        assert (class_counts.min(axis=1) == 0).all() and 80 < class_counts.sum() < 160
