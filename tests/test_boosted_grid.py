"""Tests for boosted trees trained with shared data passes against separate Spark ML fits."""

import uuid
from dataclasses import replace

import pytest
from pyspark.errors import IllegalArgumentException

from wardsignal.models import boosted_grid
from wardsignal.models.boosted_grid import fit_path_group, group_paths
from wardsignal.models.encoding import training_set
from wardsignal.models.experiments import build_boosted_paths, search_boosted_trees
from wardsignal.models.families import BoostedTrees
from wardsignal.operators.metrics import binary_metrics
from wardsignal.sources.workspace import stage

FEATURES = ["smooth", "coarse", "rare", "flat", "gappy"]
SMALL_GBT = BoostedTrees(trees=3, learning_rate=0.3, min_leaf_rows=40)


@pytest.fixture(scope="module")
def rows(spark):
    """Generate synthetic rows with noisy labels, enough for each fold to train on several tasks."""
    features_df = spark.range(0, 24_000, 1, 2).selectExpr(
        *("string(id) AS anchor_id", "int(id % 2) AS fold", "randn(101) AS smooth"),
        *(
            "double(floor(rand(202) * 9) - 4) AS coarse",
            "double(rand(303) < 0.05) AS rare",
        ),
        *("7D AS flat", "if(rand(404) < 0.3, NULL, rand(505)) AS gappy"),
    )
    signal_expr = "smooth * coarse / 2 + smooth + 2 * rare + zeroifnull(gappy)"
    return stage(
        features_df.selectExpr("*", f"int({signal_expr} + randn(606) > 1) AS label")
    )


def probabilities(model, vectors_df):
    scored_df = model.score(vectors_df).select("candidate", "anchor_id", "probability")
    return {
        (candidate, anchor_id): value
        for candidate, anchor_id, value in scored_df.collect()
    }


def count_spark_jobs(spark, action):
    sc = spark.sparkContext

    def run_marker_job():
        job_group = uuid.uuid4().hex
        sc.setJobGroup(job_group, "measured")
        sc.parallelize([0], 1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sc.statusTracker().getJobIdsForGroup(job_group)[0]

    start_job_id = run_marker_job()
    action()
    return run_marker_job() - start_job_id


@pytest.mark.parametrize(
    "settings",
    [SMALL_GBT, replace(SMALL_GBT, subsample=1.0, max_bins=128, seed=5)],
    ids=["drawn", "whole"],
)
def test_grouped_fit_probabilities_match_separate_fits(rows, settings, monkeypatch):
    monkeypatch.setattr(boosted_grid, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosted_grid, "_MOST_COLLECTED_BYTES", 0)
    other_settings = replace(settings, trees=4, max_depth=4, learning_rate=0.1)
    paths = build_boosted_paths(
        {7: settings, 3: replace(settings, trees=1), 5: other_settings}
    )
    train_sets = [
        training_set(df, FEATURES) for df in (rows, rows.filter("fold = 0").limit(900))
    ]
    for train_set, grouped_fit in zip(
        train_sets, fit_path_group(train_sets, paths), strict=True
    ):
        vectors_df = train_set.encoder.encode(rows.filter("anchor_id LIKE '%11'"))
        expected = {}
        for path in paths:
            expected |= probabilities(path.fit(train_set), vectors_df)
        assert probabilities(grouped_fit, vectors_df) == pytest.approx(
            expected, abs=1e-8
        )


def test_grid_search_aucs_match_separate_fits(rows):
    candidates = [
        SMALL_GBT,
        replace(SMALL_GBT, split_features="sqrt"),
        replace(SMALL_GBT, subsample=0.5),
    ]
    search = search_boosted_trees(rows, 2, FEATURES, candidates)
    for fold in range(2):
        train_set = training_set(rows.filter(f"fold <> {fold}"), FEATURES)
        validation_df = train_set.encoder.encode(rows.filter(f"fold = {fold}"))
        for candidate, aucs in zip(candidates, search.fold_aucs, strict=True):
            expected_auc = (
                binary_metrics(candidate.fit(train_set).score(validation_df))
                .first()
                .auc
            )
            assert aucs[fold] == pytest.approx(expected_auc, abs=1e-9)


def test_additional_candidates_share_data_passes(spark, rows):
    def count_search_jobs(*rates):
        candidates = [replace(SMALL_GBT, learning_rate=rate) for rate in rates]
        return count_spark_jobs(
            spark, lambda: search_boosted_trees(rows, 2, FEATURES, candidates)
        )

    assert (
        count_search_jobs(0.1, 0.2, 0.3, 0.4)
        < count_search_jobs(0.1) + SMALL_GBT.trees * SMALL_GBT.max_depth
    )


def test_rejects_invalid_hyperparameters(spark):
    with pytest.raises(IllegalArgumentException, match="stepSize"):
        group_paths(build_boosted_paths({0: replace(SMALL_GBT, learning_rate=2.0)}))
