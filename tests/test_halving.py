"""Tests for successive halving hyperparameter search, including resuming an interrupted run."""

from collections import Counter

import pandas as pd
import pytest

from tests.comparing import pairwise_auc, get_file_mtimes, run_sql
from wardsignal.models import halving
from wardsignal.models.families import BoostedTrees
from wardsignal.models.risk_model import RiskModel
from wardsignal.plans import tuning
from wardsignal.plans.sql import load_sql_statement

PARAM_GRID = {"trees": (4, 2), "learning_rate": (0.3,), "max_depth": (1, 2)}


def test_round_count_uses_ceiling_division_by_three():
    assert [halving.count_rounds(size) for size in (1, 2, 3, 4, 9, 10, 576)] == [
        1,
        2,
        2,
        3,
        3,
        4,
        7,
    ]


def test_round_assignment_has_exact_sizes_and_ignores_row_order(spark, many_partitions):
    df = spark.range(300).selectExpr("string(id % 104) AS encntr_id")
    assignments = halving.assign_stays_to_rounds(df, 3, 0).collect()
    split_sizes = Counter(row[1:] for row in assignments)
    assert split_sizes == {
        (True, None): 20,
        (False, 1): 10,
        (False, 2): 18,
        (False, 3): 56,
    }
    assert set(
        halving.assign_stays_to_rounds(df.repartition(3), 3, 0).collect()
    ) == set(assignments)
    assert set(halving.assign_stays_to_rounds(df, 3, 1).collect()) != set(assignments)


def test_resumed_search_skips_completed_trials_and_matches_uninterrupted_run(
    spark, source, tmp_path, monkeypatch
):
    baseline = tuning.tune_by_successive_halving(
        spark, source, grid=PARAM_GRID
    ).collect()
    store_parquet = halving.store_parquet

    def store_with_injected_failure(df, path):
        if path.endswith("round_nbr=1/candidate=2"):
            raise OSError("stopped")
        return store_parquet(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(halving, "store_parquet", store_with_injected_failure)
        tuning.tune_by_successive_halving(
            spark, source, grid=PARAM_GRID, output=str(tmp_path)
        )
    mtimes_before = get_file_mtimes(tmp_path)
    assert len(list((tmp_path / "trials").glob("*/*"))) == 3
    results = tuning.tune_by_successive_halving(
        spark, source, grid=PARAM_GRID, output=str(tmp_path)
    ).collect()
    assert (
        results == baseline
        and mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    )

    assert [row[:2] for row in results] == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 1),
        (2, 2),
        (3, 1),
    ]
    assert results == sorted(
        results, key=lambda row: (row.round_nbr, -row.auc, row[2:8])
    )
    params = [row[2:8] for row in results]
    assert set(params[4:6]) == set(params[:2]) and params[6] == params[4]

    stays, trials = (pd.read_parquet(tmp_path / name) for name in ("stays", "trials"))
    _, split_rows = run_sql(source, load_sql_statement("train_test_split"))
    training_rows = [row for row in split_rows if not row[3]]
    assert sorted(stays.encntr_id) == sorted({row[1] for row in training_rows})
    validation_ids = {
        row[0]
        for row in training_rows
        if row[1] in set(stays[stays.validates].encntr_id)
    }
    by_trial = trials.groupby(["round_nbr", "trees", "max_depth"], observed=True)
    for row in results:
        trial_scores = by_trial.get_group((row.round_nbr, row.trees, row.max_depth))
        assert set(trial_scores.anchor_id) == validation_ids
        assert row.auc == pytest.approx(pairwise_auc(trial_scores.itertuples()))
        assert row.fit_stays == (stays.first_round <= row.round_nbr).sum()

    best_model = RiskModel.load(spark, str(tmp_path / "best"))
    assert (best_model.settings.trees, best_model.settings.max_depth) == (
        results[-1].trees,
        results[-1].max_depth,
    )
    assert best_model.train_rows == len(training_rows)


def test_best_candidate_matches_exhaustive_search(spark, tmp_path):
    # The label is a three-way feature interaction, which only the deepest trees can capture.
    features = [f"pmod(xxhash64(id, {i}), 1000) / 1000 AS x{i}" for i in range(3)]
    df = spark.range(1500).selectExpr(
        "string(id) anchor_id", "string(id) encntr_id", *features
    )
    df = df.selectExpr("*", "int(x0 > 0.2 AND x1 > 0.3 AND x2 > 0.25) AS label")
    df = df.join(halving.assign_stays_to_rounds(df, 2, 0), "encntr_id").checkpoint()
    candidates = [BoostedTrees(trees=1, max_depth=depth) for depth in (1, 2, 3)]

    def run_search(df, estimators, name):
        return halving.successive_halving(
            df, ["x0", "x1", "x2"], estimators, str(tmp_path / name)
        )[-1]

    single_round_df = df.withColumn("first_round", df.first_round * 0 + 1)
    exhaustive_trials = [
        run_search(single_round_df, [candidate], f"depth{candidate.max_depth}")
        for candidate in candidates
    ]
    assert (
        run_search(df, candidates, "halving")[2:]
        == max(exhaustive_trials, key=lambda trial: trial.auc)[2:]
    )


def test_empty_source_ranks_candidates_by_hyperparameter_values(spark, empty_source):
    results = tuning.tune_by_successive_halving(
        spark, empty_source, grid={"max_depth": (4, 3)}
    ).collect()
    assert [(*row[:2], row.max_depth, *row[-2:]) for row in results] == [
        *((1, 1, 3, 0, None), (1, 2, 4, 0, None)),
        (2, 1, 3, 0, None),
    ]
