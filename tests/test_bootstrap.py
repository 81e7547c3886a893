"""Tests for AUC confidence intervals from a cluster bootstrap over stays."""

import math
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows, get_file_mtimes
from wardsignal.models.discriminant import LinearDiscriminant
from wardsignal.models.families import BoostedTrees
from wardsignal.plans import model_selection
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.sinks import store_parquet

SCORES_SCHEMA = (
    "model string, scaled boolean, encntr_id string, label int, probability double"
)
MODELS = [("flat", True), ("sharp", False), ("sharp", True)]
CANDIDATE_MODELS = {"sharp": (None, (True, False)), "flat": (None, (True,))}


def collect_auc_differences(spark, rows, output_dir, **options):
    store_parquet(
        create_local_dataframe(spark, rows, SCORES_SCHEMA), f"{output_dir}/scores"
    )
    options |= {"contenders": CANDIDATE_MODELS, "output": str(output_dir)}
    return model_selection.bootstrap_auc_differences(
        spark, "unread", **options
    ).collect()


def test_skips_single_class_replicates(spark, tmp_path):
    rows = [
        (*model, str(label), label, float(label))
        for model in MODELS
        for label in (0, 1)
    ]
    assert {row[4:] for row in collect_auc_differences(spark, rows, tmp_path)} == {
        (*[1] * 6, 0, 0, 0, False)
    }


@pytest.mark.parametrize("rows", [[], [(*model, "1", 1, 0.5) for model in MODELS]])
def test_returns_pairs_with_null_metrics_when_class_is_missing(spark, tmp_path, rows):
    expected = [(*a, *b, *[None] * 10) for a, b in combinations(MODELS, 2)]
    assert_same_rows(collect_auc_differences(spark, rows, tmp_path), expected)


def test_job_computes_scores_once_and_matches_saved_metrics(spark, source, tmp_path):
    stump = BoostedTrees(trees=1, max_depth=1)
    candidates = {"stump": (stump, (False,)), "lda": (LinearDiscriminant(), (True,))}
    options = {"contenders": candidates, "output": str(tmp_path)}
    [pair] = model_selection.bootstrap_auc_differences(
        spark, source, **options
    ).collect()
    auc_by_model = dict(
        spark.read.parquet(str(tmp_path / "metrics")).select("model", "auc").collect()
    )
    assert (pair.auc_a, pair.auc_b) == pytest.approx(
        (auc_by_model["lda"], auc_by_model["stump"])
    )
    assert pair.difference_low < pair.difference < pair.difference_high
    mtimes_before = get_file_mtimes(tmp_path)
    assert model_selection.bootstrap_auc_differences(
        spark, source, **options
    ).collect() == [pair]
    assert get_file_mtimes(tmp_path) == mtimes_before
