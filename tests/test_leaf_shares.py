"""Tests for the leaf coverage (fraction of rows per leaf) used in partial dependence."""

import tracemalloc

import numpy as np

from wardsignal.models import explain


def test_leaf_coverage_is_exact_with_bounded_memory(monkeypatch):
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 6, (2003, 5)).astype(float)
    feature_indices = rng.integers(0, 5, (600, 3))
    lower, upper = (
        rng.choice(thresholds, feature_indices.shape)
        for thresholds in ([-np.inf, 0, 2], [3, 4, np.inf])
    )
    target_masks = np.array([feature_indices == target for target in range(5)])
    monkeypatch.setattr(
        explain, "sum_over_rows", lambda rows, _, aggregate_fn: aggregate_fn(rows)
    )

    tracemalloc.start()
    leaves = explain.LeafBounds(feature_indices, lower, upper, np.ones(600))
    coverage = explain._compute_leaf_coverage(rows, None, leaves, target_masks)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    in_bounds = (lower < rows[:, feature_indices]) & (rows[:, feature_indices] <= upper)
    assert np.array_equal(
        coverage, [(in_bounds | mask).all(axis=2).mean(axis=0) for mask in target_masks]
    )
    assert peak_bytes < 5e6
