"""Feature importance and partial dependence for the risk model."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.models.risk_model import RiskModel
from wardsignal.models.sums import sum_over_rows
from wardsignal.operators.statistics import quantile, rank_values, to_long

# Approximate number of (row, leaf bound) pairs a task checks at a time. Each result takes one bit.
_BOUND_CHECKS_PER_BATCH = 8_000_000


class LeafBounds(NamedTuple):
    """The decision path to every leaf in the ensemble, as bounds ``lower < x[feature] <= upper``.

    The first three arrays have one row per leaf and one column per feature on its path. Unused
    columns are padded with infinite bounds.
    """

    feature: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    log_odds: np.ndarray


class PartialDependencePoint(NamedTuple):
    """The mean log odds with the target features fixed at one grid point."""

    features: tuple[str, ...]
    indexes: tuple[int, ...]
    values: tuple[float, ...]
    mean_log_odds: float


def rank_feature_importances(model: RiskModel) -> list[tuple[str, float]]:
    """Return the normalized impurity-based feature importances in descending order."""
    importances = zip(
        model.features, model.trees.featureImportances.toArray(), strict=True
    )
    return sorted(importances, key=lambda item: (-item[1], item[0]))


def build_feature_grids(
    rows: DataFrame, features: Sequence[str], points: int
) -> dict[str, list[float]]:
    """Build an evenly spaced grid from the 5th to the 95th percentile of each feature.

    Features with fewer than ``points`` distinct values use those values instead.
    """
    long_df = to_long(rows, features).dropna().withColumn("value", F.round("value", 9))
    ranked_df = rank_values(long_df, "value", ["feature"], {"n": F.lit(True)})
    stats_df = ranked_df.groupBy("feature").agg(
        F.count("*"), quantile("n", 0.05), quantile("n", 0.95)
    )
    grids = {
        feature: np.linspace(low, high, points).tolist()
        for feature, distinct_count, low, high in stats_df.collect()
        if distinct_count >= points
    }
    low_cardinality = ranked_df.filter(~F.col("feature").isin(list(grids))).groupBy(
        "feature"
    )
    grids.update(low_cardinality.agg(F.sort_array(F.collect_list("value"))).collect())
    return {feature: grids.get(feature, []) for feature in features}


def read_leaves(spark: SparkSession, folder: str, model: RiskModel) -> LeafBounds:
    """Read the leaf bounds from the node table that Spark ML saved for the model in ``folder``."""
    nodes = {
        (node.treeID, node.id): node
        for node in model.saved_nodes(spark, folder).collect()
    }

    def iter_leaves(
        tree_id: int, node_id: int, bounds: dict
    ) -> Iterator[tuple[tuple, float]]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            yield tuple(
                (feature, *interval) for feature, interval in bounds.items()
            ), node.prediction
            return
        feature = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        lower, upper = bounds.get(feature, (-np.inf, np.inf))
        yield from iter_leaves(
            tree_id, node.leftChild, bounds | {feature: (lower, min(upper, threshold))}
        )
        yield from iter_leaves(
            tree_id, node.rightChild, bounds | {feature: (max(lower, threshold), upper)}
        )

    # The weighted sum of Spark's boosted tree predictions is half the log odds, so double it.
    leaves = [
        (bounds, 2 * weight * prediction)
        for tree_id, weight in enumerate(model.trees.treeWeights)
        for bounds, prediction in iter_leaves(tree_id, 0, {})
    ]
    max_bounds = max(1, *(len(bounds) for bounds, _ in leaves))
    padding = ((0, -np.inf, np.inf),)
    padded = np.array(
        [bounds + padding * (max_bounds - len(bounds)) for bounds, _ in leaves]
    )
    log_odds = np.array([value for _, value in leaves])
    return LeafBounds(
        padded[..., 0].astype(int), padded[..., 1], padded[..., 2], log_odds
    )


def partial_dependence(
    model: RiskModel,
    leaves: LeafBounds,
    rows: DataFrame,
    targets: Sequence[tuple[str, ...]],
    grids: Mapping[str, Sequence[float]],
) -> Iterator[PartialDependencePoint]:
    """Compute the partial dependence (Friedman 2001) on each feature tuple over all ``rows``.

    Scoring every row at every grid point would multiply the row count by thousands. However, the
    log odds are a sum over leaves, and a row reaches a leaf if and only if the fixed target values
    satisfy their bounds and the row satisfies the remaining ones. A single pass to compute the
    fraction of rows within those remaining bounds therefore gives the exact result for any grid.
    """
    feature_names = model.features
    target_masks = [
        np.isin(leaves.feature, [feature_names.index(name) for name in target])
        for target in targets
    ]
    coverages = _compute_leaf_coverage(
        rows, model.filled_values(), leaves, np.array(target_masks)
    )
    for target, is_target, coverage in zip(
        targets, target_masks, coverages, strict=True
    ):
        point = np.zeros(len(feature_names))
        for grid_entries in product(*(enumerate(grids[name]) for name in target)):
            indexes, grid_values = zip(*grid_entries, strict=True)
            point[[feature_names.index(name) for name in target]] = grid_values
            path_values = point[leaves.feature]
            is_reachable = (
                ~is_target
                | ((leaves.lower < path_values) & (path_values <= leaves.upper))
            ).all(axis=1)
            yield PartialDependencePoint(
                target,
                indexes,
                grid_values,
                float((is_reachable * coverage) @ leaves.log_odds),
            )


def _compute_leaf_coverage(
    rows: DataFrame, values: Column, leaves: LeafBounds, target_masks: np.ndarray
) -> np.ndarray:
    """Compute, per target and leaf, the fraction of rows within all non-target feature bounds."""
    feature, lower, upper, _ = leaves
    bound_bits = 1 << np.arange(feature.shape[1])
    # Most targets are not on a given leaf's path, so deduplicate the (leaf, bitmask) checks.
    checks = np.stack(
        np.broadcast_arrays(np.arange(len(feature)), ~target_masks @ bound_bits),
        axis=-1,
    )
    unique_checks, check_idx = np.unique(
        checks.reshape(-1, 2), axis=0, return_inverse=True
    )
    leaf_idx, required_bits = unique_checks.T
    chunk_size = max(1, _BOUND_CHECKS_PER_BATCH // feature.size)
    # Features have few distinct split thresholds, so compare each row once per split, not per leaf.
    bounds = np.stack(np.broadcast_arrays(feature, np.array([lower, upper])), axis=-1)
    splits, split_idx = np.unique(bounds.reshape(-1, 2), axis=0, return_inverse=True)
    split_features = splits[:, 0].astype(int)
    thresholds = splits[:, 1:]
    lower_idx, upper_idx = split_idx.reshape(2, *feature.shape)

    def count_matches(batch: np.ndarray) -> np.ndarray:
        match_counts = np.full(len(leaf_idx), float(len(batch)))
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size].T[split_features]
            out_of_bounds = (
                np.packbits(chunk <= thresholds, 1)[lower_idx]
                | np.packbits(chunk > thresholds, 1)[upper_idx]
            )
            unmatched = np.zeros((len(leaf_idx), out_of_bounds.shape[2]), np.uint8)
            for bound_idx, bit in enumerate(bound_bits):
                is_required = required_bits & bit > 0
                unmatched[is_required] |= out_of_bounds[
                    leaf_idx[is_required], bound_idx
                ]
            match_counts -= np.bitwise_count(unmatched).sum(axis=1)
        return np.append(match_counts, len(batch))

    counts = sum_over_rows(rows, values, count_matches)
    return (counts[check_idx] / counts[-1]).reshape(target_masks.shape[:2])
