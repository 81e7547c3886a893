"""Exact Shapley (SHAP) values that explain the risk model's score for each row.

The value of a feature coalition is the row's log odds with all other features at their baseline
(imputation) values, which is a sum over the trees' leaves. Among the features on a leaf's path,
suppose ``a`` are within bounds only at the row's value and ``b`` only at the baseline. The leaf is
reached by coalitions that include all of the former and none of the latter, and this game's Shapley
values have a closed form (Lundberg et al., 2020). Each row therefore needs one evaluation per leaf
instead of one per coalition.
"""

from __future__ import annotations

from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.functions.sql_text import double_sql, text_sql
from wardsignal.models.explain import LeafBounds
from wardsignal.models.risk_model import RiskModel
from wardsignal.models.sums import map_over_rows

# Approximate number of (row, leaf bound) pairs a task checks at a time.
_BOUND_CHECKS_PER_BATCH = 250_000


def with_shap_values(
    rows: DataFrame, model: RiskModel, leaves: LeafBounds
) -> DataFrame:
    """Explode each row into one per ``feature``, with its ``feature_value`` and ``contribution``.

    ``base_log_odds`` and a row's contributions sum to its log odds. ``position`` ranks them by
    descending magnitude, then by feature name. Rows are processed independently, with no shuffle.
    """
    baseline = np.array([model.fills[name] for name in model.features])
    feature, lower, upper = (np.ascontiguousarray(bounds.T) for bounds in leaves[:3])
    log_odds = leaves.log_odds
    baseline_in_bounds = (lower < baseline[feature]) & (baseline[feature] <= upper)
    sizes = range(len(feature) + 1)
    # Probability that a random permutation puts a given feature last of `a` and before `b` others.
    shapley_weights = np.array(
        [[a and 1 / (a * comb(a + b, a)) for b in sizes] for a in sizes]
    )
    chunk_size = max(1, _BOUND_CHECKS_PER_BATCH // feature.size)

    def compute_shap(values: np.ndarray) -> np.ndarray:
        path_values = values.take(feature, axis=1)
        in_bounds = (lower < path_values) & (path_values <= upper)
        row_idx, leaf_idx = np.nonzero((in_bounds | baseline_in_bounds).all(axis=1))
        signs = (
            in_bounds[row_idx, :, leaf_idx].T.astype(np.int8)
            - baseline_in_bounds[:, leaf_idx]
        )
        num_included = (signs > 0).sum(axis=0)
        num_excluded = (signs < 0).sum(axis=0)
        weights = np.where(
            signs > 0,
            shapley_weights[num_included, num_excluded],
            shapley_weights[num_excluded, num_included],
        )
        flat_idx = row_idx * len(baseline) + feature[:, leaf_idx]
        contributions = signs * weights * log_odds[leaf_idx]
        return np.bincount(
            flat_idx.ravel(), contributions.ravel(), values.size
        ).reshape(values.shape)

    def compute_shap_in_chunks(values: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                compute_shap(values[start : start + chunk_size])
                for start in range(0, len(values), chunk_size)
            ]
        )

    contributions_sql = ", ".join(
        f"struct(-abs(_shares[{i}]) AS size, {text_sql(name)} AS feature,"
        f" double({name}) AS feature_value, _shares[{i}] AS contribution)"
        for i, name in enumerate(model.features)
    )
    return (
        map_over_rows(rows, model.filled_values(), compute_shap_in_chunks, "_shares")
        .select(
            "*",
            F.expr(
                f"posexplode(sort_array(array({contributions_sql}))) AS (_place, _reason)"
            ),
        )
        .selectExpr(
            *(column for column in rows.columns if column not in model.features),
            *("_reason.feature", "_reason.feature_value", "_reason.contribution"),
            "_place + 1 AS position",
            f"{double_sql(log_odds[baseline_in_bounds.all(axis=0)].sum())} AS base_log_odds",
        )
    )
