"""Feature drift against a baseline, measured by the population stability index (PSI).

Each feature is binned by the deciles of its baseline values, with a separate bin for nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.operators.statistics import rank_values, to_long

BASELINE_SCHEMA = "feature string, edges array<double>, shares array<double>"

_NUM_VALUE_BINS = 10
# Lower bound on bin shares, since an empty bin would make the PSI infinite.
_MIN_BIN_SHARE = 0.0001


def compute_baseline(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the nine bin ``edges`` and the bin ``shares`` (null bin last) of each ``feature``.

    ``df`` should be staged. The k-th edge is the smallest value whose cumulative share is at least
    k/10. An all-null feature has no edges, and an empty input produces an empty baseline.
    """
    values = _round_values(df, features, [])
    is_edge = f"k * n_total BETWEEN {_NUM_VALUE_BINS} * n_before + 1 AND {_NUM_VALUE_BINS} * (n_before + n)"
    edges = (
        rank_values(values, "value", ["feature"], {"n": F.lit(True)})
        .withColumn("k", F.expr(f"explode(sequence(1, {_NUM_VALUE_BINS - 1}))"))
        .filter(is_edge)
        .groupBy("feature")
        .agg(F.sort_array(F.collect_list("value")).alias("edges"))
    )
    return _compute_bin_shares(values, edges, []).selectExpr(
        "feature", "coalesce(edges, array()) AS edges", "shares"
    )


def compute_psi(
    df: DataFrame, features: Sequence[str], group_by: Sequence[str], baseline: DataFrame
) -> DataFrame:
    """Compute ``size``, ``missing_share`` and ``psi`` for each ``feature`` and group.

    The PSI is 0 if the group's bin shares match the baseline, and null if there is no baseline.
    """
    expected = baseline.withColumnRenamed("shares", "expected")
    actual_sql, expected_sql = (
        f"greatest({share}, {_MIN_BIN_SHARE}D)" for share in "ab"
    )
    terms = f"zip_with(shares, expected, (a, b) -> ({actual_sql} - {expected_sql}) * ln({actual_sql} / {expected_sql}))"
    return _compute_bin_shares(
        _round_values(df, features, group_by), expected, group_by
    ).selectExpr(
        *("feature", *group_by, "size", f"shares[{_NUM_VALUE_BINS}] AS missing_share"),
        f"aggregate({terms}, 0D, (total, term) -> total + term) AS psi",
    )


def _round_values(
    df: DataFrame, features: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Unpivot and round features so that means differing only by summation order share a bin."""
    return to_long(df, features, group_by).withColumn("value", F.round("value", 9))


def _compute_bin_shares(
    values: DataFrame, feature_bins: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute each group's ``size`` and ``shares``, joined to its feature's ``feature_bins`` row."""
    bin_index = "size(filter(coalesce(edges, array()), edge -> edge < value))"
    shares = (
        f"sum(if(bin = {i}, count, 0)) / sum(count)" for i in range(_NUM_VALUE_BINS + 1)
    )
    return (
        values.join(F.broadcast(feature_bins), "feature", "left")
        .groupBy(
            "feature",
            *group_by,
            F.expr(f"if(value IS NULL, {_NUM_VALUE_BINS}, {bin_index}) AS bin"),
        )
        .count()
        .groupBy("feature", *group_by)
        .agg(
            F.sum("count").alias("size"),
            F.expr(f"array({', '.join(shares)}) AS shares"),
        )
        .join(F.broadcast(feature_bins), "feature", "left")
    )
