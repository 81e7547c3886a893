"""Exact descriptive statistics for groups of any size.

Spark's exact ``percentile`` buffers a group's values in one task's memory. This module instead
counts the values, ranks them with ``with_running_totals``, and derives quantiles and distribution
tests from the ranks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsignal.operators.joins import null_safe_join
from wardsignal.operators.ordered import with_running_totals, sum_of


def to_long(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value``. The columns must share a type."""
    return df.unpivot(list(by), list(columns), "feature", "value")


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each non-null value in each column."""
    values = to_long(df, columns, by).filter("value IS NOT NULL")
    return values.groupBy(*by, "feature", "value").agg(
        F.count("*").alias("occurrences")
    )


def rank_values(
    df: DataFrame, value_column: str, by: Sequence[str], samples: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group and distinct value, with its rank in each named sample.

    ``<sample>`` counts the sample's rows with that value, ``<sample>_before`` those with a lower
    value and ``<sample>_total`` all of them. A null value keeps its row but is not counted.
    """
    counts = df.groupBy(*by, F.col(value_column).alias("value")).agg(
        *(
            F.count(F.when(condition, F.col(value_column))).alias(name)
            for name, condition in samples.items()
        )
    )
    return with_running_totals(
        counts, by, ["value"], {name: sum_of(name) for name in samples}
    )


def quantile(sample: str, q: float) -> Column:
    """Aggregate ``rank_values`` output to a quantile, interpolated at position ``q * (n - 1)``."""
    position = f"({float(q)!r}D * ({sample}_total - 1))"

    def value_at(index: str) -> str:
        contains_index = (
            f"{index} >= {sample}_before AND {index} < {sample}_before + {sample}"
        )
        return f"max(if({contains_index}, value, NULL))"

    low = value_at(f"floor{position}")
    high = value_at(f"ceil{position}")
    return F.expr(f"{low} + ({high} - {low}) * max({position} - floor{position})")


def ks_distance(sample_a: str, sample_b: str) -> Column:
    """Aggregate ``rank_values`` output to the maximum distance between two empirical CDFs."""
    cdf_a, cdf_b = (
        f"try_divide({s}_before + {s}, {s}_total)" for s in (sample_a, sample_b)
    )
    return F.expr(f"max(abs({cdf_a} - {cdf_b}))")


def kolmogorov_tail(x: Column) -> Column:
    """Return the upper-tail probability of the Kolmogorov distribution.

    Uses two series expansions: one converges quickly for small ``x``, the other for large ``x``.
    """
    terms = F.sequence(F.lit(1), F.lit(8))
    zero = F.lit(0.0)
    small_x_series = F.aggregate(
        terms, zero, lambda acc, k: acc + F.exp(-(((2 * k - 1) * math.pi / x) ** 2) / 8)
    )
    large_x_series = F.aggregate(
        terms, zero, lambda acc, k: acc + (2 * (k % 2) - 1) * F.exp(-2 * (k * x) ** 2)
    )
    return (
        F.when(x <= 0, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) / x * small_x_series)
        .otherwise(2 * large_x_series)
    )


def ks_test(
    df: DataFrame, value_column: str, by: Sequence[str], in_sample_a: Column
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test per group at the 5% significance level."""
    ranked = rank_values(df, value_column, by, {"a": in_sample_a, "b": ~in_sample_a})
    group_stats = ranked.groupBy(*by).agg(
        F.sum("a").alias("n_a"),
        F.sum("b").alias("n_b"),
        ks_distance("a", "b").alias("ks_d"),
    )
    scale = F.expr(
        "if(n_a > 0 AND n_b > 0, sqrt(double(n_a) * n_b / (n_a + n_b)), NULL)"
    )
    critical_value = 1.36 / scale
    # The terms added to the scale are Stephens' (1970) correction for small samples.
    p_value = kolmogorov_tail((scale + 0.12 + 0.11 / scale) * F.col("ks_d"))
    return group_stats.withColumns(
        {
            "critical_value": critical_value,
            "rejected": F.col("ks_d") > critical_value,
            "p_value": p_value,
        }
    )


def describe(df: DataFrame, value_column: str, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles per group, ignoring nulls."""
    counts = df.groupBy(*by, F.col(value_column).alias("value")).agg(
        F.count(value_column).alias("n")
    )
    totals = {"n": sum_of("n"), "mass": sum_of(F.expr("n * value"))}
    sum_of_squares = "sum(n * pow(value - try_divide(mass_total, n_total), 2))"
    return (
        with_running_totals(counts, by, ["value"], totals)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("value_count"),
            F.expr("try_divide(sum(n * value), sum(n)) AS mean"),
            F.expr(
                f"sqrt(try_divide(if(count(value) > 1, {sum_of_squares}, 0), nullif(sum(n), 0) - 1))"
            ).alias("std"),
            F.min("value").alias("min"),
            quantile("n", 0.25).alias("q1"),
            quantile("n", 0.5).alias("median"),
            quantile("n", 0.75).alias("q3"),
            F.max("value").alias("max"),
        )
    )


def histogram(
    df: DataFrame,
    value_column: str,
    by: Sequence[str],
    num_bins: Column,
    *,
    flat_width: float = 1.0,
) -> DataFrame:
    """Count values in equal-width bins over each group's range, including empty bins.

    A value on an edge belongs to the higher bin, and the maximum to the last bin. A group whose
    values are all equal gets a range of ``flat_width`` centered on them. ``df`` is read more than
    once, so stage it if it is expensive to compute.
    """
    group_keys = [*by, "_any"]
    values = df.filter(F.col(value_column).isNotNull()).select(
        *by,
        F.isnotnull(value_column).alias("_any"),
        F.col(value_column).cast("double").alias("_value"),
    )
    padding = F.when(F.min("_value") == F.max("_value"), flat_width / 2).otherwise(0.0)
    ranges = (
        values.groupBy(*group_keys)
        .agg(
            (F.min("_value") - padding).alias("_least"),
            (F.max("_value") - F.min("_value") + 2 * padding).alias("_span"),
            F.count("*").alias("_size"),
        )
        .withColumn("_bins", num_bins)
    )
    # Multiply before dividing to keep integers exact, so an edge value never rounds to a lower bin.
    bin_index = F.expr(
        "int(least(floor((_value - _least) * _bins / _span), _bins - 1))"
    )
    binned = null_safe_join(values, ranges.hint("rebalance"), group_keys).select(
        *ranges.columns, bin_index.alias("bin"), F.lit(1).alias("count")
    )
    all_bins = ranges.selectExpr(
        "*", "explode(sequence(0, _bins - 1)) AS bin", "0 AS count"
    )
    return (
        binned.unionByName(all_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            *by,
            "bin",
            "_least + _span * bin / _bins AS low",
            "_least + _span * (bin + 1) / _bins AS high",
            "count",
            "count / (_size * _span / _bins) AS density",
        )
    )


def compute_null_rates(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the group ``size``, null count and null rate for each group and column."""
    null_counts = [
        F.expr(f"count_if({column} IS NULL) AS {column}") for column in columns
    ]
    counts = df.groupBy(*by).agg(F.count("*").alias("size"), *null_counts)
    return to_long(counts, columns, [*by, "size"]).selectExpr(
        *by, "feature", "size", "value AS missing", "value / size AS missing_share"
    )


def count_null_patterns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count null patterns per group. A pattern is a bit string with a 1 for each null column."""
    null_flags = ", ".join(f"if({column} IS NULL, '1', '0')" for column in columns)
    counts = df.groupBy(*by, F.expr(f"concat({null_flags}) AS pattern")).count()
    return counts.select(
        *by,
        "pattern",
        F.expr("length(replace(pattern, '0')) AS missing_columns"),
        "count",
        (F.col("count") / F.sum("count").over(Window.partitionBy(*by))).alias("share"),
    )
