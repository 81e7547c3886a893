"""Order-dependent operations that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsignal.functions import ColumnOrName
from wardsignal.operators.joins import null_safe_join
from wardsignal.sources.workspace import stage

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` that can be computed by merging partial results."""

    function: str
    value: Column

    def over_sql(self, column: str, window: str, frame: str) -> str:
        return f"{self.function}({column}) OVER ({window} {frame})"

    def combined_sql(self, a: str, b: str) -> str:
        """Return SQL that merges two partial aggregates, either of which may be null."""
        if self.function == "sum":
            return f"coalesce({a}, 0) + coalesce({b}, 0)"
        return f"{'greatest' if self.function == 'max' else 'least'}({a}, {b})"


def sum_of(value: Column | str) -> MergeableAggregate:
    """Define a sum over a column or SQL expression. See also ``max_of`` and ``min_of``."""
    return MergeableAggregate("sum", _to_column(value))


def max_of(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate("max", _to_column(value))


def min_of(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate("min", _to_column(value))


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each of ``aggregates``.

    The first covers the preceding rows in the group and the second covers the entire group.
    Ties in ``order_by`` are broken arbitrarily. A sum over no rows is 0.

    A window partitioned on ``by`` would put an entire group in one task. Instead, rows are evenly
    range-partitioned, windows run within each partition, and groups that span partitions are
    corrected with the partial aggregates of the others. Range boundaries are sampled, so the
    partitioned rows are staged to ensure that both passes see the same partitions.
    """
    direction = F.desc if descending else F.asc
    partitioned = stage(
        rows.repartitionByRange(*by, *map(direction, order_by)).selectExpr(
            "*", "spark_partition_id() AS _range", "0 AS _all"
        )
    )
    num_partitions = max(len(partitioned.inputFiles()), 1)
    group_keys = list(by) or ["_all"]
    partition_keys = [*group_keys, "_range"]
    value_columns = {f"_own_{name}": agg.value for name, agg in aggregates.items()}
    window_input = partitioned.repartitionById(num_partitions, "_range").withColumns(
        value_columns
    )
    if num_partitions > 1:
        # Only a partition's first and last groups can span partitions: at most two rows from each.
        corrections = F.broadcast(
            _cross_partition_totals(
                partitioned.withColumns(value_columns), group_keys, aggregates
            )
        )
        window_input = null_safe_join(window_input, corrections, partition_keys, "left")

    ordering = ", ".join(
        f"{column} {'DESC' if descending else 'ASC'}" for column in order_by
    )
    window = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {ordering}"
    output_exprs = []
    for name, agg in aggregates.items():
        local_prefix, local_total = (
            agg.over_sql(f"_own_{name}", window, f)
            for f in (_PRECEDING_ROWS_FRAME, _FULL_PARTITION_FRAME)
        )
        prior_total, group_total = (
            (f"_earlier_{name}", f"_whole_{name}")
            if num_partitions > 1
            else ("NULL",) * 2
        )
        output_exprs.append(
            f"{agg.combined_sql(prior_total, local_prefix)} AS {name}_before"
        )
        output_exprs.append(f"coalesce({group_total}, {local_total}) AS {name}_total")
    return window_input.selectExpr(*rows.columns, *output_exprs)


def _cross_partition_totals(
    partitioned: DataFrame,
    group_keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """For groups that span partitions, return the totals before each partition and overall."""
    window = f"PARTITION BY {', '.join(group_keys)} ORDER BY _range"
    corrections = [
        f"{agg.over_sql(name, window, frame)} AS {prefix}_{name}"
        for name, agg in aggregates.items()
        for prefix, frame in (
            ("_earlier", _PRECEDING_ROWS_FRAME),
            ("_whole", _FULL_PARTITION_FRAME),
        )
    ]
    return (
        partitioned.groupBy(*group_keys, "_range")
        .agg(
            *(
                F.expr(f"{agg.function}(_own_{name}) AS {name}")
                for name, agg in aggregates.items()
            )
        )
        .selectExpr(
            *group_keys,
            "_range",
            *corrections,
            f"count(*) OVER ({window} {_FULL_PARTITION_FRAME}) AS _parts",
        )
        .filter("_parts > 1")
    )


def with_next_values(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<column>`` from the group's next row, like ``lead`` but safe for skewed groups.

    ``order_by`` must uniquely identify the rows within a group.
    """
    row = F.struct(F.struct(*order_by).alias("place"), *columns)
    running_min = with_running_totals(
        rows, by, order_by, {"row": min_of(row)}, descending=True
    )
    return running_min.selectExpr(
        *rows.columns, *(f"row_before.{c} AS next_{c}" for c in columns)
    )


def top_n_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top ``count`` rows with their ``position``. Each task emits at most that many."""
    top_rows = rows.orderBy(*order_by).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def mark_most_frequent(
    counts: DataFrame, key: str, count: str, top_n: int
) -> DataFrame:
    """Add an ``in_top_<top_n>`` flag to a table of counts per ``key``; ties go to the lower key."""
    counts = stage(counts)
    flag_column = f"in_top_{top_n}"
    top_keys = (
        counts.orderBy(F.desc(count), key)
        .limit(top_n)
        .select(key, F.lit(True).alias(flag_column))
    )
    return counts.join(top_keys, key, "left").fillna(False, flag_column)
