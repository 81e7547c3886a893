"""Maximum one-to-one matching of cases to controls of similar size.

Cases and controls are ranked by size. Each case can match a contiguous range of control ranks, and
both bounds rise with the case's rank. Greedily assigning each case the first unmatched control in
its range therefore yields a maximum matching (Glover, 1967).

The greedy rule looks sequential, but relative to the case's rank, each step only clamps the first
unmatched control between two bounds, and a composition of clamps is itself a clamp. Blocks of steps
are therefore composed in parallel, and a task only sees its own blocks, even if all sizes are equal.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.operators.ordered import min_of, with_running_totals, sum_of
from wardsignal.sources.workspace import stage

_TURNS_PER_BLOCK = 128
_UNBOUNDED = 2**62


def match_by_size(rows: DataFrame, percent: int) -> DataFrame:
    """Return ``case_id``, ``control_id`` pairs from rows with ``id``, ``is_case`` and ``size``.

    Ids must be unique and sizes must be positive integers. Paired sizes differ by at most
    ``percent`` of the smaller one. The result does not depend on row order. ``rows`` is read more
    than once, so stage it if it is expensive to compute.
    """
    if percent < 0:
        raise ValueError("percent must not be negative")
    cases, controls = _rank_cases_and_controls(rows, percent)
    bounds = cases.selectExpr("place", "first - place AS low", "last - place AS high")
    matched_cases = (
        cases.join(_clamped_prefix_scan(bounds, cases.count()), "place")
        .withColumn("earliest", F.expr("greatest(before + place, first)"))
        .filter("earliest <= last")
    )
    pairs = _tighten_matches(stage(matched_cases)).join(controls, "partner")
    return pairs.select("case_id", "control_id")


def _rank_cases_and_controls(
    rows: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return cases and controls, each ranked by size.

    A case has its own rank (``place``) and the ranks of its ``first``, ``nearest`` and ``last``
    control, found by sorting it among the controls three times: at its size and at both bounds.
    """
    case_markers_sql = f"""array(
        named_struct('role', -1, 'at', (100 * size + {99 + percent:d}) div {100 + percent:d}),
        named_struct('role', -2, 'at', size),
        named_struct('role', 1, 'at', size * {100 + percent:d} div 100))"""
    markers = rows.selectExpr(
        "id",
        "size",
        f"inline(if(is_case, {case_markers_sql}, array(named_struct('role', 0, 'at', size))))",
    )
    aggregates = {
        "controls": sum_of("int(role = 0)"),
        "cases": sum_of("int(role = -2)"),
    }
    running_counts = stage(
        with_running_totals(markers, [], ["at", "role", "size", "id"], aggregates)
    )
    cases = (
        running_counts.filter("role <> 0")
        .groupBy(F.col("id").alias("case_id"))
        .agg(
            F.expr("max(cases_before) FILTER (WHERE role = -2) AS place"),
            F.expr("max(controls_before) FILTER (WHERE role = -1) AS first"),
            F.expr("max(controls_before) FILTER (WHERE role = -2) AS nearest"),
            F.expr("max(controls_before) - 1 AS last"),
        )
    )
    controls = running_counts.filter("role = 0").select("id", "controls_before")
    return stage(cases), controls.toDF("control_id", "partner")


def _clamped_prefix_scan(bounds: DataFrame, count: int) -> DataFrame:
    """Run an exclusive prefix scan that starts at 0 and clamps to each row's bounds in order.

    For each ``place``, ``before`` is the value before that row's clamp is applied.
    """

    def build_fold_sql(initial: str, steps: str = "turns") -> str:
        return f"aggregate({steps}, {initial}, (x, turn) -> least(greatest(x, turn.low), turn.high))"

    blocks = bounds.groupBy(F.expr(f"place div {_TURNS_PER_BLOCK} AS place")).agg(
        F.expr("sort_array(collect_list(struct(place, low, high))) AS turns")
    )
    if count <= _TURNS_PER_BLOCK:
        seeded_blocks = blocks.selectExpr("turns", "0L AS before")
    else:
        blocks = stage(blocks)
        low = build_fold_sql(f"-{_UNBOUNDED}L")
        high = build_fold_sql(f"{_UNBOUNDED}L")
        block_bounds = blocks.selectExpr("place", f"{low} AS low", f"{high} AS high")
        seeded_blocks = blocks.join(
            _clamped_prefix_scan(block_bounds, math.ceil(count / _TURNS_PER_BLOCK)),
            "place",
        )
    row_sql = f"named_struct('place', own.place, 'before', {build_fold_sql('before', 'slice(turns, 1, i)')})"
    return seeded_blocks.selectExpr(f"inline(transform(turns, (own, i) -> {row_sql}))")


def _tighten_matches(matched_cases: DataFrame) -> DataFrame:
    """Assign each case the closest control (``partner``) that keeps the larger cases matched.

    The greedy pass picks the smallest eligible control, which would bias controls to be smaller
    than their cases. No assignment ranks below the greedy one, so every case stays matched.
    """
    ranked = with_running_totals(matched_cases, [], ["place"], {"pairs": sum_of("1")})
    offset_sql = "least(greatest(nearest, earliest), last) - pairs_before"
    min_offsets = with_running_totals(
        ranked, [], ["place"], {"room": min_of(offset_sql)}, descending=True
    )
    return min_offsets.selectExpr(
        "case_id", f"least({offset_sql}, room_before) + pairs_before AS partner"
    )
