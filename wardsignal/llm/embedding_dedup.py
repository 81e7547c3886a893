"""Near-duplicate embedding detection using an epsilon grid order join (Boehm et al., 2001).

Unit vectors with cosine similarity of at least t are within epsilon = sqrt(2 - 2t) of each other,
as are their projections onto the leading principal axes. Vectors are sorted by the epsilon-wide
grid cell containing their projection. Two intervals of that sequence are joined by recursively
joining their subintervals, pruning pairs whose bounding boxes are more than epsilon apart.

Bounding boxes prune poorly in high dimensions. The smallest intervals (blocks) are therefore split
at gaps between the vectors of consecutive cells, and each gets a bounding ball in the full space.
Block pairs whose balls are more than epsilon apart are pruned. If the balls are entirely within
epsilon, link counts follow from the block sizes. The recursion shuffles only the balls; vectors are
shuffled only for the remaining candidate pairs.

Pruning causes no false negatives, but its effectiveness depends on the data. Clusters produce few
blocks regardless of size. Each isolated vector forms its own block, and all their balls are
compared.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsignal.llm.batches import Batches
from wardsignal.llm.components import connected_components
from wardsignal.llm.grid_blocks import (
    BLOCK_SCHEMA,
    TOLERANCE,
    compare_blocks,
    cut_blocks,
    pair_blocks,
)
from wardsignal.llm.tables import keeps_only_result, stage_lookup_table, materialize
from wardsignal.llm.vectors import (
    IS_FINITE_NONZERO,
    matrix_to_lists,
    split_by_dimension,
    get_vector_rows,
)
from wardsignal.models.sums import sum_over_rows
from wardsignal.operators.ordered import with_running_totals, sum_of

_GROUP_KEYS = ["label", "width"]
_NUM_PARTS = 8
_TILES_PER_TASK = 4
_MAX_PROJECTION_DIM = 2048
_MAX_AXES = 32
_EXPLAINED_VARIANCE = 0.9
# Bounding boxes use only the leading axes, as a long interval covers the full range of the rest.
_BOUNDING_BOX_AXES = 8


@keeps_only_result
def embedding_duplicates(
    embeddings: DataFrame,
    *,
    cosine: float = 0.93,
    axes: int | None = None,
    block_rows: int = 4096,
) -> DataFrame:
    """Link vectors with the same ``label`` and an ``embedding`` similarity of at least ``cosine``.

    Returns one row per ``vec_id`` with ``n_links``, the number of other directly linked vectors;
    ``component_id``, the smallest id in its connected component; and ``kept``, true for that id.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions are not compared. Identical vectors
    are deduplicated before the join and weighted by their count. Rows with a null id are dropped,
    and duplicate ids keep the maximum vector. Extra columns are ignored, and empty input produces
    an empty result.

    The remaining parameters affect only performance. By default, ``axes`` is the number of
    principal axes that explain 90% of the variance, capped at 32. A block holds up to
    ``block_rows`` vectors, and a task processes a few times that many vectors or bounding balls.
    """
    if not -1 <= cosine <= 1 or block_rows < 1 or axes is not None and axes < 1:
        raise ValueError(
            "cosine must lie in -1 to 1, and axes and block_rows must be positive"
        )
    epsilon = math.sqrt(2 - 2 * cosine)
    rows = get_vector_rows(embeddings, "label")
    deduped = materialize(
        rows.filter(f"label IS NOT NULL AND {IS_FINITE_NONZERO}")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    sequence = materialize(
        _assign_blocks(_project_vectors(deduped, axes, epsilon), epsilon, block_rows)
    )
    block_results = materialize(
        _pair_blocks(sequence, epsilon, _TILES_PER_TASK * block_rows)
    )
    inferred_links = sequence.join(
        block_results.filter("root IS NOT NULL"), "block"
    ).selectExpr("node", "root", "links - if(is_own, copies, 0) AS links")
    routes = block_results.filter("tile IS NOT NULL").select(
        "block", "tile", "is_visitor"
    )
    candidates = _meetings(sequence, routes, _TILES_PER_TASK * block_rows).groupBy(
        "tile", "share"
    )
    node_links = materialize(
        candidates.applyInArrow(
            lambda vectors: compare_blocks(vectors, cosine, epsilon),
            "node long, root long, links long",
        ).union(inferred_links)
    )
    root_edges = block_results.selectExpr("explode(roots) AS a", "root AS b").filter(
        "a != b"
    )
    components = connected_components(
        root_edges.union(node_links.select("node", "root"))
    )
    return (
        rows.join(deduped.filter("copies > 1"), ["label", "embedding"], "left")
        .selectExpr(
            "vec_id", "coalesce(node, vec_id) AS node", "coalesce(copies, 1) AS copies"
        )
        .join(
            node_links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, node) AS component_id",
        )
        .selectExpr("*", "vec_id = component_id AS kept")
    )


def _project_vectors(vectors: DataFrame, axes: int | None, epsilon: float) -> DataFrame:
    """Add each vector's grid ``cell`` on the principal axes and its ``point`` on the leading ones.

    For the projection only, vectors are padded or truncated to the dimension of the axes. This
    never increases distances, so it causes no false negatives.
    """
    basis = _fit_principal_axes(vectors, axes)

    def project(batches: Batches) -> Batches:
        for batch, unit_vectors in split_by_dimension(batches):
            projected = unit_vectors[:, : len(basis)] @ basis[: unit_vectors.shape[1]]
            cells = matrix_to_lists(
                np.floor(projected / (epsilon + TOLERANCE)).astype(np.int32)
            )
            points = matrix_to_lists(
                np.pad(projected, ((0, 0), (0, _BOUNDING_BOX_AXES)))[
                    :, :_BOUNDING_BOX_AXES
                ]
            )
            yield batch.append_column("cell", cells).append_column("point", points)

    with_width = vectors.withColumn("width", F.size("embedding"))
    return with_width.mapInArrow(
        project, _extend_schema_ddl(with_width, "cell array<int>, point array<double>")
    )


def _fit_principal_axes(vectors: DataFrame, axes: int | None) -> np.ndarray:
    """Return PCA axes as columns of the modal dimension, capped to limit covariance matrix size."""
    dim = min(
        vectors.agg(F.mode(F.size("embedding"), True)).first()[0] or 0,
        _MAX_PROJECTION_DIM,
    )
    if not dim:
        return np.eye(1)

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        normed = matrix / np.hypot.reduce(matrix, axis=1, keepdims=True, initial=1e-300)
        return np.concatenate(
            [[len(normed)], normed.sum(axis=0), (normed.T @ normed).ravel()]
        )

    resized = F.expr(f"slice(concat(embedding, array_repeat(0D, {dim})), 1, {dim})")
    count, sums, products = np.split(
        sum_over_rows(vectors, resized, compute_moments), [1, dim + 1]
    )
    variances, basis = np.linalg.eigh(
        products.reshape(dim, dim) - np.outer(sums, sums) / count
    )
    cumulative_variance = np.cumsum(variances[::-1])
    num_axes = (
        np.argmax(cumulative_variance >= _EXPLAINED_VARIANCE * cumulative_variance[-1])
        + 1
    )
    return basis[:, ::-1][:, : axes or min(num_axes, _MAX_AXES)].copy()


def _assign_blocks(points: DataFrame, epsilon: float, block_rows: int) -> DataFrame:
    """Add each vector's block and grid-order ``place``, avoiding a single-task sort per label."""
    sort_keys = [*_GROUP_KEYS, "cell", "point", "node"]
    sequence = (
        points.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*", "monotonically_increasing_id() AS place", "xxhash64(label) AS kind"
        )
        .drop("cell")
    )
    split_blocks = partial(cut_blocks, epsilon=epsilon, tile_rows=block_rows)
    return sequence.mapInArrow(
        split_blocks, _extend_schema_ddl(sequence, BLOCK_SCHEMA)
    ).drop("kind")


def _extend_schema_ddl(rows: DataFrame, columns: str) -> str:
    return f"{rows.schema.toNullable().toDDL()}, {columns}"


def _pair_blocks(
    sequence: DataFrame, epsilon: float, blocks_per_span: int
) -> DataFrame:
    """Run ``pair_blocks`` on all candidate span pairs and aggregate by block and destination.

    A span is a run of tiles with about ``blocks_per_span`` blocks. ``roots`` lists every root
    assigned to a block.
    """
    vectors = sequence.selectExpr("*", "point AS low", "point AS high")
    tiles = vectors.groupBy(*_GROUP_KEYS, "tile").agg(
        F.min("place").alias("place"),
        F.count("size").alias("blocks"),
        *_bounding_box_aggs(),
    )
    with_totals = with_running_totals(
        tiles, _GROUP_KEYS, ["place"], {"blocks": sum_of("blocks")}
    )
    tiles = materialize(
        with_totals.selectExpr("*", f"blocks_before div {blocks_per_span} AS span")
    )
    bounding_balls = sequence.filter("size IS NOT NULL").drop(
        "embedding", "node", "copies"
    )
    return (
        _pair_spans(tiles, epsilon)
        .selectExpr("*", "explode(array_distinct(array(a, b))) AS span")
        .join(
            bounding_balls.join(tiles.select("tile", "span"), "tile"),
            [*_GROUP_KEYS, "span"],
        )
        .groupBy(*_GROUP_KEYS, "a", "b")
        .applyInArrow(
            lambda blocks: pair_blocks(blocks, epsilon),
            "block long, root long, links long, is_own boolean, tile long, is_visitor boolean",
        )
        .groupBy("block", "tile", "is_visitor")
        .agg(
            *(F.min("root").alias("root"), F.collect_set("root").alias("roots")),
            *(F.sum("links").alias("links"), F.bool_or("is_own").alias("is_own")),
        )
    )


def _bounding_box_aggs() -> list[Column]:
    """Return aggregations that merge ``low`` and ``high`` bounds into one bounding box."""
    return [
        F.array(
            *(agg_func(F.col(name)[axis]) for axis in range(_BOUNDING_BOX_AXES))
        ).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]


def _pair_spans(boxes: DataFrame, epsilon: float) -> DataFrame:
    """Find candidate span pairs ``a`` <= ``b`` by top-down bounding box pruning."""
    max_span = boxes.agg(F.max("span")).first()[0] or 0
    interval_size = 1
    while interval_size <= max_span:
        interval_size *= _NUM_PARTS
    squared_gap_sql = (
        "pow(greatest(0D, low_a[{0}] - high_b[{0}], low_b[{0}] - high_a[{0}]), 2)"
    )
    is_close = (
        F.expr(" + ".join(map(squared_gap_sql.format, range(_BOUNDING_BOX_AXES))))
        <= (epsilon + TOLERANCE) ** 2
    )

    pairs = (
        boxes.filter("span = 0")
        .selectExpr(*_GROUP_KEYS, "span AS a", "span AS b")
        .distinct()
    )
    while interval_size > 1:
        interval_size //= _NUM_PARTS
        intervals = boxes.groupBy(
            *_GROUP_KEYS, F.expr(f"span div {interval_size}")
        ).agg(*_bounding_box_aggs())
        for side in "ab":
            child_ids = F.expr(
                f"explode(sequence({side} * {_NUM_PARTS}, ({side} + 1) * {_NUM_PARTS} - 1))"
            )
            side_boxes = intervals.toDF(
                *_GROUP_KEYS, side, f"low_{side}", f"high_{side}"
            )
            pairs = pairs.withColumn(side, child_ids).join(
                side_boxes, [*_GROUP_KEYS, side]
            )
        pairs = materialize(
            pairs.filter("a <= b").filter(is_close).select(*_GROUP_KEYS, "a", "b")
        )
    return pairs


def _meetings(sequence: DataFrame, sent: DataFrame, task_rows: int) -> DataFrame:
    """Route the vectors of each block in ``sent`` to its target ``tile``, salting skewed tiles."""
    block_sizes = sequence.filter("size IS NOT NULL").select("block", "size")
    incoming_blocks = (
        sent.filter("is_visitor").join(block_sizes, "block").groupBy("tile")
    )
    salt_counts = incoming_blocks.agg(F.ceil(F.sum("size") / task_rows).alias("shares"))
    salts_sql = (
        "if(is_visitor, array(pmod(xxhash64(block), shares)), sequence(0, shares - 1))"
    )
    routes = sent.join(salt_counts, "tile").selectExpr(
        *sent.columns, f"explode({salts_sql}) AS share"
    )
    vectors = sequence.drop(*_GROUP_KEYS, "tile", "point", "weight")
    return vectors.join(stage_lookup_table(routes), "block")
