"""Task-level functions for the epsilon grid order join: build, pair and compare vector blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardsignal.llm.batches import (
    Batches,
    to_binary_array,
    flatten_binary,
    concat_ranges,
    find_run_starts,
)
from wardsignal.llm.components import union_edges
from wardsignal.llm.vectors import lists_to_matrix, to_unit_vectors

BLOCK_SCHEMA = (
    "tile long, block long, size long, weight long, centre binary, radius double"
)

# Prevents floating-point error from deciding the result for a pair exactly epsilon apart.
TOLERANCE = 1e-6

# Centres are quantized to multiples of 1 / this value, so all tasks compute identical distances.
_CENTRE_QUANTIZATION_STEPS = 2**14
_LEAF_SIZE = 512


class BoundingBalls(NamedTuple):
    """The centre and radius of the ball enclosing each block's vectors."""

    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, blocks: pa.Table) -> BoundingBalls:
        data, _ = flatten_binary(blocks["centre"].combine_chunks())
        return cls(
            data.view(np.int16).reshape(len(blocks), -1), blocks["radius"].to_numpy()
        )

    def close_pairs(
        self, a: slice, b: slice, epsilon: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate block pairs from ``a`` and ``b``, and whether each is fully linked."""
        left, right = (
            self.centres[side] / _CENTRE_QUANTIZATION_STEPS for side in (a, b)
        )
        dot_products = left @ right.T
        sq_norms_a = (left**2).sum(1)
        sq_norms_b = (right**2).sum(1)
        max_distance = (
            epsilon + 2 * TOLERANCE + self.radii[a].max() + self.radii[b].max()
        )
        i, j = np.nonzero(
            dot_products >= (sq_norms_a.min() + sq_norms_b.min() - max_distance**2) / 2
        )
        distances = np.sqrt(sq_norms_a[i] + sq_norms_b[j] - 2 * dot_products[i, j])
        radius_sums = self.radii[a][i] + self.radii[b][j]
        is_candidate = distances - radius_sums <= epsilon + TOLERANCE
        fully_linked = distances + radius_sums <= epsilon - TOLERANCE
        return (
            i[is_candidate] + a.start,
            j[is_candidate] + b.start,
            fully_linked[is_candidate],
        )


def cut_blocks(batches: Batches, *, epsilon: float, tile_rows: int) -> Batches:
    """Append the ``BLOCK_SCHEMA`` columns to vectors sorted in grid order.

    The last four columns are populated only on the first row of each block. A tile holds up to
    ``tile_rows`` consecutive vectors of the same ``kind`` and consists of whole blocks. Tiles and
    blocks both use their first node as their id.
    """
    for batch in filter(len, batches):
        for start, stop in pairwise(
            [*find_run_starts(batch["width"].to_numpy()), len(batch)]
        ):
            yield _add_block_columns(batch[start:stop], epsilon, tile_rows)


def _add_block_columns(
    vectors: pa.RecordBatch, epsilon: float, tile_rows: int
) -> pa.RecordBatch:
    nodes = vectors["node"].to_numpy()
    kind_starts = find_run_starts(vectors["kind"].to_numpy())
    tile_starts = np.flatnonzero(
        concat_ranges(0, np.diff(kind_starts, append=len(nodes))) % tile_rows == 0
    )
    starts, balls = _split_into_compact_runs(
        to_unit_vectors(vectors["embedding"]), tile_starts, epsilon
    )
    sizes = np.diff(starts, append=len(nodes))
    centres = to_binary_array(
        balls.centres, np.arange(len(starts) + 1) * balls.centres[0].nbytes
    )
    weights = np.add.reduceat(vectors["copies"].to_numpy(), starts)
    stats_indices = pa.array(
        np.repeat(np.arange(len(starts)), sizes), mask=concat_ranges(0, sizes) > 0
    )
    block_stats = {
        "size": sizes,
        "weight": weights,
        "centre": centres,
        "radius": balls.radii,
    }
    return pa.record_batch(
        dict(zip(vectors.schema.names, vectors.columns, strict=True))
        | {"tile": nodes[tile_starts].repeat(np.diff(tile_starts, append=len(nodes)))}
        | {"block": nodes[starts].repeat(sizes)}
        | {
            name: pa.array(values).take(stats_indices)
            for name, values in block_stats.items()
        }
    )


def _split_into_compact_runs(
    unit_vectors: np.ndarray, starts: np.ndarray, epsilon: float
) -> tuple[np.ndarray, BoundingBalls]:
    """Split runs at large gaps between vectors, then bisect until their bounding balls are small.

    A run of near-duplicates is also bisected if an outlier prevents it from being fully linked.
    """
    is_gap = (
        np.linalg.norm(np.diff(unit_vectors, axis=0), axis=1) > math.sqrt(2) * epsilon
    )
    starts = np.union1d(starts, np.flatnonzero(is_gap) + 1)
    while True:
        sizes = np.diff(starts, append=len(unit_vectors))
        centres = np.rint(
            np.add.reduceat(unit_vectors, starts)
            / sizes[:, None]
            * _CENTRE_QUANTIZATION_STEPS
        )
        distances = np.linalg.norm(
            unit_vectors - centres.repeat(sizes, axis=0) / _CENTRE_QUANTIZATION_STEPS,
            axis=1,
        )
        radii = np.maximum.reduceat(distances, starts)
        distance_sums = np.add.reduceat(distances, starts)
        needs_split = (sizes > 1) & (
            radii > np.clip(2 * distance_sums / sizes, epsilon / 2, epsilon)
        )
        if not needs_split.any():
            return starts, BoundingBalls(centres.astype(np.int16), radii)
        starts = np.union1d(starts, (starts + sizes // 2)[needs_split])


def pair_blocks(blocks: pa.Table, epsilon: float) -> pa.Table:
    """Pair the blocks of one or two spans using their bounding balls.

    An output row with a ``root`` adds ``links`` links to every vector in its ``block``, including
    a self-link if ``is_own``. A row with a ``tile`` routes the block to that tile for comparison,
    on the probe side if ``is_visitor`` and on the build side otherwise. The smaller block of each
    pair is the probe, so most of a cluster stays in its own tile.
    """
    blocks = blocks.sort_by("place")
    block_ids, tiles, sizes, weights, spans = (
        blocks[name].to_numpy() for name in ("block", "tile", "size", "weight", "span")
    )
    balls = BoundingBalls.of(blocks)
    points = lists_to_matrix(blocks["point"])
    rank = _rank_blocks(sizes, block_ids)
    # Every vector in a block is within two radii of the first vector, whose point is known.
    boxes = points - 2 * balls.radii[:, None], points + 2 * balls.radii[:, None]
    first_span = slice(0, np.searchsorted(spans, spans[0], "right"))
    second_span = slice(np.searchsorted(spans, spans[-1]), len(spans))

    link_counts = np.zeros(len(block_ids), np.int64)
    root = np.arange(len(block_ids))
    is_self_linked, is_build = np.zeros((2, len(block_ids)), bool)
    tile_ids, tile_indices = np.unique(tiles, return_inverse=True)
    route_keys = [np.empty(0, np.int64)]
    for a, b in _iter_close_leaf_pairs(*boxes, first_span, second_span, epsilon):
        i, j, fully_linked = balls.close_pairs(a, b, epsilon)
        is_pair = (i < j) | (i == j) & (sizes[i] > 1)
        left = i[is_pair & fully_linked]
        right = j[is_pair & fully_linked]
        np.add.at(link_counts, left, weights[right])
        np.add.at(link_counts, right, weights[left] * (left != right))
        is_self_linked[left[left == right]] = True
        union_edges(root, left, right)

        left = i[is_pair & ~fully_linked]
        right = j[is_pair & ~fully_linked]
        probe_blocks, build_blocks = np.where(
            rank[left] < rank[right], (left, right), (right, left)
        )
        is_build[build_blocks] = True
        route_keys.append(
            np.unique(probe_blocks * len(tile_ids) + tile_indices[build_blocks])
        )

    probe_blocks, target_tiles = np.divmod(
        np.unique(np.concatenate(route_keys)), len(tile_ids)
    )
    block_links = pa.table(
        {
            "block": block_ids,
            "root": block_ids[root],
            "links": link_counts,
            "is_own": is_self_linked,
        }
    )
    routes = {
        "block": np.append(block_ids[is_build], block_ids[probe_blocks]),
        "tile": np.append(tiles[is_build], tile_ids[target_tiles]),
        "is_visitor": np.repeat([False, True], [is_build.sum(), len(probe_blocks)]),
    }
    return pa.concat_tables(
        [block_links.filter(link_counts > 0), pa.table(routes)],
        promote_options="default",
    )


def _rank_blocks(sizes: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """Return the dense rank of each block, ordered by size and then by id."""
    return np.unique(np.column_stack([sizes, block_ids]), axis=0, return_inverse=True)[
        1
    ]


def _iter_close_leaf_pairs(
    low: np.ndarray, high: np.ndarray, a: slice, b: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Bisect two ranges into leaf pairs, pruning those whose bounding boxes are too far apart."""
    gaps = np.maximum(low[a].min(0) - high[b].max(0), low[b].min(0) - high[a].max(0))
    if np.linalg.norm(gaps.clip(0)) > epsilon + TOLERANCE:
        return
    pairs = [
        (x, y)
        for x in _split_in_half(a)
        for y in _split_in_half(b)
        if x.start <= y.start
    ]
    if len(pairs) == 1:
        yield a, b
        return
    for x, y in pairs:
        yield from _iter_close_leaf_pairs(low, high, x, y, epsilon)


def _split_in_half(rows: slice) -> list[slice]:
    if rows.stop - rows.start <= _LEAF_SIZE:
        return [rows]
    middle = (rows.start + rows.stop) // 2
    return [slice(rows.start, middle), slice(middle, rows.stop)]


def compare_blocks(vectors: pa.Table, min_cosine: float, epsilon: float) -> pa.Table:
    """Compare a tile's build and probe sides; return each linked vector's root and link count."""
    vectors = vectors.sort_by([("is_visitor", "ascending"), ("place", "ascending")])
    unit_vectors = to_unit_vectors(vectors["embedding"])
    nodes, copies, block_ids = (
        vectors[name].to_numpy() for name in ("node", "copies", "block")
    )
    link_counts = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for build_rows, probe_rows in _iter_candidate_rows(vectors, epsilon):
        is_link = unit_vectors[build_rows] @ unit_vectors[probe_rows].T >= min_cosine
        if is_link.any():
            # When a block is compared with itself, exclude mirrored pairs and self-links.
            is_other_block = block_ids[probe_rows] != block_ids[build_rows.start]
            is_link &= is_other_block | (nodes[build_rows, None] < nodes[probe_rows])
            link_counts[build_rows] += is_link @ copies[probe_rows]
            link_counts[probe_rows] += copies[build_rows] @ is_link
            left, right = np.nonzero(
                is_link & (root[build_rows, None] != root[probe_rows])
            )
            union_edges(root, left + build_rows.start, probe_rows[right])
    return pa.table({"node": nodes, "root": nodes[root], "links": link_counts}).filter(
        link_counts > 0
    )


def _iter_candidate_rows(
    vectors: pa.Table, epsilon: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each build block's rows with the probe rows that ``pair_blocks`` routed to it."""
    starts = np.flatnonzero(vectors["size"].is_valid())
    blocks = vectors.select(["block", "size", "centre", "radius", "is_visitor"]).take(
        starts
    )
    block_ids = blocks["block"].to_numpy()
    sizes = blocks["size"].to_numpy()
    balls = BoundingBalls.of(blocks)
    rank = _rank_blocks(sizes, block_ids)
    n_build_blocks = np.count_nonzero(~blocks["is_visitor"].to_numpy())
    for a, b in product(
        _leaves(0, n_build_blocks), _leaves(n_build_blocks, len(blocks))
    ):
        build_blocks, probe_blocks, fully_linked = balls.close_pairs(a, b, epsilon)
        needs_comparison = ~fully_linked & (rank[probe_blocks] <= rank[build_blocks])
        build_blocks = build_blocks[needs_comparison]
        probe_blocks = probe_blocks[needs_comparison]
        for start, stop in pairwise(
            [*find_run_starts(build_blocks), len(build_blocks)]
        ):
            build_block = build_blocks[start]
            candidates = probe_blocks[start:stop]
            probe_rows = concat_ranges(starts[candidates], sizes[candidates])
            for chunk in _leaves(0, len(probe_rows)):
                yield slice(
                    starts[build_block], starts[build_block] + sizes[build_block]
                ), probe_rows[chunk]


def _leaves(start: int, stop: int) -> list[slice]:
    return [
        slice(offset, min(offset + _LEAF_SIZE, stop))
        for offset in range(start, stop, _LEAF_SIZE)
    ]
