"""In-memory random-projection trees (Dasgupta and Freund, 2008) for a single task's vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import batched
from typing import NamedTuple

import numpy as np

# Prevents rounding error from excluding a duplicate of the query that lies exactly on a split.
_TOLERANCE = 1e-24


def project(
    units: np.ndarray, trees: int, depth: int, seed: tuple[int, ...]
) -> np.ndarray:
    """Project unit vectors onto random directions, returning shape (vectors, trees, depth)."""
    directions = np.random.default_rng(seed).standard_normal(
        (units.shape[1], trees * depth)
    )
    directions /= np.linalg.norm(directions, axis=0)
    return (units @ directions).reshape(len(units), trees, depth)


def required_depth(n_rows: int, leaf_rows: int) -> int:
    """Return the tree depth needed to split ``n_rows`` into leaves of at most ``leaf_rows``."""
    return (math.ceil(max(n_rows, 1) / leaf_rows) - 1).bit_length()


class ProjectionForest(NamedTuple):
    """Split thresholds indexed by tree and node. Node n has children 2n and 2n + 1."""

    cuts: list[list[float]]
    depth: int

    @classmethod
    def grow(
        cls, projections: np.ndarray
    ) -> tuple[ProjectionForest, list[list[np.ndarray]]]:
        """Build a forest using median splits and return it with row indices by tree and leaf."""
        n_rows, n_trees, depth = projections.shape
        thresholds, row_order = np.zeros((n_trees, 2**depth)), np.tile(
            np.arange(n_rows), (n_trees, 1)
        )
        for level in range(depth):
            bounds = np.arange(2 ** (level + 1) + 1) * n_rows >> (level + 1)
            nodes = np.repeat(np.arange(2**level), np.diff(bounds[::2]))
            coords = np.take_along_axis(projections[:, :, level].T, row_order, axis=1)
            # Projections lie in [-1, 1], so offsetting by node sorts the rows within each node.
            sort_indices = np.argsort(coords + 4 * nodes, axis=1, kind="stable")
            row_order, coords = (
                np.take_along_axis(values, sort_indices, axis=1)
                for values in (row_order, coords)
            )
            midpoints = bounds[1::2]
            thresholds[:, 2**level : 2 ** (level + 1)] = (
                coords[:, midpoints - 1] + coords[:, midpoints]
            ) / 2
        leaf_bounds = np.arange(1, 2**depth) * n_rows >> depth
        return cls(thresholds.tolist(), depth), [
            np.split(tree_rows, leaf_bounds) for tree_rows in row_order
        ]

    def descend(self, projections: np.ndarray, tree: int = 0) -> np.ndarray:
        """Return each vector's leaf index in the given tree."""
        thresholds = np.array(self.cuts[tree])
        nodes = np.ones(len(projections), np.int64)
        for coords in projections[:, tree].T:
            nodes = 2 * nodes + (coords > thresholds[nodes])
        return nodes - 2**self.depth

    def leaves(
        self, projection: np.ndarray, cost: float = 0.0
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (cost, tree, leaf) by ascending cost, using one priority queue for all trees.

        Crossing a split adds the query's squared distance from it, multiplied by the number of
        trees, because a larger forest needs less backtracking in each tree.
        """
        coords = projection.tolist()
        n_trees = len(self.cuts)
        first_leaf = 2**self.depth
        queue = [(cost, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heappop(queue)
            for coord in coords[tree][node.bit_length() - 1 :]:
                margin = coord - self.cuts[tree][node]
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + n_trees * margin * margin, tree, node ^ 1))
            yield cost, tree, node - first_leaf


class SearchResult(NamedTuple):
    """A query's nearest neighbours, updated cost limit and number of rows compared."""

    vec_ids: np.ndarray
    scores: np.ndarray
    limit: float
    n_compared: int


class LocalIndex:
    """In-memory random-projection index over unit vectors sorted by ``ids``."""

    def __init__(
        self,
        ids: np.ndarray,
        units: np.ndarray,
        trees: int,
        leaf_rows: int,
        seed: tuple[int, ...],
    ) -> None:
        self._ids = ids
        self._units = units
        self._trees = trees
        self._directions = trees, required_depth(len(ids), leaf_rows), seed
        self._forest, self._members = ProjectionForest.grow(self.project(units))

    def project(self, units: np.ndarray) -> np.ndarray:
        return project(units, *self._directions)

    def search(
        self,
        query_id: int,
        query_vector: np.ndarray,
        projection: np.ndarray,
        base_cost: float,
        limit: float,
        *,
        count: int,
        reach: float,
    ) -> SearchResult:
        """Return the top ``count`` rows from the lowest-cost leaves by exact cosine similarity.

        ``base_cost`` is the cost of reaching this index. Once ``count`` neighbours are found, the
        cost ``limit`` is capped at ``reach`` times the squared distance to the farthest of them.
        """
        is_seen = self._ids == query_id
        top_rows = np.empty(0, int)
        scores = np.empty(0)
        n_compared = 0
        for leaves in batched(self._forest.leaves(projection, base_cost), self._trees):
            candidates = [
                self._members[tree][leaf]
                for leaf_cost, tree, leaf in leaves
                if leaf_cost <= limit
            ]
            if not candidates:
                break
            rows = np.concatenate(candidates)
            rows = np.unique(rows[~is_seen[rows]])
            is_seen[rows] = True
            n_compared += len(rows)
            # Unlike a matrix product, this gives identical vectors exactly equal scores.
            scores = np.append(scores, (self._units[rows] * query_vector).sum(axis=1))
            top_rows = np.append(top_rows, rows)
            top_indices = np.lexsort((top_rows, -scores))[:count]
            top_rows = top_rows[top_indices]
            scores = scores[top_indices]
            if len(top_rows) == count:
                limit = min(limit, reach * squared_distance(scores[-1]) + _TOLERANCE)
        return SearchResult(self._ids[top_rows], scores, limit, n_compared)

    def cost_to_find(
        self, vec_id: int, projection: np.ndarray, base_cost: float
    ) -> float:
        """Return the lowest cost of a leaf containing ``vec_id``, or infinity if it is absent."""
        for row in np.flatnonzero(self._ids == vec_id):
            for leaf_cost, tree, leaf in self._forest.leaves(projection, base_cost):
                if row in self._members[tree][leaf]:
                    return leaf_cost
        return math.inf


def squared_distance(cosine: float) -> float:
    """Return the squared distance between unit vectors, with a floor to allow for rounding error."""
    return max(2 - 2 * cosine, 1e-15)
