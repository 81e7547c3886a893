"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.llm.batches import Batches, coalesce_batches
from wardsignal.llm.tables import materialize

_EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in edges ``a``, ``b`` its smallest reachable node as ``component_id``.

    In every iteration, each task runs union-find on its local edges. A node that belongs to several
    trees adds edges between their roots, which form the contracted graph for the next iteration.
    Roots are chosen in hash order, so even a long chain shrinks by a constant factor per iteration.
    """
    edges = materialize(edges.select("a", "b"))
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        merged = materialize(_merge_neighbourhoods(edges))
        root_mappings.append(merged.select("node", "root"))
        edges = merged.selectExpr("explode(roots) AS a", "root AS b").filter("a != b")

    node_roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = mapping.join(node_roots.toDF("root", "top"), "root", "left")
        node_roots = joined.selectExpr("node", "coalesce(top, root) AS root")
    node_roots = materialize(node_roots) if root_mappings else node_roots
    component_ids = materialize(
        node_roots.groupBy("root").agg(F.min("node").alias("component_id"))
    )
    return node_roots.join(component_ids, "root").select("node", "component_id")


def union_edges(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left`` and ``right`` in place. ``parent`` maps each index to its set's minimum."""
    while (is_disjoint := parent[left] != parent[right]).any():
        left = parent[left[is_disjoint]]
        right = parent[right[is_disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent[:] = grandparent


def _merge_neighbourhoods(edges: DataFrame) -> DataFrame:
    # The result is correct under any partitioning, so Spark may split a high-degree node's edges.
    symmetric_edges = edges.union(edges.select("b", "a")).hint("rebalance", "a")
    return (
        symmetric_edges.selectExpr(
            "a", "b", "xxhash64(a) AS rank_a", "xxhash64(b) AS rank_b"
        )
        .mapInArrow(_local_union_find, "node long, root long")
        .groupBy("node")
        .agg(
            F.expr("min_by(root, xxhash64(root)) AS root"),
            F.expr("collect_set(root) AS roots"),
        )
    )


def _local_union_find(batches: Batches) -> Batches:
    for edges in coalesce_batches(batches, _EDGES_PER_BATCH):
        # The hash is bijective on 64-bit integers, so a rank uniquely identifies its node.
        ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
        _, indices, endpoints = np.unique(ranks, return_index=True, return_inverse=True)
        nodes = np.concatenate([edges["a"], edges["b"]])[indices]
        parent = np.arange(len(indices))
        union_edges(parent, *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})
