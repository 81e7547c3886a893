"""Approximate nearest-neighbour search by cosine similarity, using a random-projection forest.

All trees share their top levels (the trunk), which partition the vectors into task-sized regions.
Each vector is therefore stored once, regardless of the number of trees. Each region has its own
local index: a query pops leaves from a priority queue shared by that index's trees and ranks their
rows by exact cosine similarity.

A leaf's cost increases with every split the query must cross to get there. The search stops when
the cost exceeds ``reach`` (the search radius multiplier) times the squared distance to the current
k-th nearest neighbour. A query searches its own region first, then the regions still within that
limit in progressively larger rounds.

``reach`` is calibrated to meet the target recall against brute-force results for a sample of
queries. Clustered vectors need only a small value. Unstructured vectors need such a large value
that each query is compared with a large fraction of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from wardsignal.functions.sql_text import double_sql
from wardsignal.llm.batches import Batches
from wardsignal.llm.projection_trees import (
    ProjectionForest,
    LocalIndex,
    required_depth,
    project,
    squared_distance,
)
from wardsignal.llm.tables import keeps_only_result, stage_lookup_table, materialize
from wardsignal.llm.vectors import (
    IS_FINITE_NONZERO,
    lists_to_matrix,
    split_by_dimension,
    to_unit_vectors,
    get_vector_rows,
)
from wardsignal.operators.joins import union_all
from wardsignal.operators.ordered import with_running_totals, sum_of

_REGION_KEYS = ["width", "region"]
_SAMPLES_PER_REGION = 16
_QUERIES_PER_TASK = 8192
_ROUND_GROWTH_FACTOR = 8
_VISITS_DDL = "visits array<struct<region: long, cost: double>>"
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
        "limit": pa.float64(),
        "n_compared": pa.int64(),
    }
)
_SEARCH_RADIUS_SCHEMA = pa.schema({"reach": pa.float64()})


@dataclass(frozen=True)
class ForestConfig:
    """Index and search settings for the random-projection forest.

    The trunk is fitted on about ``trunk_sample`` vectors. A region that ends up with more than
    twice ``region_rows`` rows is hash-partitioned, and its queries search every partition. The
    search radius is calibrated to achieve ``recall`` on a sample of ``probes`` queries.
    """

    trees: int = 16
    leaf_rows: int = 24
    region_rows: int = 8192
    trunk_sample: int = 262_144
    recall: float = 0.97
    probes: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.trees,
            self.leaf_rows - 1,
            self.region_rows - 1,
            self.trunk_sample,
            self.probes,
        )
        if min(sizes) < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "sizes must be positive, leaves and regions over 1, recall at most 1"
            )


@keeps_only_result
def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    *,
    count: int = 5,
    settings: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Find each query's ``count`` approximate nearest neighbours, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id``, ``score`` (exact cosine similarity) and
    ``n_compared`` (rows compared with the query). Ties go to the smaller id. ``recall`` is the same
    in every row and is measured against brute force on twice as many queries as calibration uses.

    Rows without an id are dropped, as are vectors that are null, empty, all zeros or contain null
    or non-finite values. Duplicate ids keep their maximum vector. Vectors of different dimensions
    are not compared. Other columns are ignored, and empty input returns no rows.
    """
    if count < 1:
        raise ValueError("count must be positive")
    index = _VectorIndex(
        _drop_excess_duplicates(_get_valid_vectors(embeddings), count + 1), settings
    )
    valid_queries = materialize(
        _get_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    sample_key = F.xxhash64("query_id", F.lit(settings.seed))
    probes = materialize(valid_queries.orderBy(sample_key).limit(2 * settings.probes))
    ground_truth = materialize(_brute_force_knn(index.rows, probes, count))
    reach = index.reach_for(
        probes.orderBy(sample_key).limit(settings.probes), ground_truth
    )

    results = index.search(valid_queries, count, reach)
    with_totals = results.withColumn(
        "n_compared", F.expr("sum(n_compared) OVER (PARTITION BY query_id)")
    )
    candidates = with_totals.selectExpr(
        "*", "inline(arrays_zip(vec_ids, scores)) AS (vec_id, score)"
    )
    nearest = materialize(_select_top_k(candidates, count))
    recall_expr = f"{double_sql(_compute_recall(nearest, ground_truth))} AS recall"
    return nearest.selectExpr(
        "query_id", "rank", "vec_id", "score", "n_compared", recall_expr
    )


class _VectorIndex:
    """Distributed index of materialized vector ``rows``, each assigned to a region by the trunk."""

    def __init__(self, vectors: DataFrame, settings: ForestConfig) -> None:
        self._settings = settings
        n_vectors = vectors.count()
        sample_key = F.pmod(
            F.xxhash64("vec_id", F.lit(settings.seed)), F.lit(max(n_vectors, 1))
        )
        sample = vectors.where(sample_key < settings.trunk_sample)
        depth = required_depth(n_vectors, settings.region_rows)
        if n_vectors > settings.trunk_sample:
            depth = min(depth, required_depth(sample.count(), _SAMPLES_PER_REGION))
        self._project = partial(project, trees=1, depth=depth, seed=(settings.seed, 0))
        self._trunk, _ = ProjectionForest.grow(
            self._projections(sample) if depth else np.empty((0, 1, 0))
        )
        with_regions = self._with_column(
            vectors, "region long", partial(_assign_regions, self._trunk)
        )
        self.rows = materialize(with_regions)

    def search(self, queries: DataFrame, count: int, reach: float) -> DataFrame:
        """Search regions in rounds, cheapest first, returning results per query and local index."""
        search_fn = partial(_search_region, count=count, reach=reach)
        round_results = []
        queries = queries.withColumn("limit", F.lit(math.inf))
        region_ranks = range(1)
        while region_ranks.start < 2**self._trunk.depth:
            if round_results:
                limits = (
                    union_all(round_results)
                    .groupBy("query_id")
                    .agg(F.min("limit").alias("limit"))
                )
                with_limits = queries.drop("limit").join(limits, "query_id", "left")
                queries = with_limits.fillna(math.inf, "limit")
            plan_visits = partial(_get_next_regions, self._trunk, region_ranks)
            with_visits = materialize(
                self._with_column(queries, _VISITS_DDL, plan_visits)
            )
            queries = with_visits.where("size(visits) > 0")
            if round_results and queries.isEmpty():
                break
            visits = queries.selectExpr("* EXCEPT (visits)", "inline(visits)")
            round_results.append(
                materialize(self._in_groves(visits, search_fn, _SEARCH_RESULT_SCHEMA))
            )
            queries = queries.drop("visits")
            region_ranks = range(
                region_ranks.stop, _ROUND_GROWTH_FACTOR * region_ranks.stop
            )
        return union_all(round_results)

    def reach_for(self, probes: DataFrame, ground_truth: DataFrame) -> float:
        """Return the smallest ``reach`` that achieves the target recall on the probe queries."""
        true_neighbours = probes.join(ground_truth, "query_id")
        visits = self._with_column(
            true_neighbours, "cost double", partial(_compute_region_costs, self._trunk)
        )
        radii_df = self._in_groves(
            materialize(visits), _compute_required_radii, _SEARCH_RADIUS_SCHEMA
        )
        radii = [radius for (radius,) in radii_df.collect()] or [0.0]
        # Add a small margin so rounding error cannot exclude the neighbour on the boundary.
        return float(np.quantile(radii, self._settings.recall, method="higher")) * (
            1 + 1e-6
        )

    def _projections(self, sample: DataFrame) -> np.ndarray:
        """Collect only the sample's projections to the driver, one per vector and trunk level."""
        projected = self._with_column(
            sample,
            "along array<double>",
            lambda _, projections: list(projections[:, 0]),
        )
        return lists_to_matrix(projected.select("along").toArrow()["along"])[:, None]

    def _with_column(
        self, rows: DataFrame, column_ddl: str, compute: Callable
    ) -> DataFrame:
        """Add a column by applying ``compute`` to each batch and its trunk projections."""
        schema = rows.schema.toNullable().add(StructType.fromDDL(column_ddl)[0])
        project_fn = self._project
        field = to_arrow_schema(schema)[-1]

        def append_column(batches: Batches) -> Batches:
            for batch, unit_vectors in split_by_dimension(batches):
                yield batch.append_column(
                    field,
                    pa.array(compute(batch, project_fn(unit_vectors)), field.type),
                )

        return rows.mapInArrow(append_column, schema)

    def _in_groves(
        self, visits: DataFrame, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        """Cogroup materialized visits with their regions' rows, bounding both sides of each task."""
        settings = self._settings
        task_keys = [*_REGION_KEYS, "part", "block"]

        def count_partitions(
            rows: DataFrame, alias: str, partition_size: int
        ) -> DataFrame:
            return rows.groupBy(*_REGION_KEYS).agg(
                F.ceil(F.count("*") / partition_size).alias(alias)
            )

        def process_group(vector_table: pa.Table, visit_table: pa.Table) -> pa.Table:
            if not (len(vector_table) and len(visit_table)):
                return schema.empty_table()
            vector_table = vector_table.sort_by("vec_id")
            index_args = settings.trees, settings.leaf_rows, (settings.seed, 1)
            local_index = LocalIndex(
                vector_table["vec_id"].to_numpy(),
                to_unit_vectors(vector_table["embedding"]),
                *index_args,
            )
            return func(local_index, visit_table)

        vector_partitions = count_partitions(
            self.rows, "parts", 2 * settings.region_rows
        )
        partition_counts = stage_lookup_table(
            vector_partitions.join(
                count_partitions(visits, "blocks", _QUERIES_PER_TASK), _REGION_KEYS
            )
        )
        salted_vectors = self.rows.join(partition_counts, _REGION_KEYS).selectExpr(
            *self.rows.columns,
            "pmod(xxhash64(vec_id), parts) AS part",
            "explode(sequence(0, blocks - 1)) AS block",
        )
        salted_visits = visits.join(partition_counts, _REGION_KEYS).selectExpr(
            *visits.columns,
            "explode(sequence(0, parts - 1)) AS part",
            "pmod(xxhash64(query_id), blocks) AS block",
        )
        cogrouped = salted_vectors.groupBy(*task_keys).cogroup(
            salted_visits.groupBy(*task_keys)
        )
        return cogrouped.applyInArrow(process_group, from_arrow_schema(schema))


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return (
        get_vector_rows(embeddings)
        .where(IS_FINITE_NONZERO)
        .withColumn("width", F.size("embedding"))
    )


def _drop_excess_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector, as no others can be in a result."""
    digest_expr = "(xxhash64(embedding), xxhash64(width, embedding)) AS digest"
    digests = materialize(vectors.selectExpr("vec_id", digest_expr))
    numbered = with_running_totals(
        digests, ["digest"], ["vec_id"], {"copies": sum_of("1")}
    )
    excess_ids = numbered.where(F.col("copies_before") >= max_copies).select("vec_id")
    return vectors.join(stage_lookup_table(excess_ids), "vec_id", "left_anti")


def _brute_force_knn(rows: DataFrame, probes: DataFrame, count: int) -> DataFrame:
    """Find exact neighbours for a small query set, with ``region`` and lowest score ``least``."""
    probes_by_dimension = {
        unit_vectors.shape[1]: (batch["query_id"].to_numpy(), unit_vectors)
        for batch, unit_vectors in split_by_dimension(
            probes.toArrow().combine_chunks().to_batches()
        )
    }

    def score_batches(batches: Batches) -> Batches:
        for batch, unit_vectors in split_by_dimension(batches):
            if unit_vectors.shape[1] in probes_by_dimension:
                query_ids, query_vectors = probes_by_dimension[unit_vectors.shape[1]]
                scores = query_vectors @ unit_vectors.T
                k = min(count + 1, len(batch))
                top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
                columns = {
                    name: batch[name].take(top_indices.ravel())
                    for name in ("vec_id", "region")
                }
                columns["score"] = np.take_along_axis(
                    scores, top_indices, axis=1
                ).ravel()
                yield pa.record_batch({"query_id": query_ids.repeat(k)} | columns)

    candidates = rows.mapInArrow(
        score_batches, "query_id long, vec_id long, region long, score double"
    )
    ground_truth = _select_top_k(candidates.where("query_id != vec_id"), count)
    return ground_truth.selectExpr(
        "*", "min(score) OVER (PARTITION BY query_id) AS least"
    )


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("*", rank_expr).where(F.col("rank") <= count)


def _compute_recall(nearest: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of probe results that score at least as high as the true k-th neighbour."""
    paired = nearest.join(
        ground_truth.select("query_id", "rank", "least"), ["query_id", "rank"]
    )
    return paired.selectExpr("avg(int(score >= least - 1e-12))").first()[0]


def _assign_regions(
    trunk: ProjectionForest, _: pa.RecordBatch, projections: np.ndarray
) -> np.ndarray:
    return trunk.descend(projections)


def _get_next_regions(
    trunk: ProjectionForest,
    turns: range,
    queries: pa.RecordBatch,
    projections: np.ndarray,
) -> list[list[tuple[int, float]]]:
    """Return each query's (region, cost) pairs at queue positions ``turns``, up to its cost limit."""

    def get_regions_within_limit(
        projection: np.ndarray, limit: float
    ) -> list[tuple[int, float]]:
        eligible_leaves = takewhile(
            lambda leaf: leaf[0] <= limit, trunk.leaves(projection)
        )
        return [
            (region, cost)
            for cost, _, region in islice(eligible_leaves, turns.start, turns.stop)
        ]

    return list(
        map(get_regions_within_limit, projections, queries["limit"].to_pylist())
    )


def _compute_region_costs(
    trunk: ProjectionForest, visits: pa.RecordBatch, projections: np.ndarray
) -> list[float]:
    return [
        next(cost for cost, _, leaf in trunk.leaves(projection) if leaf == region)
        for projection, region in zip(
            projections, visits["region"].to_pylist(), strict=True
        )
    ]


def _search_region(
    grove: LocalIndex, visits: pa.Table, *, count: int, reach: float
) -> pa.Table:
    query_vectors = to_unit_vectors(visits["embedding"])
    query_ids, costs, limits = (
        visits[name].to_pylist() for name in ("query_id", "cost", "limit")
    )
    search = partial(grove.search, count=count, reach=reach)
    results = map(
        search, query_ids, query_vectors, grove.project(query_vectors), costs, limits
    )
    return pa.table(
        [query_ids, *map(list, zip(*results, strict=True))],
        schema=_SEARCH_RESULT_SCHEMA,
    )


def _compute_required_radii(grove: LocalIndex, visits: pa.Table) -> pa.Table:
    vec_ids, region_costs, min_scores = (
        visits[name].to_pylist() for name in ("vec_id", "cost", "least")
    )
    leaf_costs = map(
        grove.cost_to_find,
        vec_ids,
        grove.project(to_unit_vectors(visits["embedding"])),
        region_costs,
    )
    radii = np.array(list(leaf_costs)) / list(map(squared_distance, min_scores))
    return pa.table({"reach": radii[np.isfinite(radii)]})
