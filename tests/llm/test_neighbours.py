import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import make_embeddings_df, read_sample_column
from wardsignal.llm import neighbours, queries
from wardsignal.llm.neighbours import ForestConfig, nearest_neighbours
from wardsignal.llm.projection_trees import ProjectionForest, project


def collect_neighbours(result):
    rows_by_query = defaultdict(list)
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    return rows_by_query


def search(spark, vectors, query_stride, **options):
    df = make_embeddings_df(
        spark, [(i, 0, vector) for i, vector in enumerate(vectors.tolist())]
    )
    return collect_neighbours(
        nearest_neighbours(df, df.filter(f"vec_id % {query_stride} = 0"), **options)
    )


def validate_and_compute_recall(rows_by_query, vectors, query_stride, count=5):
    """Validate each query's ranks, scores and ordering, and return recall against exact search."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(rows_by_query) == list(range(0, len(vectors), query_stride))
    hits = 0
    for query_id, rows in rows_by_query.items():
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -math.inf
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, count + 1)) and len(
            set(ids)
        ) == count
        assert [row.score for row in rows] == pytest.approx(
            similarities[ids], abs=1e-14
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(set(ids) & set(np.argsort(-similarities, kind="stable")[:count]))
    return hits / (count * len(rows_by_query))


def test_forest_visits_each_leaf_once_in_ascending_cost_order():
    vectors = np.random.default_rng(0).normal(size=(101, 6))
    projections = project(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 3, 4, (0,)
    )
    forest, members = ProjectionForest.grow(projections)
    for tree, leaves in enumerate(members):
        assert {len(rows) for rows in leaves} == {6, 7}
        leaf_ids = forest.descend(projections, tree)
        assert all((leaf_ids[rows] == leaf).all() for leaf, rows in enumerate(leaves))

    visited = list(forest.leaves(projections[7]))
    assert (
        visited == sorted(visited)
        and len({leaf[1:] for leaf in visited}) == len(visited) == 48
    )
    assert all(
        cost == 0 and 7 in members[tree][leaf] for cost, tree, leaf in visited[:3]
    )


def test_clustered_vectors_reach_high_recall_with_few_comparisons(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(120, 32))[rng.integers(120, size=12_000)]
    vectors += rng.normal(size=vectors.shape) * 0.25
    actual = search(
        spark, vectors, 20, settings=ForestConfig(region_rows=512, probes=100)
    )
    assert validate_and_compute_recall(actual, vectors, 20) > 0.93
    assert np.mean([rows[0].n_compared for rows in actual.values()]) < len(vectors) / 10


def test_unclustered_vectors_in_split_regions_reach_reported_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 100)
    vectors = np.random.default_rng(2).normal(size=(5000, 48))
    config = ForestConfig(trees=8, region_rows=256, trunk_sample=50, probes=128)
    actual = search(spark, vectors, 20, count=3, settings=config)
    assert (
        0.93
        < validate_and_compute_recall(actual, vectors, 20, 3)
        == pytest.approx(actual[0][0].recall)
    )


def test_handles_skew_from_duplicate_and_near_duplicate_vectors(spark, many_partitions):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + rng.normal(size=(1000, 16)) * 1e-3
    actual = search(spark, vectors, 10, settings=ForestConfig(region_rows=300))
    assert validate_and_compute_recall(actual, vectors, 10) > 0.95
    assert [row.vec_id for row in actual[0]] == [3, 6, 9, 12, 15]
    assert [row.vec_id for row in actual[2970]] == [0, 3, 6, 9, 12]
    assert actual[2970][0].n_compared < 300


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    vectors = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, None),
        (None, [1.0, 0.0]),
        (2, [0.0, 1e300]),
    ]
    vectors += [
        (3, [-1e-300, 0.0]),
        (-4, [0.0, -2.0]),
        (5, [1.0, 2.0, 2.0]),
        (6, [0.0, 0.0, 1.0]),
    ]
    vectors += [(7, [1.0]), *enumerate(invalid_vectors, 10)]
    df = make_embeddings_df(spark, [(i, None, vector) for i, vector in vectors])
    actual = collect_neighbours(
        nearest_neighbours(df, df, settings=ForestConfig(region_rows=2))
    )
    assert {
        i: [(row.vec_id, row.score) for row in rows] for i, rows in actual.items()
    } == {
        1: [(-4, 0.0), (2, 0.0), (3, -1.0)],
        2: [(1, 0.0), (3, 0.0), (-4, -1.0)],
        3: [(-4, 0.0), (2, 0.0), (1, -1.0)],
        -4: [(1, 0.0), (3, 0.0), (2, -1.0)],
        5: [(6, 2 / 3)],
        6: [(5, 2 / 3)],
    }


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    empty_df = make_embeddings_df(spark, [])
    embeddings_df = make_embeddings_df(spark, [(1, 0, [1.0]), (2, 0, [2.0])])
    assert nearest_neighbours(empty_df, embeddings_df).collect() == []
    assert nearest_neighbours(embeddings_df, empty_df).collect() == []
    with pytest.raises(ValueError, match="recall"):
        ForestConfig(recall=0)


def test_job_has_expected_schema_and_recall_on_sample_data(spark, source):
    vectors = read_sample_column(source, "embeddings", "vec_id", "embedding")
    result = queries.embedding_neighbours(spark, source)
    assert [dtype for _, dtype in result.dtypes[:4]] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        validate_and_compute_recall(
            collect_neighbours(result),
            np.array([vectors[i] for i in sorted(vectors)]),
            50,
        )
        >= 0.95
    )
