import math
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, make_embeddings_df
from wardsignal.llm import embedding_dedup, queries
from wardsignal.llm.embedding_dedup import embedding_duplicates
from wardsignal.llm.sql import load_sql


def brute_force_dedup(ids, labels, vectors, min_cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= min_cosine) & np.equal.outer(labels, labels),
        1,
    )
    edges = [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = brute_force.find_components(ids, edges)
    return {i: (i, degrees[i], component_ids[i], component_ids[i] == i) for i in ids}


@pytest.fixture
def work(monkeypatch):
    """Record how many blocks the join creates and how many vectors it sends for comparison."""
    original_fn = embedding_dedup._meetings
    metrics = {}

    def record_metrics(sequence_df, *args):
        candidates_df = original_fn(sequence_df, *args)
        metrics.update(
            blocks=sequence_df.filter("size IS NOT NULL").count(),
            sent=candidates_df.count(),
        )
        return candidates_df

    monkeypatch.setattr(embedding_dedup, "_meetings", record_metrics)
    return metrics


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_edges_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(900, 5)) * [1, 1, 1, 0.6, 0.3]
    cluster = scattered[0] + rng.normal(size=(300, 5)) * 0.02
    vectors = np.vstack([scattered, cluster, scattered[:30], 3 * scattered[30:60]])
    labels = (np.arange(len(vectors)) % 5 == 4).astype(int)
    ids = (rng.permutation(len(vectors)) - 100).tolist()

    expected = brute_force_dedup(ids, labels, vectors, 0.97)
    assert 100 < sum(is_kept for *_, is_kept in expected.values()) < 800

    df = make_embeddings_df(
        spark, zip(ids, labels.tolist(), vectors.tolist(), strict=True)
    )
    assert (
        collect_by_id(
            embedding_duplicates(df, cosine=0.97, axes=3, block_rows=block_rows)
        )
        == expected
    )


def test_high_dimensional_clusters_skip_cross_cluster_comparisons(spark, work):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 64))[rng.integers(40, size=6000)]
    vectors += rng.normal(size=vectors.shape) * 0.28
    ids = list(range(len(vectors)))
    labels = [0] * len(vectors)
    expected = brute_force_dedup(ids, labels, vectors, 0.93)
    assert 30 < np.mean([row[1] for row in expected.values()]) < 120

    df = make_embeddings_df(spark, zip(ids, labels, vectors.tolist(), strict=True))
    assert collect_by_id(embedding_duplicates(df, block_rows=128)) == expected
    # Comparing against every block of 128 vectors would replicate each vector 47 times.
    assert work["sent"] < 5 * len(vectors) and work["blocks"] < len(vectors) / 5


def test_large_near_duplicate_group_is_counted_without_pairwise_comparisons(
    spark, work
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 64))
    vectors[::3] = vectors[0] + vectors[::3] * 0.05
    ids = list(range(len(vectors)))
    labels = [0] * len(vectors)
    df = make_embeddings_df(spark, zip(ids, labels, vectors.tolist(), strict=True))
    actual = collect_by_id(embedding_duplicates(df, block_rows=64))
    assert actual == brute_force_dedup(ids, labels, vectors, 0.93)
    assert actual[0].n_links == 999 and work["sent"] == 0


def test_near_duplicate_cluster_with_border_points_and_exact_duplicates(spark):
    rng = np.random.default_rng(1)
    centroid = np.full(16, 0.25)
    cluster = centroid + rng.normal(size=(700, 16)) * 0.01
    border_points = centroid + rng.normal(size=(100, 16)) * 0.09
    vectors = np.vstack(
        [cluster, cluster[:50], border_points, rng.normal(size=(650, 16))]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = [0] * len(vectors)

    df = make_embeddings_df(spark, zip(ids, labels, vectors.tolist(), strict=True))
    actual = collect_by_id(embedding_duplicates(df, axes=2, block_rows=16))
    assert actual == brute_force_dedup(ids, labels, vectors, 0.93)


def test_vectors_differing_only_outside_projection_axes_are_not_duplicates(spark):
    vectors = np.vstack(
        [np.eye(8), np.eye(8)[:1] + np.linspace(0, 0.1, 9)[:, None] * np.eye(8)[1]]
    )
    higher_dim_rows = [
        (20 + sign, 0, [1.0, *[0.0] * 7, 0.5 * sign]) for sign in (-1, 1)
    ]
    ids = list(range(len(vectors)))
    labels = [0] * len(vectors)
    df = make_embeddings_df(
        spark, [*zip(ids, labels, vectors.tolist(), strict=True), *higher_dim_rows]
    )
    singletons = {i: (i, 0, i, True) for i, *_ in higher_dim_rows}
    actual = collect_by_id(embedding_duplicates(df, axes=1, block_rows=1))
    assert actual == brute_force_dedup(ids, labels, vectors, 0.93) | singletons


def test_invalid_vectors_are_unmatched_and_duplicate_ids_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *((1, 0, [1.0, 0.0]), (1, 0, [1.0, 0.0]), (1, 0, None), (None, 0, [1.0, 0.0])),
        *((2, 0, [1e300, 1e298]), (3, 0, [1e-300, -0.0]), (4, 0, [1.0, -0.0])),
        *((5, 1, [1.0, 0.0]), (6, None, [1.0, 0.0]), (7, None, [1.0, 0.0])),
        *((8, 0, [1.0, 0.0, 0.0]), (9, 0, [1.0, 0.0, 0.1]), (10, 0, [-1.0, 0.0])),
        *((20 + i, 0, vector) for i, vector in enumerate(invalid_vectors * 2)),
    ]
    actual = collect_by_id(embedding_duplicates(make_embeddings_df(spark, rows)))
    matched = {
        i: (row.n_links, row.component_id) for i, row in actual.items() if row.n_links
    }
    assert matched == {1: (3, 1), 2: (3, 1), 3: (3, 1), 4: (3, 1), 8: (1, 8), 9: (1, 8)}
    assert len(actual) == 22 and sum(row.kept for row in actual.values()) == 18


def test_distant_spans_are_never_paired(spark):
    corner_expr = "array(double(id), 1, 1, 1, 1, 1, 1, 1)"
    spans_df = spark.range(100).selectExpr(
        "0 AS label",
        "1 AS width",
        "id AS span",
        f"{corner_expr} AS low",
        f"{corner_expr} AS high",
    )
    pairs = embedding_dedup._pair_spans(spans_df, 1.5).select("a", "b").collect()
    assert sorted(pairs) == [(a, b) for a in range(100) for b in (a, a + 1) if b < 100]


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(make_embeddings_df(spark, [])).collect() == []


def test_embedding_groups_matches_reference_sql(spark, small_source):
    result_df = queries.embedding_groups(spark, small_source, cosine=0.33)
    assert result_df.filter("NOT kept").count() > 20
    assert_matches_sql(
        result_df, small_source, load_sql("embedding_groups").replace("0.93", "0.33")
    )
