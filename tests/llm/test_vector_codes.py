import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, make_embeddings_df, read_sample_column
from wardsignal.llm import queries, vector_codes
from wardsignal.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    equal_average_search,
    fit_codebooks,
    read_codes,
)


def find_nearest_codeword(subvector, codebook):
    distances = [
        sum((x - y) ** 2 for x, y in zip(subvector, codeword, strict=True))
        for codeword in codebook
    ]
    return distances.index(min(distances)), min(distances)


def reference_report(
    vectors, labels, num_subspaces=8, num_codewords=16, num_iterations=6
):
    ids = sorted(vectors)
    int_vectors = [[math.floor(4096 * x) for x in vectors[i]] for i in ids]
    subspace_dim = len(int_vectors[0]) // num_subspaces
    codebook_values = []
    subspace_matches = []
    for start in range(0, num_subspaces * subspace_dim, subspace_dim):
        subvectors = [vector[start : start + subspace_dim] for vector in int_vectors]
        codebook = subvectors[:num_codewords]
        for _ in range(num_iterations):
            assignments = [
                find_nearest_codeword(subvector, codebook)[0]
                for subvector in subvectors
            ]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, cluster in zip(subvectors, assignments, strict=True)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(values) // len(members) for values in zip(*members, strict=True)
                ]
        codebook_values += [str(value) for codeword in codebook for value in codeword]
        subspace_matches.append(
            [find_nearest_codeword(subvector, codebook) for subvector in subvectors]
        )

    digest = hashlib.sha256(",".join(codebook_values).encode()).hexdigest()
    rows = {}
    error_by_label = Counter()
    for i, matches in zip(ids, zip(*subspace_matches, strict=True), strict=True):
        rows[i] = (
            i,
            "".join(f"{index:02x}" for index, _ in matches),
            sum(d for _, d in matches),
        )
        error_by_label[labels[i]] += rows[i][2]
    return {i: (*row, error_by_label[labels[i]], digest) for i, row in rows.items()}


POINTS = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=12
)


@given(POINTS, POINTS)
def test_search_matches_brute_force_including_ties(points, codewords):
    actual = equal_average_search(np.array(points), np.array(codewords))
    assert list(zip(*actual, strict=True)) == [
        find_nearest_codeword(point, codewords) for point in points
    ]


def test_search_includes_codeword_on_pruning_bound():
    nearest, distances = equal_average_search(
        np.array([[0, 0]]), np.array([[1, 1], [1, -1]])
    )
    assert (nearest.tolist(), distances.tolist()) == ([0], [2])


def test_search_prunes_codewords_with_distant_sums(monkeypatch):
    squared_distances = vector_codes._squared_distances
    batch_sizes = []
    monkeypatch.setattr(
        vector_codes,
        "_squared_distances",
        lambda a, b: batch_sizes.append(len(a)) or squared_distances(a, b),
    )
    rng = np.random.default_rng(0)
    points = rng.integers(10_000, size=(1000, 1)) + rng.integers(20, size=(1000, 8))
    equal_average_search(points, points[:256])
    assert sum(batch_sizes) < 2 * len(points)


def test_embedding_codes_match_reference_on_sample(spark, small_source):
    vectors, labels = (
        read_sample_column(small_source, "embeddings", "vec_id", name)
        for name in ("embedding", "label")
    )
    assert collect_by_id(
        queries.embedding_codes(spark, small_source)
    ) == reference_report(vectors, labels)


@pytest.mark.parametrize("size", [3, 700])
def test_embedding_codes_handle_malformed_and_duplicate_rows(
    spark, tmp_path, many_partitions, size
):
    rng = np.random.default_rng(size)
    vectors = {i - 2: (rng.integers(-2, 3, 16) / 8191).tolist() for i in range(size)}
    vectors |= {-9: [0.0] * 16, -8: [0.0] * 16, -7: [1.5] + [0.0] * 15}
    labels = {i: [None, 1, 1, 2][i % 4] for i in vectors}
    rows = [
        (i, labels[i], vector) for i, vector in (vectors | {-8: [], -7: [1.5]}).items()
    ]
    invalid_vectors = [None, [1.0, None], [math.nan] * 99, [-math.inf]]
    rows += [*rows[:2], (0, 5, None), (None, 1, [9.0] * 16)]
    rows += [(-20 - i, 1, vector) for i, vector in enumerate(invalid_vectors)]
    make_embeddings_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_by_id(
        queries.embedding_codes(spark, str(tmp_path))
    ) == reference_report(vectors, labels)


def test_reconstruction_error_matches_reported_error(spark):
    vectors = np.random.default_rng(1).integers(-500, 500, (400, 6)) / 64
    embeddings_df = make_embeddings_df(
        spark, [(i, 0, vector) for i, vector in enumerate(vectors.tolist())]
    )
    codebooks = fit_codebooks(embeddings_df, parts=3, entries=200, rounds=2, scale=64)
    codes_df = encode_vectors(embeddings_df, codebooks)
    decoded = collect_by_id(decode_vectors(codes_df, codebooks))
    for i, row in collect_by_id(codes_df).items():
        assert np.square(64 * (vectors[i] - decoded[i].embedding)).sum() == row.error


@pytest.mark.parametrize("size", [0, 40])
def test_saved_codebooks_decode_and_reproduce_codes(spark, tmp_path, size):
    vectors = np.random.default_rng(2).integers(-500, 500, (size, 8)) / 4096
    embeddings_df = make_embeddings_df(
        spark, [(i, 0, vector) for i, vector in enumerate(vectors.tolist())]
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    with pytest.raises(FileNotFoundError):
        read_codes(spark, str(tmp_path / "codes"))
    report_df = queries.embedding_codes(
        spark, str(tmp_path), parts=2, rounds=1, output=str(tmp_path)
    )

    codes_df, codebooks = read_codes(spark, str(tmp_path / "codes"))
    decoded = collect_by_id(decode_vectors(codes_df, codebooks))
    errors = {
        i: np.square(4096 * (vectors[i] - row.embedding)).sum()
        for i, row in decoded.items()
    }
    assert (
        errors == {i: row.error for i, row in collect_by_id(report_df).items()}
        and len(errors) == size
    )
    assert collect_by_id(
        encode_vectors(embeddings_df, codebooks, "label")
    ) == collect_by_id(codes_df)


def test_handles_no_vectors_and_rejects_overflow(spark):
    null_vector_df = make_embeddings_df(spark, [(1, 1, None)])
    assert encode_vectors(null_vector_df, fit_codebooks(null_vector_df)).collect() == []
    with pytest.raises(ValueError, match="lower the scale"):
        fit_codebooks(make_embeddings_df(spark, [(1, 1, [1e30])]))
    with pytest.raises(ValueError, match="at most 256"):
        fit_codebooks(null_vector_df, entries=257)
