import math
import string
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.brute_force import unsigned_xxhash64
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    prose,
    read_sample_column,
    read_sample_texts,
    make_dirty_documents_df,
)
from wardsignal.llm import queries
from wardsignal.llm.factorization import (
    FactorizationMachine,
    CsrMatrix,
    TrainingConfig,
    fit_factorization_machine,
)
from wardsignal.llm.quality import fit_quality_model, score_quality
from wardsignal.sources.literals import create_local_dataframe

SPARSE_ROWS = CsrMatrix(
    np.array([0, 3, 4, 6]), np.array([0, 2, 3, 1, 2, 4]), np.linspace(-1, 2, 6)
)
PARAMETER_MATRIX = np.random.default_rng(0).normal(size=(5, 4))


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def make_factorization_machine(params):
    return FactorizationMachine(params[:, 0], params[:, 1:])


def test_probabilities_match_explicit_pairwise_interactions():
    model = make_factorization_machine(PARAMETER_MATRIX)
    for row_index, probability in enumerate(model.probabilities(SPARSE_ROWS)):
        _, indices, values = SPARSE_ROWS.take(np.array([row_index]))
        margin = model.weights[indices] @ values + sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(zip(indices, values, strict=True), 2)
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_log_loss_gradient_matches_finite_differences():
    labels = np.array([1.0, 0.0, 0.5])

    def log_loss(params):
        p = make_factorization_machine(params).probabilities(SPARSE_ROWS)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    steps = 1e-6 * np.eye(PARAMETER_MATRIX.size).reshape(-1, *PARAMETER_MATRIX.shape)
    numerical_gradient = [
        (log_loss(PARAMETER_MATRIX + step) - log_loss(PARAMETER_MATRIX - step)) / 2e-6
        for step in steps
    ]
    _, gradient = make_factorization_machine(PARAMETER_MATRIX).gradient(
        SPARSE_ROWS, labels
    )
    np.testing.assert_allclose(gradient.ravel(), numerical_gradient, atol=1e-6)


def test_training_uses_every_row_even_with_low_min_steps():
    features = CsrMatrix(np.arange(501), np.arange(500), np.ones(500))
    labels = np.arange(500) % 2
    model = fit_factorization_machine(
        features, labels, 500, TrainingConfig(min_steps=2)
    )
    np.testing.assert_array_equal(np.sign(model.weights), 2 * labels - 1)


def test_model_learns_interaction_between_word_and_site(spark):
    rows = [
        (i, ("recipe", "casino")[i % 2], ("north", None)[i // 2 % 2]) for i in range(80)
    ]
    documents = create_local_dataframe(
        spark, rows, "doc_id long, text string, site string"
    )
    true_labels = {i: int(i % 2 == i // 2 % 2) for i in range(80)}
    labels_df = make_labels_df(spark, list(true_labels.items())[:60])
    model = fit_quality_model(documents, labels_df, metadata=["site"], max_rows=40)
    predictions = collect_by_id(score_quality(documents, model))
    assert {i: round(row.score) for i, row in predictions.items()} == true_labels


def test_edge_case_texts_and_labels_produce_valid_scores(spark):
    def make_low_quality_text(word_count, seed):
        return prose(word_count, seed).replace(" ", "$$$ ")

    texts = {i: (prose if i % 2 else make_low_quality_text)(40, i) for i in range(40)}
    labels = [(i, i % 2) for i in texts] + [
        (0, 0),
        (1, None),
        (2, 7),
        (3, 0),
        (None, 1),
        (99, 1),
    ]
    texts |= {
        50: None,
        51: "",
        52: prose(40, 52),
        53: prose(200, 53) + make_low_quality_text(60_000, 53),
    }
    documents = make_dirty_documents_df(spark, texts)
    model = fit_quality_model(documents, make_labels_df(spark, labels))
    scores = {
        i: row.score
        for i, row in collect_by_id(score_quality(documents, model)).items()
    }
    assert scores.keys() == texts.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[50] == scores[51] and scores[52] > 0.8 and scores[53] < 0.3
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_score_is_one_half_without_labels(spark):
    documents = make_documents_df(spark, [(1, "words")])
    model = fit_quality_model(documents, make_labels_df(spark, []))
    assert score_quality(documents, model).collect() == [(1, 0.5)]


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, source, tmp_path
):
    true_labels = read_sample_column(source, "labels", "doc_id", "quality")
    held_out_ids = [i for i in true_labels if zlib.crc32(str(i).encode()) % 5 == 0]
    flipped_labels = true_labels | {i: 1 - true_labels[i] for i in held_out_ids}
    labels_table = pa.table(
        {"doc_id": list(flipped_labels), "quality": list(flipped_labels.values())}
    )
    pq.write_table(labels_table, tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{source}/documents.parquet"), tmp_path / "documents.parquet"
    )

    predictions = collect_by_id(queries.document_quality(spark, source))
    assert [i for i in true_labels if predictions[i].held_out] == held_out_ids
    assert (
        np.mean([predictions[i].predicted == true_labels[i] for i in held_out_ids])
        >= 0.93
    )
    assert collect_by_id(queries.document_quality(spark, str(tmp_path))) == predictions


def reference_features(text):
    """Return sparse features by index: hashed words, then text length, then structural statistics."""
    data = text.encode()
    words = data.lower().split()
    lines = data.split(b"\n")
    size = max(len(data), 1)
    counts = Counter(xxhash.xxh3_64_intdigest(word) % 2**15 for word in words)
    features = {index: math.sqrt(count / len(words)) for index, count in counts.items()}
    length_bucket = str(float(math.ceil(math.log2(1 + len(text)))))
    features[2**15 + unsigned_xxhash64("n_chars", length_bucket) % 2**14] = 0.5

    char_classes = [
        string.ascii_uppercase,
        string.digits,
        " \t",
        "\n",
        ".,;:",
        "!?",
        "|",
    ]
    char_classes += ["#$%&*+=@^_~\\", "()[]{}<>/", "".join(map(chr, range(128, 256)))]
    class_ratios = [
        sum(data.count(ord(char)) for char in chars) / size for chars in char_classes
    ]
    statistics = [1, *map(math.sqrt, class_ratios), math.log2(1 + len(words)) / 20]
    statistics += [x / max(len(words), 1) for x in (size / 16, len(counts))]
    statistics += [math.hypot(*counts.values()) / max(len(words), 1)]
    statistics += [1 - len(set(lines)) / len(lines)]
    for i, value in enumerate(np.minimum(statistics, 1)):
        offset = 2**15 + 2**14 + 18 * i
        features |= {offset: value, offset + 1 + int(16 * value): 0.5}
    return features


def test_training_sample_stops_at_last_whole_document_within_max_bytes(spark):
    texts = {i: prose(3000 if i % 3 else 30, i) for i in range(12)}
    documents = make_documents_df(spark, texts.items())
    labels = [(i, i % 2) for i in texts]
    ordered_ids = sorted(texts, key=lambda i: unsigned_xxhash64(i) ^ 2**63)
    # Exclude the length feature, which is unused because there is no metadata here.
    six_doc_bytes = sum(
        8 * (len(reference_features(texts[i])) - 1) for i in ordered_ids[:6]
    )

    def fit_weights(**limits):
        return fit_quality_model(
            documents, make_labels_df(spark, labels), **limits
        ).machine.weights

    five_doc_weights = fit_weights(max_rows=5)
    np.testing.assert_array_equal(
        fit_weights(max_bytes=six_doc_bytes - 1), five_doc_weights
    )
    assert np.count_nonzero(fit_weights(max_bytes=six_doc_bytes)) > np.count_nonzero(
        five_doc_weights
    )


def dense_probabilities(x, params):
    interactions = ((x @ params[:, 1:]) ** 2 - x**2 @ params[:, 1:] ** 2).sum(
        axis=1
    ) / 2
    return 1 / (1 + np.exp(-x @ params[:, 0] - interactions))


def test_job_matches_dense_numpy_reference(spark, small_source):
    sparse_rows = {
        i: reference_features(text)
        for i, text in read_sample_texts(small_source).items()
    }
    true_labels = read_sample_column(small_source, "labels", "doc_id", "quality")
    train_ids = [i for i in true_labels if zlib.crc32(str(i).encode()) % 5]
    sampled_ids = sorted(train_ids, key=lambda i: unsigned_xxhash64(i) ^ 2**63)[:30]
    indices = sorted({index for i in sampled_ids for index in sparse_rows[i]})
    dense_rows = {
        i: [row.get(index, 0) for index in indices] for i, row in sparse_rows.items()
    }

    x = np.array([dense_rows[i] for i in sampled_ids])
    y = np.array([true_labels[i] for i in sampled_ids])
    params = np.insert(
        np.random.default_rng(0).normal(0, 0.01, (len(indices), 8)), 0, 0, axis=1
    )
    squared_gradient_sum = 1e-4
    for _ in range(400):
        errors = (dense_probabilities(x, params) - y) / len(y)
        factors = params[:, 1:]
        factor_gradient = (
            x.T @ (errors[:, None] * (x @ factors)) - (errors @ x**2)[:, None] * factors
        )
        gradient = np.column_stack([errors @ x, factor_gradient]) + 1e-3 * params
        squared_gradient_sum = squared_gradient_sum + gradient**2
        params -= 0.05 * gradient / np.sqrt(squared_gradient_sum)

    predictions = collect_by_id(
        queries.document_quality(spark, small_source, max_rows=30)
    )
    expected = dense_probabilities(np.array(list(dense_rows.values())), params)
    np.testing.assert_allclose(
        [predictions[i].score for i in dense_rows], expected, atol=1e-5
    )
    assert [predictions[i].predicted for i in dense_rows] == (expected >= 0.3).tolist()
