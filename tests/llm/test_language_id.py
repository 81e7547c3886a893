import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm.brute_force import unsigned_xxhash64
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    prose,
    read_sample_column,
    make_dirty_documents_df,
    with_conflicting_columns,
)
from wardsignal.llm import queries
from wardsignal.llm.language_id import (
    LanguageModel,
    CharNgramHasher,
    fit_language_model,
    identify_languages,
)
from wardsignal.sources.literals import create_local_dataframe

ALPHABETS = {"el": "αβγδεζηθ", "xa": "aeioulmn", "xb": "aeiotksr"}
TRAINING_ROWS = [
    (100 * lang_index + i, prose(5 + i, (lang, i), alphabet), lang)
    for lang_index, (lang, alphabet) in enumerate(ALPHABETS.items())
    for i in range(12)
]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "xc"),
        (901, "12 + 3", "xc"),
        (902, "zzz", None),
        (None, "zzz", "xc"),
    ]
    return fit_language_model(
        make_labelled_df(spark, [*TRAINING_ROWS, *TRAINING_ROWS[:5], *invalid_rows])
    )


def test_kernel_equals_normalized_shared_ngram_count():
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        }

    texts = ["Banana", "bandana 😀", "x" * 70_000 + "ban"]
    _, features = CharNgramHasher(longest=3, bits=20).features(texts)
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets] for a in ngram_sets
    ]
    np.testing.assert_allclose(features @ features.T, expected)


def test_model_matches_exact_kernel_ridge_when_all_texts_are_landmarks(model):
    feature_indices, features = model.spectrum.features(
        [text for _, text, _ in TRAINING_ROWS]
    )
    kernel = features @ features.T
    targets = np.equal.outer([lang for *_, lang in TRAINING_ROWS], model.languages)
    expected = kernel @ np.linalg.solve(kernel + 0.01 * np.eye(len(kernel)), targets)
    np.testing.assert_allclose(
        features @ model.weights[feature_indices], expected, atol=1e-4
    )


def test_edge_case_texts_get_valid_predictions(spark, model):
    texts = {
        1: None,
        2: "",
        3: "12 !? ½",
        4: "ΑΒΓ",
        5: prose(9, 5, ALPHABETS["xa"]),
        6: "中",
    }
    texts[7] = "1 " * 200_000 + prose(20, 7, ALPHABETS["xb"])
    predictions = collect_by_id(
        identify_languages(make_dirty_documents_df(spark, texts), model)
    )
    assert [predictions[i][1:] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert [predictions[i].lang_pred for i in (4, 5, 7)] == ["el", "xa", "xb"]
    assert predictions[6].lang_pred in ALPHABETS and len(predictions) == 7
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = fit_language_model(make_labelled_df(spark, []))
    result = identify_languages(
        make_documents_df(spark, [(1, "words")]), untrained_model
    )
    assert result.collect() == [(1, "und", 0.0)]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = LanguageModel(
        ("aa", "bb", "cc"), np.tile([0.5, 1, 1], (2**8, 1)), CharNgramHasher(bits=8)
    )
    assert identify_languages(
        make_documents_df(spark, [(1, "x")]), tied_model
    ).collect() == [(1, "bb", 0.4)]


def test_landmark_count_scales_with_language_count(spark):
    alphabets = {
        f"x{i}": "".join(chr(0x4E00 + 2 * i + k) for k in range(3)) for i in range(300)
    }
    texts = [
        (prose(12, (lang, i), alphabet), lang)
        for i in range(4)
        for lang, alphabet in alphabets.items()
    ]
    labelled_df = make_labelled_df(spark, [(i, *row) for i, row in enumerate(texts)])
    model = fit_language_model(
        labelled_df.where("doc_id >= 300"), spectrum=CharNgramHasher(bits=13)
    )
    predictions = collect_by_id(
        identify_languages(labelled_df.where("doc_id < 300"), model)
    )
    assert [predictions[i].lang_pred for i in range(300)] == list(alphabets)


def plain_features(text):
    """Return the L2-normalized binary vector of the text's hashed character n-grams."""
    padded = f" {text.lower()} "
    vector = np.zeros(2**17)
    for ngram in {
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    }:
        ngram_hash = 0x9E3779B1
        for character in ngram:
            ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B1 % 2**32
        vector[ngram_hash >> 15] = 1
    return vector / np.linalg.norm(vector)


def test_job_matches_numpy_reference_without_label_leakage(
    spark, small_source, tmp_path
):
    documents = pd.read_parquet(f"{small_source}/documents.parquet").set_index("doc_id")
    is_held_out = np.array(
        [zlib.crc32(str(i).encode()) % 3 == 1 for i in documents.index]
    )
    documents.loc[is_held_out, "lang"] = "misleading"
    documents.reset_index().to_parquet(tmp_path / "documents.parquet")
    options = {"rows_per_language": 20, "landmarks": 24}
    predictions = collect_by_id(
        queries.document_languages(spark, str(tmp_path), **options)
    )

    has_letter = documents.text.map(lambda text: any(map(str.isalpha, text)))
    train = documents[~is_held_out & has_letter].copy()
    train["draw"] = [
        unsigned_xxhash64(i, "language") % 2**40 / 2**40 for i in train.index
    ]
    sample = train[train.draw * train.groupby("lang").draw.transform("size") < 20]
    landmark_rows = (
        sample.sort_values("draw").groupby("lang").head(24 // train.lang.nunique())
    )
    assert len(landmark_rows) < len(sample) < len(train)
    landmarks = np.array(list(map(plain_features, landmark_rows.text)))
    targets = pd.get_dummies(sample.lang)
    kernel = pd.DataFrame(
        [landmarks @ plain_features(text) for text in documents.text], documents.index
    )
    train_kernel = kernel.loc[sample.index].to_numpy()
    penalty = 0.01 * landmarks @ landmarks.T + 1e-6 * np.eye(len(landmarks))
    outputs = kernel @ np.linalg.solve(
        train_kernel.T @ train_kernel + penalty, train_kernel.T @ targets.to_numpy()
    )
    for (i, scores), held_out in zip(outputs.iterrows(), is_held_out, strict=True):
        expected = targets.columns[scores.argmax()], pytest.approx(
            scores.max() / scores.clip(0).sum(), abs=1e-5
        )
        assert predictions[i] == (
            i,
            held_out,
            *(expected if has_letter[i] else ("und", 0)),
        )


def test_job_is_accurate_on_held_out_documents(spark, source):
    languages = read_sample_column(source, "documents", "doc_id", "lang")
    predictions = collect_by_id(queries.document_languages(spark, source))
    is_correct = [
        row.lang_pred == languages[i] for i, row in predictions.items() if row.held_out
    ]
    assert (
        predictions.keys() == languages.keys()
        and 0.3 < len(is_correct) / len(predictions) < 0.37
    )
    assert np.mean(is_correct) >= 0.98
