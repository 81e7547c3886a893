import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql
from tests.llm.brute_force import ascii_lower
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    prose,
    read_sample_column,
    read_sample_texts,
    make_dirty_documents_df,
)
from wardsignal.llm import importance, queries
from wardsignal.llm.importance import (
    HashedNgrams,
    select_sampled_documents,
    fit_importance_model,
    resample,
)
from wardsignal.llm.sql import load_sql


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def get_ngram_buckets(text, ngrams):
    words = tokenize_words(text)
    return [
        zlib.crc32(" ".join(words[start : start + size]).encode()) % ngrams.buckets
        for size in range(1, ngrams.longest + 1)
        for start in range(len(words) - size + 1)
    ]


def reference_resample(texts, targets, ngrams, percent=10, min_words=20):
    features = {i: get_ngram_buckets(text, ngrams) for i, text in texts.items()}
    raw_counts = Counter(bucket for buckets in features.values() for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in get_ngram_buckets(text, ngrams)
    )
    totals = raw_counts.total() + ngrams.buckets, target_counts.total() + ngrams.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * totals[0] / ((raw_counts[b] + 1) * totals[1])
            )
        )
        for b in raw_counts
    }
    rows = {}
    for i, buckets in features.items():
        weight = (
            sum(log_ratios[bucket] for bucket in buckets) // len(buckets)
            if buckets
            else 0
        )
        id_hash = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows[i] = (
            i,
            len(tokenize_words(texts[i])),
            len(buckets),
            weight,
            weight + gumbel_noise,
        )
    ranked = sorted((-row[4], i) for i, row in rows.items() if row[1] >= min_words)
    ranks = {
        i: rank for rank, (_, i) in enumerate(ranked[: len(ranked) * percent // 100], 1)
    }
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


@given(
    st.text("aZ9 _`{\x00\x7f\n\x85\xa0É😀", max_size=60),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_ngram_counts_match_reference_for_any_chunk_size(text, max_n, chunk_size):
    ngrams = HashedNgrams(max_n, 2**32)
    counts = Counter()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(importance, "_BYTES_AT_ONCE", chunk_size)
        assert ngrams.count(text.encode(), counts) == len(tokenize_words(text))
    assert counts == Counter(get_ngram_buckets(text, ngrams))


@pytest.mark.parametrize("ngrams", [HashedNgrams(1), HashedNgrams(3, 97)])
def test_resample_matches_reference_on_edge_cases(spark, many_partitions, ngrams):
    texts = {i - 50: prose(15 + i % 10, i, "abcÉ") for i in range(300)}
    texts |= dict.fromkeys(range(1000, 2500), prose(20, "copied"))
    texts |= {-100: None, -101: "", -102: "?!", -103: prose(500, "long") * 1000}
    targets = [prose(50, "target", "ab").upper()] * 2 + [None, ""]

    expected = reference_resample(texts, targets, ngrams, percent=37)
    sampled_scores = [row[4] for row in expected.values() if row[5]]
    assert len(set(sampled_scores)) < len(sampled_scores)

    documents = make_dirty_documents_df(spark, texts)
    model = fit_importance_model(
        documents, make_documents_df(spark, [(None, t) for t in targets]), ngrams
    )
    assert collect_by_id(resample(documents, model, percent=37)) == expected


def test_resample_favors_documents_similar_to_target(spark):
    texts = {i: prose(40, i, "ab" if i < 100 else "xy") for i in range(1000)}
    documents = make_documents_df(spark, texts.items())
    target_df = make_documents_df(spark, [(0, prose(20_000, "target", "ab"))])
    model = fit_importance_model(documents, target_df, HashedNgrams(1))
    sampled_rows = (
        resample(documents, model, percent=5).filter("rank IS NOT NULL").collect()
    )
    assert (
        len(sampled_rows) == 50 and sum(row.doc_id < 100 for row in sampled_rows) > 40
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    empty_df = make_documents_df(spark, [])
    single_row_df = make_documents_df(spark, [(1, "a b")])
    assert (
        resample(empty_df, fit_importance_model(empty_df, single_row_df)).collect()
        == []
    )
    result = resample(
        single_row_df,
        fit_importance_model(single_row_df, empty_df),
        percent=100,
        min_words=2,
    )
    assert collect_by_id(result) == reference_resample(
        {1: "a b"}, [], HashedNgrams(), 100, 2
    )
    with pytest.raises(ValueError, match="positive"):
        HashedNgrams(0)
    with pytest.raises(ValueError, match="percent"):
        resample(single_row_df, None, percent=101)


def test_job_matches_reference_and_sql(spark, source):
    targets = read_sample_column(source, "benchmark", "item_id", "text").values()
    expected = reference_resample(read_sample_texts(source), targets, HashedNgrams(1))
    result = queries.resampled_documents(spark, source)
    assert collect_by_id(result) == {i: (i, *row[2:]) for i, row in expected.items()}
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert_matches_sql(result, source, load_sql("resampled_documents"))


def test_sampled_documents_are_deduplicated_and_preserve_columns(spark):
    texts = {i: prose(30, i) for i in range(10)} | {10: None, 11: ""}
    documents = make_dirty_documents_df(spark, texts)
    ranking_df = resample(
        documents, fit_importance_model(documents, documents), percent=80
    )
    sampled_ids = {row.doc_id for row in ranking_df.collect() if row.rank}
    sampled_df = select_sampled_documents(documents, ranking_df)
    assert sampled_df.columns == documents.columns and len(sampled_ids) == 8
    assert {i: row.text for i, row in collect_by_id(sampled_df).items()} == {
        i: texts[i] for i in sampled_ids
    }


def test_job_writes_sampled_documents_as_source_dataset(spark, small_source, tmp_path):
    report = queries.resampled_documents(spark, small_source, output=str(tmp_path))
    texts = read_sample_texts(small_source)
    expected = {row.doc_id: texts[row.doc_id] for row in report.collect() if row.rank}
    assert expected and read_sample_texts(str(tmp_path)) == expected
