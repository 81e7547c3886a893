"""The Bloom filter has no false negatives and few false positives."""

import pytest

from wardsignal.operators import joins

KEY_EXPRESSIONS = ["string(id)", "id % 7"]


@pytest.mark.parametrize(("most_words", "most_kept"), [(10_000, 1500), (100, 15_000)])
def test_bloom_filter_keeps_all_matching_rows(
    spark, monkeypatch, most_words, most_kept
):
    monkeypatch.setattr(joins, "_MOST_WORDS", most_words)
    keys_df = spark.range(0, 20_000, 20).selectExpr(
        "string(id) AS stay", "id % 7 AS day"
    )
    result_ids = [
        row.id
        for row in joins.apply_bloom_filter(
            spark.range(20_000), KEY_EXPRESSIONS, keys_df
        ).collect()
    ]
    assert set(range(0, 20_000, 20)) <= set(result_ids)
    assert len(set(result_ids)) == len(result_ids) < most_kept


def test_bloom_filter_matches_keys_of_different_types(spark):
    keys_df = spark.range(50).selectExpr("int(id) AS id")
    assert joins.apply_bloom_filter(spark.range(50), ["id"], keys_df).count() == 50
