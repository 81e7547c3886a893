import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df
from wardsignal.llm import shared_keys, tables
from wardsignal.llm.components import connected_components
from wardsignal.llm.shared_keys import find_shared_postings
from wardsignal.llm.spans import compute_covered_ranges
from wardsignal.sources.literals import create_local_dataframe


def test_deduplicate_by_id_keeps_max_text_and_preserves_columns(spark):
    df = make_documents_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduplicated_df = tables.deduplicate_by_id(df, "doc_id", "text")
    assert deduplicated_df.columns == df.columns
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == {
        1: "b",
        2: None,
    }


def test_single_duplicate_id_does_not_shuffle_unique_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(40_000).selectExpr(
        "string(id) AS text", "greatest(id, 1) AS doc_id"
    )
    deduplicated_df = tables.deduplicate_by_id(df, "doc_id", "text")
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert deduplicated_df.count() == 39_999 and deduplicated_df.filter(
        "doc_id = 1"
    ).collect() == [("1", 1)]


def test_lookup_table_is_broadcast_only_within_row_limit(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    for row_count, is_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(99).join(
            tables.stage_lookup_table(spark.range(row_count)), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) is is_broadcast


def test_operator_cleans_up_intermediate_files(spark):
    intermediate_files = []

    @tables.keeps_only_result
    def operator(df):
        intermediate_files.extend(
            (materialized_df := tables.materialize(df)).inputFiles()
        )
        return materialized_df.filter("id > 0")

    assert operator(spark.range(3)).count() == 2
    assert intermediate_files and not any(
        Path(path.removeprefix("file:")).exists() for path in intermediate_files
    )


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(
    spark, many_partitions
):
    rng = random.Random(0)
    edges = [
        *pairwise(range(-300, 300)),
        *((9999, leaf) for leaf in range(1000, 1500)),
        *((rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)),
        (2**63 - 1, -(2**63)),
        (7777, 7777),
    ]
    result = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    nodes = {node for edge in edges for node in edge}
    assert sorted(result.collect()) == sorted(
        brute_force.find_components(nodes, edges).items()
    )


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    first = tables.freeing_shuffles(spark)
    second = tables.freeing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(tables._SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(tables._SHUFFLE_CLEANUP_KEY) == "false"


def test_posting_packs_stay_large_with_one_million_buckets():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 500_000)
    keys[::3] = 7
    packs = shared_keys._pack_postings(
        pa.record_batch({"key": keys}), 10**6, 1024
    ).to_pylist()
    assert sum(len(pack["key"]) for pack in packs) == len(keys) > 400 * len(packs)
    for pack in packs:
        bucket_ranges = {key % 10**6 // 1024 for key in pack["key"]}
        assert (
            set(pack["key"]) == {7}
            if pack["is_surplus"]
            else bucket_ranges == {pack["bucket"] // 1024}
        )


@pytest.mark.parametrize("fan_out", [1024, 5])
def test_find_shared_postings_returns_rows_with_duplicate_keys(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(shared_keys, "_FAN_OUT", fan_out)
    rng = random.Random(0)
    keys = [rng.randrange(-3000, 3000) if doc_id % 3 else 5 for doc_id in range(4000)]
    postings_df = create_local_dataframe(
        spark, enumerate(keys), "doc_id long, key long"
    )
    result = find_shared_postings(
        postings_df, lambda batches: batches, ["doc_id", "key"], expected=10**8
    )
    counts = Counter(keys)
    assert sorted(row.doc_id for row in result.collect()) == [
        doc_id for doc_id, key in enumerate(keys) if counts[key] > 1
    ]


def test_covered_ranges_merge_adjacent_spans_and_subtract_negative_weights(spark):
    spans = [
        (1, 0, 4, 1),
        (1, 4, 6, 1),
        (1, 1, 2, 1),
        (1, 7, 9, 1),
        (2, 0, 9, 1),
        (2, 3, 5, -1),
    ]
    spans_df = create_local_dataframe(
        spark, spans, "doc_id long, start long, stop long, w int"
    )
    assert sorted(map(tuple, compute_covered_ranges(spans_df, "w").collect())) == [
        *((1, 0, 6), (1, 7, 9)),
        *((2, 0, 3), (2, 5, 9)),
    ]
