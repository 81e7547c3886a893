import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    prose,
    read_sample_texts,
    make_dirty_documents_df,
)
from wardsignal.llm import queries
from wardsignal.llm.packing import assemble_sequences, best_fit, pack_pieces
from wardsignal.llm.tokenizing import CachingEncoder, tokenize_into_pieces
from wardsignal.sources.literals import create_local_dataframe


def expected_pieces(texts, capacity):
    """Map each (doc_id, piece) to its start offset and its token IDs serialized as bytes."""
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    pieces = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, stop in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(stop - capacity, 0)
            pieces[doc_id, piece] = start, ids[start:stop].tobytes()
    return pieces


def brute_force_best_fit(lengths, capacity):
    """Return each item's offset within its best-fit bin, scanning all bins for every item."""
    bin_loads, offsets = [], []
    for length in lengths:
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
        offsets.append(best_load)
    return offsets


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@settings(database=None, deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_matches_brute_force(case):
    capacity, lengths = case
    offsets = [offset for _, offset in best_fit(lengths, capacity)]
    assert offsets == brute_force_best_fit(lengths, capacity)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    fragments = [
        *(
            "the",
            "a",
            "'s",
            "'",
            "1",
            ".",
            ",",
            "!",
            "é",
            "ß",
            "中",
            "😀",
            "<|endoftext|>",
        ),
        *("í", "Жук", "Ω", "×"),
        *(
            " ",
            " ",
            " ",
            "\n",
            "\n\n",
            "\t",
            "\r",
            "\x1c",
            "\x85",
            "\xa0",
            "\u2009",
            "\u3000",
        ),
    ]
    rng = random.Random(0)
    path = Path(queries.default_tokenizer_path()).with_name(name)
    encoder = CachingEncoder(path.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    for max_fragments in (0, 1, 30, 30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(1500)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_sequences_contain_each_token_once_for_edge_case_documents(spark):
    texts = {
        1: " a" * 31,
        2: " a" * 32,
        3: " a" * 63,
        4: None,
        5: "",
        6: prose(4000, 0),
    }
    texts |= {10 + i: prose(i % 7, i) for i in range(100)}
    pieces_df = tokenize_into_pieces(
        make_dirty_documents_df(spark, texts),
        queries.default_tokenizer_path(),
        capacity=32,
    )
    packed_df = pack_pieces(pieces_df, capacity=32, shard_pieces=200)
    rows = packed_df.collect()
    assert sorted(((r.doc_id, r.piece), (r.start, r.ids)) for r in rows) == sorted(
        expected_pieces(texts, 32).items()
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(row.ids for row in sequence_rows)
        for sequence_id, sequence_rows in validate_sequences(rows, 32).items()
    }


@pytest.mark.parametrize(("longest", "excess"), [(400, 0.0003), (1024, 0.005)])
def test_sharded_packing_is_nearly_as_efficient_as_global_packing(
    spark, longest, excess
):
    lengths = np.random.default_rng(0).integers(1, longest + 1, 48_000).tolist()
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = create_local_dataframe(
        spark, rows, "doc_id long, piece int, length long"
    )
    conflicting_columns_df = pieces_df.selectExpr(
        "*", "'x' AS shard", "'x' AS is_loose", "'x' AS offset"
    )
    packed_rows = pack_pieces(conflicting_columns_df, shard_pieces=2000).collect()
    assert sorted(row[:5] for row in packed_rows) == [(*row, "x", "x") for row in rows]

    def count_sequences(piece_lengths):
        return 1 + max(
            bin_id for bin_id, _ in best_fit(sorted(piece_lengths, reverse=True), 1024)
        )

    naive_sharded_count = sum(
        count_sequences(lengths[shard::24]) for shard in range(24)
    )
    assert (
        len(validate_sequences(packed_rows, 1024))
        <= (1 + excess) * count_sequences(lengths)
        < naive_sharded_count
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, []), queries.default_tokenizer_path()
    )
    assert pack_pieces(pieces_df).collect() == []
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 1025)], "doc_id long, piece int, length long"
            )
        )


def test_job_packs_sample_data_as_efficiently_as_brute_force(spark, source):
    rows = queries.packed_pieces(spark, source).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*key, start, len(ids) // 4, zlib.crc32(ids))
        for key, (start, ids) in expected_pieces(
            read_sample_texts(source), 1024
        ).items()
    )
    lengths = sorted((row.length for row in rows), reverse=True)
    sequence_count = len(validate_sequences(rows, 1024))
    assert sequence_count == brute_force_best_fit(lengths, 1024).count(0)
    assert sequence_count <= 1.01 * math.ceil(sum(lengths) / 1024)
