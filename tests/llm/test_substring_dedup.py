import hashlib
import os
import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    prose,
    read_sample_texts,
    make_dirty_documents_df,
)
from wardsignal.llm import bwt, queries
from wardsignal.llm.batches import lengths_to_offsets
from wardsignal.llm.substring_dedup import remove_duplicate_substrings

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes), min_size=1
)


def assert_matches_brute_force(spark, texts, min_bytes, **options):
    actual = collect_by_id(
        remove_duplicate_substrings(
            make_dirty_documents_df(spark, texts), min_bytes=min_bytes, **options
        )
    )
    expected = brute_force.remove_repeated_substrings(texts, min_bytes)
    assert {i: row.removed for i, row in actual.items()} == {
        i: e[0] for i, e in expected.items()
    }
    for doc_id, row in actual.items():
        assert row.kept == expected[doc_id][1] and row.text == row.kept.decode(
            errors="replace"
        )
        assert row.n_bytes == len((texts[doc_id] or "").encode())
    return actual


@settings(database=None, deadline=None)
@given(BYTE_STRING_LISTS, st.integers(1, 12))
def test_suffix_and_bounded_lcp_arrays_match_brute_force(strings, max_lcp):
    text = [
        symbol for string in strings for symbol in (*(byte + 1 for byte in string), 0)
    ]
    suffix_array = bwt.build_suffix_array(np.array(text, np.uint16))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefixes = [text[start : text.index(0, start)][:max_lcp] for start in suffix_array]
    lcp_array = bwt.build_bounded_lcp_array(
        np.array(text, np.uint16)[suffix_array - 1], max_lcp
    )
    assert lcp_array.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


@settings(database=None, deadline=None)
@given(BYTE_STRING_LISTS, st.integers(1, 8))
def test_first_occurrences_match_linear_scan(strings, length):
    offsets = lengths_to_offsets(list(map(len, strings)))
    first_offsets = {}
    for offset, string in zip(offsets, strings, strict=False):
        for start in range(len(string) - length + 1):
            first_offsets.setdefault(string[start : start + length], offset + start)
    actual = bwt.find_first_occurrences(
        np.frombuffer(b"".join(strings), np.uint8), offsets, length
    )
    assert actual.tolist() == sorted(first_offsets.values())


def test_matches_brute_force_on_duplicates_shared_passages_and_boundary_lengths(
    spark, many_partitions
):
    passage = prose(80, "passage")
    line = prose(30, "line")[:90]
    long_text = prose(50_000, "long")
    min_length_text = prose(40, "bound", "abc")[:100]
    texts = {
        **{
            -5: f"<{min_length_text}>",
            1: f"[{min_length_text}]",
            2: f"({min_length_text[:99]})",
            3: None,
            4: "",
        },
        **{5: "short", 6: "short", 7: "a" * 100, 8: "ab" * 55, 9: "z" * 300_000},
        **{
            10: long_text + passage,
            11: passage + long_text[250_000:270_000],
            12: passage,
            13: passage,
        },
        **{
            14: f"é{min_length_text[::-1]}é",
            15: f"©{min_length_text[::-1]}è",
            16: prose(30, 0) * 3,
        },
        **{100 + i: apply_random_edits(passage, 2, i) for i in range(30)},
        **{200 + i: f"{prose(20, i)} {line} {prose(20, -i)}" for i in range(1, 60)},
    }
    actual = assert_matches_brute_force(spark, texts, 100, crowd=8)
    assert actual[1].removed == [(1, 101)] and actual[8].removed == [(2, 110)]
    assert not any(actual[i].removed for i in (-5, 2, 6, 7))


def test_matches_brute_force_with_short_windows_on_two_letter_alphabet(spark):
    rng = random.Random(0)
    texts = {i: "".join(rng.choices("ab", k=rng.randrange(60))) for i in range(150)}
    assert_matches_brute_force(spark, texts, 13)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, small_source):
    texts = read_sample_texts(small_source)
    expected = {}
    for doc_id, (
        removed_ranges,
        retained_bytes,
    ) in brute_force.remove_repeated_substrings(texts, 100).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected[doc_id] = (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_ranges),
            digest,
        )
    assert collect_by_id(queries.repeated_passages(spark, small_source)) == expected
