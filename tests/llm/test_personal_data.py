"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random

import pytest

from tests.comparing import plans_written_by_thread
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    prose,
    read_sample_texts,
    make_dirty_documents_df,
)
from wardsignal.llm import personal_data, queries
from wardsignal.llm.personal_data import SanitizationConfig, find_personal_data
from wardsignal.llm.spans import redact


def get_entity_spans(row):
    return [
        (span.kind, span.start, span.stop) for span in row.spans if span.kind != "term"
    ]


def test_entity_spans_match_reference_patterns(spark):
    fragments = [
        "4111 1111-1111 1111",
        "000000",
        "10.0.0.1",
        "255.",
        "256.",
        "007.",
        "+1 (555) 010",
    ]
    fragments += [
        "a@b.c",
        "@",
        "x",
        "_",
        "%",
        ".",
        ".",
        "-",
        " ",
        " ",
        "+",
        "1",
        "25",
        "é",
        "😀",
        "\n",
    ]
    rng = random.Random(0)
    texts = {i: "".join(rng.choices(fragments, k=i % 25)) for i in range(1500)}
    texts |= {
        -1: None,
        -2: "a@b.c_d@e.f",
        -3: "1.2.3.400.5.6.7.8",
        -4: f"{'0' * 30}1.2.3.4",
    }
    expected = {
        i: brute_force.spans(text, brute_force.PII_PATTERNS)
        for i, text in texts.items()
    }
    assert {span[0] for spans in expected.values() for span in spans} == set(
        brute_force.PII_PATTERNS
    )

    long_texts = {-5: "7" * 300_000 + " @ 1.2.3.4", -6: "a@b" + ".c" * 100_000}
    expected |= {-5: [("ip", 300_003, 300_010)], -6: [("email", 0, 200_003)]}
    actual = collect_by_id(
        find_personal_data(make_dirty_documents_df(spark, texts | long_texts))
    )
    assert {i: get_entity_spans(row) for i, row in actual.items()} == expected


def test_revealing_terms_are_generalized_or_removed(spark):
    texts = {i: f"the harbour report {prose(3, i, 'bcd')}" for i in range(100, 140)}
    texts |= {
        1: "Zoë Harlow wrote the report: zh@example.org",
        2: "ZH@example.org is ZOË HARLOW, the pilot",
        3: "the 😀 harlow, zoë zh@example.org 10.0.0.1",
        **dict.fromkeys((4, 5, 6), "Quentin says once@example.com"),
        7: None,
        8: "Ysolde dialled +1 555 010 0199",
        9: "call ysolde on +1 (555) 010-0199",
    }
    documents = make_documents_df(spark, texts.items())
    sanitized_df = redact(documents, find_personal_data(documents))
    assert sanitized_df.columns == documents.columns
    assert {i: row.text for i, row in collect_by_id(sanitized_df).items()} == texts | {
        1: " har* wrote the report: [EMAIL]",
        2: "[EMAIL] is  har*, the pilot",
        3: "the 😀 har*,  [EMAIL] [IP]",
        **dict.fromkeys((4, 5, 6), "Quentin says [EMAIL]"),
        8: " dialled [PHONE]",
        9: "call  on [PHONE]",
    }


def test_sanitizes_term_when_entity_is_absent_and_uses_no_python_udfs(spark):
    texts = {i: f"{prose(9, i, 'zor')} has been diagnosed" for i in range(100)}
    texts |= {i: f"{prose(9, i)} Zorblatt z@example.org" for i in range(100, 110)}
    documents = make_documents_df(
        spark, [*texts.items(), (200, "Zorblatt has been diagnosed")]
    )
    with plans_written_by_thread() as plans:
        actual = collect_by_id(redact(documents, find_personal_data(documents)))
    assert actual[200].text == "zor* has been diagnosed"
    assert all(actual[i].text == texts[i] for i in range(100))
    assert "Python" not in str(plans) and "InArrow" not in str(plans)


def test_near_duplicates_count_once_and_long_texts_are_fully_scanned(spark):
    texts = {i: prose(9, i) for i in range(10, 99)}
    rare_text = prose(40_000, "rare", "абвгдежзийклмнопрст")
    texts |= {
        1: f"{rare_text} Ysolde y@example.org",
        2: f"{apply_random_edits(rare_text, 50, 0)} Ysolde y@example.org",
    }
    actual = collect_by_id(find_personal_data(make_documents_df(spark, texts.items())))
    assert [span.kind for row in actual.values() for span in row.spans] == ["email"] * 2

    texts |= {3: "y@example.org is Ysolde"}
    actual = collect_by_id(find_personal_data(make_documents_df(spark, texts.items())))
    for doc_id in (1, 2, 3):
        [span] = [span for span in actual[doc_id].spans if span.kind == "term"]
        assert texts[doc_id][span.start : span.stop] == "Ysolde"
        assert texts[doc_id].encode()[span.byte_start : span.byte_stop] == b"Ysolde"


def test_chunks_preserve_word_boundaries_and_track_start_offsets(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "_PIECE_CHARACTERS", 4)
    documents = make_documents_df(spark, [(1, "é😀 long\nwords ,,,,,x"), (2, "")])
    chunks_df = personal_data._chunk_texts(documents).drop("piece", "is_cut")
    assert chunks_df.collect() == [
        *(
            (1, "é😀 long", 0, 0),
            (1, "\nwords", 7, 11),
            (1, " ,,,", 13, 17),
            (1, ",,x", 17, 21),
        ),
        (2, "", 0, 0),
    ]


@pytest.mark.parametrize(("threshold", "min_texts"), [(0.95, 2), (0.61, 3), (0.83, 1)])
def test_pruning_bounds_do_not_drop_revealing_terms(spark, threshold, min_texts):
    rng = random.Random(1)
    names = prose(12, "names").split()
    texts = {i: prose(rng.randint(1, 25), i, "abc") for i in range(300)}
    for doc_id in range(120):
        person_id = rng.randrange(len(names))
        signature = [names[person_id], f"p{person_id}@example.org"]
        texts[doc_id] += " " + " ".join(
            part for part in signature if rng.random() < 0.92
        )
    for doc_id in range(0, 300, 3):
        texts[doc_id] += " unsubscribe at office@example.org"
    contact_list = ", ".join(
        f"{name} p{person_id}@example.org" for person_id, name in enumerate(names)
    )
    texts |= {300: contact_list, 301: None} | dict.fromkeys(range(310, 330), texts[4])

    expected = brute_force.find_revealing_terms(texts, threshold, min_texts)
    assert 100 < sum(map(bool, expected.values())) < 220
    assert any(spans and "@" not in texts[i] for i, spans in expected.items())
    documents = make_documents_df(spark, texts.items())
    actual = collect_by_id(
        find_personal_data(
            documents, sanitization=SanitizationConfig(threshold, min_texts)
        )
    )
    assert expected == {
        i: [
            (span.start, span.stop, span.replacement)
            for span in row.spans
            if span.kind == "term"
        ]
        for i, row in actual.items()
    }


@pytest.mark.parametrize("settings", [(0, 2), (1.5, 2), (0.9, 0)])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError, match="max_disclosure"):
        SanitizationConfig(*settings)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, source):
    texts = read_sample_texts(source)
    actual = collect_by_id(queries.personal_data_report(spark, source))
    assert {i: row[1:6] for i, row in actual.items()} == {
        i: brute_force.build_span_report(text, brute_force.PII_PATTERNS)
        for i, text in texts.items()
    }
    assert all(bool(row.spans) == any(row[1:5]) for row in actual.values())
