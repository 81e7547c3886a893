import hashlib
import random

from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    prose,
    make_dirty_documents_df,
    with_conflicting_columns,
)
from wardsignal.llm import queries
from wardsignal.llm.decontamination import find_contamination
from wardsignal.llm.sql import load_sql
from wardsignal.sources.literals import create_local_dataframe

BENCHMARK_QUESTION = "which of the twelve moons is nearest to its planet and why é"


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "item_id long, text string")
    )


def test_hits_match_brute_force(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    words = BENCHMARK_QUESTION.split()
    rng = random.Random(0)
    items = [
        (10, BENCHMARK_QUESTION),
        (10, BENCHMARK_QUESTION),
        (9, " ".join(words[:10])),
        (1, "Zebra!"),
        (2, None),
    ]
    items += [
        (3, "?!"),
        (4, "one two three"),
        (4, "red green blue cyan pink grey"),
        (None, "x y"),
    ]
    items += [
        (20 + length, " ".join(rng.choices("pq", k=length))) for length in range(7, 16)
    ]
    texts = {
        1: f"Intro. {'_,'.join(words[:12]).upper()} É",
        2: " ".join(words[:9]),
        3: " ".join(words[1:6] + ["and"] + words[2:11]),
        **{
            4: None,
            5: "",
            6: "...",
            7: "zebra zebras ZEBRA",
            8: "one two",
            9: "X-Y one two three",
        },
        10: f"{prose(60_000, 0)} {BENCHMARK_QUESTION}",
        11: "red green blue cyan pink red green blue cyan pink grey",
        **{100 + length: " ".join(rng.choices("pq", k=length)) for length in range(80)},
    }
    actual = collect_by_id(
        find_contamination(
            make_dirty_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    expected = brute_force.contamination(texts, items)
    assert {
        i: (row.n_words, row.hits, row.item_ids) for i, row in actual.items()
    } == expected
    assert [actual[i].n_hit for i in (1, 2, 3, 4, 7, 9, 11)] == [12, 0, 0, 0, 2, 5, 6]


def test_lower_threshold_matches_window_with_one_changed_word(spark):
    texts = [
        (1, "z a b c d X f g h i j"),
        (2, "a b X d e f g X i j"),
        (3, "b c d e f g h i j"),
    ]
    benchmark_df = make_benchmark_df(spark, [(1, "a b c d e f g h i j")])
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, shingle_words=2, percent=70
    )
    assert {i: row.hits for i, row in collect_by_id(result_df).items()} == {
        1: [(1, 11)],
        2: [],
        3: [],
    }


def test_empty_tables(spark):
    documents_df = make_documents_df(spark, [(1, "a b")])
    benchmark_df = make_benchmark_df(spark, [(1, "a b")])
    assert find_contamination(documents_df, benchmark_df.limit(0)).collect() == [
        (1, 2, [], 0, [])
    ]
    assert find_contamination(documents_df.limit(0), benchmark_df).collect() == []


def test_benchmark_overlap_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    tables = {
        "documents": make_documents_df(spark, [(1, "Red, green or blue?"), (2, None)]),
        "benchmark": make_benchmark_df(
            spark, [(9, "red green"), (10, "BLUE"), (10, "green"), (2, "x")]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert sorted(queries.benchmark_overlap(spark, str(tmp_path)).collect()) == [
        (1, 4, 3, 2, hashlib.sha256(b"10,9").hexdigest(), True),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), False),
    ]


def test_benchmark_overlap_matches_reference_sql(spark, source):
    result_df = queries.benchmark_overlap(spark, source)
    assert result_df.filter("contaminated").count() > 0
    assert_matches_sql(result_df, source, load_sql("benchmark_overlap"))
