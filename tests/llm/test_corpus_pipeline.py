import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import plans_written_by_thread
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from wardsignal.llm import queries
from wardsignal.sources.workspace import stage

BENCHMARK_QUESTION = prose(14, "question")
CLEAN_TEXTS = {doc_id: prose(80, doc_id) for doc_id in range(20)}
LOW_QUALITY_TEXTS = {
    doc_id: prose(80, doc_id).upper().replace(" ", "!! ") for doc_id in range(20, 40)
}
DUPLICATE_TEXTS = {
    40: CLEAN_TEXTS[1],
    41: apply_random_edits(CLEAN_TEXTS[2], 1, 0) + " more",
}
CONTAMINATED_TEXTS = {42: f"{prose(60, 42)} {BENCHMARK_QUESTION}"}
# The password is a dummy value for testing.
SECRET_TEXTS = {43: f"{prose(90, 43)} password: notreal here"}
ALL_TEXTS = (
    CLEAN_TEXTS
    | LOW_QUALITY_TEXTS
    | DUPLICATE_TEXTS
    | CONTAMINATED_TEXTS
    | SECRET_TEXTS
)
REDACTED_TEXTS = CLEAN_TEXTS | {43: f"{prose(90, 43)} [REDACTED] here"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *ALL_TEXTS.items(),
        (0, CLEAN_TEXTS[0]),
        (1, None),
        (None, prose(80, "no id")),
    ]
    tables = {
        "documents": [
            dict(doc_id=i, text=text, lang="xx", source="s", n_chars=text and len(text))
            for i, text in rows
        ],
        "labels": [
            dict(doc_id=i, quality=int(i in CLEAN_TEXTS))
            for i in CLEAN_TEXTS | LOW_QUALITY_TEXTS
        ],
        "benchmark": [dict(item_id=0, text=BENCHMARK_QUESTION)],
    }
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_stages_drop_or_redact_expected_documents_and_preserve_schema(spark, folder):
    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    input_dtypes = docs.dtypes
    expected_ids = set(ALL_TEXTS)
    cleaning_stages = corpus_pipeline.STAGES[:-1]
    for (name, stage_fn), dropped_texts in zip(
        cleaning_stages,
        [LOW_QUALITY_TEXTS, DUPLICATE_TEXTS, CONTAMINATED_TEXTS, {}],
        strict=True,
    ):
        with plans_written_by_thread() as plans:
            docs = stage(stage_fn(spark, docs, folder))
        expected_ids -= dropped_texts.keys()
        assert (
            docs.dtypes == input_dtypes and collect_by_id(docs).keys() == expected_ids
        )
        if name in ("decontamination", "secrets"):
            assert "Python" not in str(plans) and "InArrow" not in str(plans)
    assert {i: (row.text, row.n_chars) for i, row in collect_by_id(docs).items()} == {
        i: (text, len(text)) for i, text in REDACTED_TEXTS.items()
    }


def test_packed_token_ids_decode_to_retained_documents(spark, folder):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    pieces = collect_by_id(corpus_pipeline.run(spark, folder))
    token_ids_by_doc = {
        i: np.frombuffer(piece.ids, "<u4").tolist() for i, piece in pieces.items()
    }
    assert {
        i: tokenizer.decode(token_ids[:-1]) for i, token_ids in token_ids_by_doc.items()
    } == REDACTED_TEXTS


def test_run_deletes_intermediate_tables_and_resumes_after_failure(
    spark, folder, tmp_path, monkeypatch
):
    tables_per_call = []

    def fake_stage(session, docs, sf_dir):
        tables_per_call.append(
            [table.name.split("-")[2] for table in sorted(tmp_path.glob("stage-*"))]
        )
        doc_id_expr = (
            "raise_error('stopped')" if len(tables_per_call) == 3 else "doc_id + 100"
        )
        return docs.selectExpr(f"bigint({doc_id_expr}) AS doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, fake_stage) for name in "abcd"]
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.run(spark, folder, output=str(tmp_path))
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, folder, output=str(tmp_path))
        assert {row.doc_id for row in result_df.collect()} == {
            None,
            *(i + 400 for i in ALL_TEXTS),
        }
    assert tables_per_call == [[], ["a"], ["b"], ["b"], ["b", "c"]]
    with pytest.raises(ValueError, match="another source"):
        corpus_pipeline.run(spark, str(tmp_path), output=str(tmp_path))


def test_stages_do_not_truncate_long_texts(spark, folder):
    long_text = prose(160_000, "long")
    texts = {
        1: long_text,
        2: f"{long_text} {BENCHMARK_QUESTION}",
        3: f"{long_text} password: notreal",
    }

    def run_stage(stage_fn, input_texts):
        result_df = stage_fn(
            spark, make_documents_df(spark, input_texts.items()), folder
        )
        return {i: row.text for i, row in collect_by_id(result_df).items()}

    mixed_quality_texts = {
        1: CLEAN_TEXTS[1],
        2: f"{CLEAN_TEXTS[2]} {long_text.upper().replace(' ', '!! ')}",
    }
    assert run_stage(corpus_pipeline.drop_low_quality, mixed_quality_texts).keys() == {
        1
    }
    assert run_stage(
        corpus_pipeline.drop_near_duplicates, texts | {4: long_text[:9999]}
    ).keys() == {1, 4}
    assert run_stage(corpus_pipeline.drop_contaminated, texts).keys() == {1, 3}
    assert run_stage(corpus_pipeline.mask_secrets, texts) == texts | {
        3: f"{long_text} [REDACTED]"
    }
    pieces_df = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, [(1, long_text)]), folder
    )
    token_ids = np.frombuffer(
        b"".join(row.ids for row in sorted(pieces_df.collect())), "<u4"
    )
    assert (
        Tokenizer.from_file(queries.default_tokenizer_path()).decode(
            token_ids[:-1].tolist()
        )
        == long_text
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_null_columns(spark, folder, name, apply):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert apply(spark, empty_df, folder).collect() == []
    id_only_df = empty_df.unionByName(
        spark.range(2).toDF("doc_id"), allowMissingColumns=True
    )
    retained_ids = set(collect_by_id(apply(spark, id_only_df, folder)))
    assert retained_ids == {0, 1} or name == "quality" and not retained_ids
