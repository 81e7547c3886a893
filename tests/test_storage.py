"""Test sources and sinks: lossless round trips, idempotent writes and validation errors."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tests.comparing import assert_matches_sql, assert_same_rows, get_file_mtimes
from wardsignal import open_records
from wardsignal.operators.joins import union_all
from wardsignal.plans import calls, feature_tables, source_data
from wardsignal.plans.sql import load_sql_statement
from wardsignal.sources import csv_files, sinks, workspace
from wardsignal.sources.keyed_table import PERIOD_MS, KeyedTable
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.records import SourceError


def make_key_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, number int")


def test_audit_reports_missing_table(spark, tmp_path):
    with pytest.raises(SourceError, match="table clinical_event is missing"):
        source_data.source_table_audit(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"tracking_id": ["1"]}, "tracking_item lacks column encntr_id"),
        (
            {"tracking_id": ["1"], "encntr_id": [1]},
            "encntr_id is bigint, but must be string",
        ),
    ],
)
def test_audit_reports_schema_mismatch(spark, hospital, columns, message):
    source = hospital.write()
    pq.write_table(pa.table(columns), f"{source}/tracking_item.parquet")
    with pytest.raises(SourceError, match=message):
        source_data.source_table_audit(spark, source)


def test_jobs_read_from_catalog_database(spark, small_source):
    spark.sql("CREATE DATABASE records")
    for name in ("person", "code_value"):
        open_records(spark, small_source)[name].write.saveAsTable(f"records.{name}")
    profiles_df = source_data.person_profiles(spark, "database:records")
    assert_matches_sql(profiles_df, small_source, load_sql_statement("person_profiles"))
    with pytest.raises(SourceError, match="missing from database"):
        open_records(spark, "database:records")["encounter"]


def test_person_profiles_filters_by_person_id(spark, awkward_source):
    profiles_df = source_data.person_profiles(
        spark, awkward_source, person_ids=["p81", "nobody"]
    )
    assert [row.person_id for row in profiles_df.collect()] == ["p81"]


def test_saved_query_accepts_parameters(spark, awkward_source, tmp_path):
    (tmp_path / "mine.sql").write_text("SELECT :lookback_h, count(*) > 0 FROM person")
    options = {"query": "mine", "query_folder": str(tmp_path), "lookback_h": 7}
    assert tuple(calls.saved_call_query(spark, awkward_source, **options).first()) == (
        7,
        True,
    )


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    # Synthetic edge cases for CSV quoting, escaping and null handling.
    rng = random.Random(0)
    strings = [None, "", "NA", "null", "\\N", "key"]
    strings += [
        "".join(rng.choices("a ,\"\\\n\r\t#'é🙁", k=rng.randrange(1, 7)))
        for _ in range(3000)
    ]
    rows = [(text, 0.1 * i if i % 5 else None, text) for i, text in enumerate(strings)]
    df = create_local_dataframe(
        spark, rows, "key string, number double, last string"
    ).repartition(3)
    for _ in range(2):
        csv_files.write_csv(df, str(tmp_path))
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path), df.schema).collect(), rows
    )


@pytest.mark.parametrize(
    "content", ["number,key\n1,2\n", "key,number\na,b\n", "key,number\na\n"]
)
def test_csv_with_schema_mismatch_is_rejected(spark, tmp_path, content):
    labeled_df = make_key_value_df(spark, ("a", 1)).selectExpr("*", "1 AS label")
    csv_files.write_cohort_csv(labeled_df, str(tmp_path))
    (tmp_path / "controls" / "part-bad.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="part-bad.csv"):
        csv_files.read_cohort_csv(spark, str(tmp_path), labeled_df.schema)


def test_csv_round_trip_preserves_features(spark, awkward_source):
    result = feature_tables.round_trip_features_csv(spark, awkward_source)
    assert_matches_sql(result, awkward_source, load_sql_statement("anchor_features"))


def test_store_parquet_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            sinks.store_parquet(make_key_value_df(spark), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_overwrite_partition_leaves_other_partitions_unchanged(spark, tmp_path):
    path = str(tmp_path)
    sinks.store_parquet(
        make_key_value_df(spark, ("a", 1), ("b", 2), ("c", 3)),
        path,
        partition_by="number",
    )
    original_mtimes = get_file_mtimes(tmp_path / "number=1")
    for _ in range(2):
        stored_df = sinks.overwrite_partition(
            make_key_value_df(spark, ("x", 1), ("y", 2)), path, "number", 2
        )
        assert_same_rows(stored_df.collect(), [("a", 1), ("y", 2), ("c", 3)])
    remaining_df = sinks.overwrite_partition(
        make_key_value_df(spark), path, "number", 3
    )
    assert_same_rows(remaining_df.collect(), [("a", 1), ("y", 2)])
    assert get_file_mtimes(tmp_path / "number=1") == original_mtimes


def test_union_all_rejects_mismatched_columns(spark):
    with pytest.raises(AnalysisException):
        union_all(
            [
                make_key_value_df(spark),
                make_key_value_df(spark).withColumnRenamed("key", "other"),
            ]
        )


def test_training_table_requires_source_and_output(spark, small_source):
    with pytest.raises(ValueError, match="output table"):
        feature_tables.write_training_table(spark, small_source)
    with pytest.raises(SourceError):
        feature_tables.write_training_table(spark, "", table="unused")


def test_training_table_is_idempotent(spark, small_source, tmp_path):
    feature_tables.training_table(
        spark, small_source, table="rerun", output=str(tmp_path)
    )
    # Simulate a new application, which sees the files but not the catalog entry.
    spark.sql("DROP TABLE rerun")
    training_df = feature_tables.training_table(
        spark, small_source, table="rerun", output=str(tmp_path)
    )
    assert spark.table("rerun").count() == training_df.count() > 0
    assert dict(spark.table("rerun").dtypes)["age"] == "float"
    csv_df = csv_files.read_csv(spark, str(tmp_path / "csv"), training_df.schema)
    assert_same_rows(csv_df.collect(), training_df.collect())


def test_keyed_table_merges_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], most_folders=2)
    table.merge(0, make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    table.merge(
        1,
        make_key_value_df(spark, ("a", 2), ("c", 2)),
        replacing=make_key_value_df(spark, ("a", 0), ("b", 0)),
    )
    for _ in range(2):
        table.merge(2, make_key_value_df(spark, (None, 3)))
    table.merge(
        3,
        make_key_value_df(spark, ("b", 4)),
        replacing=make_key_value_df(spark, ("c", 0)),
    )
    assert table.versions() == [(0, 2), (3, 3)]
    assert_same_rows(table.read().collect(), [("a", 2), ("b", 4), (None, 3)])
    assert_same_rows(table.read(before=2).collect(), [("a", 2), ("c", 2), (None, 1)])
    assert table.read(
        matching=make_key_value_df(spark, ("a", 0)).select("key")
    ).collect() == [("a", 2)]
    with pytest.raises(ValueError, match="already holds"):
        table.merge(1, make_key_value_df(spark))


def test_key_lookup_prunes_files_by_week(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key", "at_ms"], time="at_ms", most_folders=3
    )

    def make_weekly_df(*weeks):
        rows = [("a", week * PERIOD_MS) for week in weeks]
        return create_local_dataframe(spark, rows, "key string, at_ms long")

    table.merge(0, make_weekly_df(1, 2, 50))
    for version in (1, 2, 3):
        table.merge(version, make_weekly_df(*range(10 * version, 10 * version + 5)))
        matched_df = table.read(matching=make_weekly_df(1, 50))
        assert matched_df.count() == len(matched_df.inputFiles()) == 2
    assert (
        table.read(matching=make_weekly_df(99)).collect() == []
        and table.read().count() == 18
    )


def test_small_merges_do_not_rewrite_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], most_folders=3)
    table.merge(0, spark.range(20_000).selectExpr("string(id) AS key", "0 AS number"))
    for version in (1, 2, 3):
        deletes_df = make_key_value_df(spark, (str(version), 0))
        table.merge(
            version, make_key_value_df(spark, ("0", version)), replacing=deletes_df
        )
    assert table.versions() == [(0, 0), (1, 2), (3, 3)]
    assert_same_rows(
        table.read().filter("int(key) < 5").collect(), [("0", 3), ("4", 0)]
    )


def test_keyed_table_ignores_and_overwrites_uncommitted_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(0, make_key_value_df(spark, ("a", 1)))
    make_key_value_df(spark, ("a", 99)).write.parquet(str(tmp_path / "changes-1-1"))
    assert table.read().collect() == [("a", 1)]
    table.merge(1, make_key_value_df(spark, ("a", 2)))
    assert table.read().collect() == [("a", 2)]


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = workspace.stage(make_key_value_df(spark, ("a", 1)))
    with workspace.scratch_scope(spark):
        inner_path = Path(
            workspace.stage(outer_df).inputFiles()[0].removeprefix("file://")
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not inner_path.exists()
    assert outer_df.collect() == [("a", 1)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
