"""Tests for catalog tables: typed loads, failed reloads and table name conflicts."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparing import assert_same_rows, get_file_mtimes
from wardsignal import cli
from wardsignal.sources.catalog import append_table, loading_table, overwrite_table
from wardsignal.sources.literals import create_local_dataframe

COLUMN_TYPES = {"number": "float", "key": "string"}


def make_key_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, number int")


def test_load_matches_columns_by_name_and_casts_types(spark, tmp_path):
    df = make_key_value_df(spark, ("a", 1), ("b", None))
    with pytest.raises(ValueError, match="no type is given for number"):
        overwrite_table(df, "typed", {"key": "string"})
    with loading_table(df, "typed", COLUMN_TYPES, path=str(tmp_path)) as staging_table:
        assert append_table(df, staging_table) == 2 and not spark.catalog.tableExists(
            "typed"
        )
    assert (
        append_table(
            make_key_value_df(spark, ("c", 3)).select("number", "key"), "typed"
        )
        == 1
    )
    assert_same_rows(
        spark.table("typed").collect(), [("a", 1.0), ("b", None), ("c", 3.0)]
    )
    with pytest.raises(ValueError, match="has the columns"):
        append_table(df.drop("key"), "typed")
    with (
        pytest.raises(ValueError, match="already exists"),
        loading_table(df, "typed", COLUMN_TYPES),
    ):
        pass
    with loading_table(df, "typed", COLUMN_TYPES, replace=True, path=str(tmp_path)):
        pass
    assert spark.table("typed").count() == 0


def test_failure_in_second_batch_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    new_df = make_key_value_df(spark, ("new", 2))
    overwrite_table(
        make_key_value_df(spark, ("old", 1)), "reloaded", COLUMN_TYPES, path
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with (
        pytest.raises(SparkRuntimeException, match="lost"),
        loading_table(
            new_df, "reloaded", COLUMN_TYPES, replace=True, path=path
        ) as staging_table,
    ):
        append_table(new_df, staging_table)
        assert spark.table("reloaded").collect() == [("old", 1.0)]
        append_table(
            new_df.selectExpr("string(raise_error('lost')) AS key", "number"),
            staging_table,
        )
    assert spark.table("reloaded").collect() == [("old", 1.0)]
    assert get_file_mtimes(tmp_path) == mtimes_before and not spark.catalog.tableExists(
        staging_table
    )


def test_self_overwrite_preserves_metadata_when_schema_matches(spark, tmp_path):
    path = str(tmp_path / "odd name")
    overwrite_table(make_key_value_df(spark, ("a", 1), ("b", 2)), "rebuilt", path=path)
    spark.sql("COMMENT ON TABLE rebuilt IS 'for the ward'")
    assert (
        overwrite_table(
            spark.table("rebuilt").filter("number = 2"), "rebuilt", path=path
        )
        == 1
    )
    assert spark.table("rebuilt").collect() == [("b", 2)]
    assert spark.catalog.getTable("rebuilt").description == "for the ward"
    overwrite_table(
        spark.table("rebuilt").selectExpr("array(key) AS keys"), "rebuilt", path=path
    )
    assert spark.table("rebuilt").collect() == [(["b"],)]


def test_changing_table_location_preserves_old_files(spark, tmp_path):
    overwrite_table(
        make_key_value_df(spark, ("a", 1)), "moved", path=str(tmp_path / "first")
    )
    mtimes_before = get_file_mtimes(tmp_path / "first")
    overwrite_table(
        make_key_value_df(spark, ("b", 2)), "moved", path=str(tmp_path / "second")
    )
    assert spark.table("moved").collect() == [("b", 2)]
    assert get_file_mtimes(tmp_path / "first") == mtimes_before


def test_overwrite_backs_up_managed_table_and_rejects_view(spark):
    spark.sql("CREATE DATABASE ward")
    make_key_value_df(spark, ("old", 1)).write.saveAsTable("ward.scores")
    for _ in range(2):
        overwrite_table(make_key_value_df(spark, ("new", 2)), "ward.scores")
    assert spark.table("ward.scores").collect() == [("new", 2)]
    [backup_table] = spark.catalog.listTables("ward", "scores_replaced_*")
    assert spark.table(f"ward.{backup_table.name}").collect() == [("old", 1)]

    spark.sql("CREATE VIEW ward.shown AS SELECT * FROM ward.scores")
    with pytest.raises(ValueError, match="it is a view"):
        overwrite_table(make_key_value_df(spark), "ward.shown")


def test_cli_writes_result_to_named_table(spark, hospital):
    hospital.stay("here")
    cli.main(
        ["cohort_anchors", hospital.write(), "--to-table", "anchors", "--show", "0"]
    )
    assert [row.encntr_id for row in spark.table("anchors").collect()] == ["here"]
