"""Tests for output safety on failed runs and for shuffle-free reads of bucketed tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparing import assert_matches_sql, get_file_mtimes, get_physical_plan
from wardsignal import Study
from wardsignal.operators.medications import count_hourly_doses
from wardsignal.plans import medications
from wardsignal.plans.sql import load_sql_statement
from wardsignal.sources import csv_files, files, outputs, sinks
from wardsignal.sources.bucketed import read_bucketed_table, storing_bucketed


def make_range_df(spark, start, stop):
    return spark.range(start, stop, 1, 4).selectExpr("id", "int(id % 2) AS part")


def read_sorted_ids(spark, path):
    return sorted(row.id for row in sinks.read_dataset(spark, str(path)).collect())


def write_bucketed_tables(df, path, keys, num_buckets):
    """Write two bucketed tables. The first write succeeds even if writing ``df`` fails."""
    with storing_bucketed(df.sparkSession, path, keys, num_buckets) as write_table:
        write_table(make_range_df(df.sparkSession, 0, 3), "first")
        write_table(df, "numbers")


@pytest.mark.parametrize(
    "write",
    [
        lambda df, path: sinks.store_parquet(df, path, "part"),
        lambda df, path: sinks.overwrite_partition(df, path, "part", 1),
        lambda df, path: write_bucketed_tables(df, path, ["id"], 2),
        csv_files.write_csv,
    ],
)
def test_failed_overwrite_preserves_existing_output(spark, tmp_path, write):
    path = str(tmp_path / "scores")
    write(make_range_df(spark, 0, 8), path)
    mtimes_before = get_file_mtimes(tmp_path)
    failing_df = make_range_df(spark, 10, 18).selectExpr(
        "if(id = 17, raise_error('lost'), id) id", "part"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        write(failing_df, path)
    assert (
        get_file_mtimes(path) == mtimes_before
        and spark.catalog.listTables(pattern="draft_*") == []
    )


def test_overwrite_can_read_previous_output_and_archives_it(spark, tmp_path):
    path = str(tmp_path / "scores")
    first_df = sinks.store_parquet(
        make_range_df(spark, 0, 4), path, "part", about={"run": 1}
    )
    sinks.store_parquet(first_df.filter("part = 1"), path, "part", about={"run": 2})
    assert read_sorted_ids(spark, path) == [1, 3] and outputs.read_metadata(
        spark, path
    ) == {"run": 2}
    [archive_dir] = (tmp_path / "_replaced" / "scores").iterdir()
    assert read_sorted_ids(spark, archive_dir) == [0, 1, 2, 3]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["_replaced", "scores"]


def test_failed_commit_rolls_back_to_previous_output(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "scores")
    original_rename = files.rename
    sinks.store_parquet(make_range_df(spark, 0, 2), path)

    def fail_on_draft_rename(session, src, dst):
        if ".draft-" in src:
            raise OSError("no room")
        original_rename(session, src, dst)

    monkeypatch.setattr(files, "rename", fail_on_draft_rename)
    with pytest.raises(OSError, match="no room"):
        sinks.store_parquet(make_range_df(spark, 5, 7), path)
    assert sorted(pq.read_table(path)["id"].to_pylist()) == [0, 1]


def test_crash_between_commit_renames_loses_no_data(spark, tmp_path):
    path = str(tmp_path / "scores")
    sinks.store_parquet(make_range_df(spark, 0, 2), path, about="first")
    files.rename(spark, path, str(tmp_path / "_replaced" / "scores" / "outgoing"))
    assert (
        read_sorted_ids(spark, path) == [0, 1]
        and outputs.read_metadata(spark, path) == "first"
    )
    sinks.store_parquet(make_range_df(spark, 5, 7), path)
    [archive_dir] = (tmp_path / "_replaced" / "scores").iterdir()
    assert (read_sorted_ids(spark, path), read_sorted_ids(spark, archive_dir)) == (
        [5, 6],
        [0, 1],
    )


def test_output_dir_cannot_be_reused_with_different_arguments(spark, tmp_path):
    for _ in range(2):
        outputs.claim_output_dir(spark, str(tmp_path), "search", "records", 1)
    with pytest.raises(ValueError, match="other settings"):
        outputs.claim_output_dir(spark, str(tmp_path), "search", "records", 2)


def test_bucketed_table_is_readable_without_catalog_entry(spark, tmp_path):
    path = str(tmp_path / "odd name")
    write_bucketed_tables(make_range_df(spark, 0, 9), path, ["id"], 2)
    assert read_bucketed_table(spark, path, "numbers").count() == 9
    write_bucketed_tables(make_range_df(spark, 0, 50), path, ["part", "id"], 3)
    for table in spark.catalog.listTables(pattern="numbers_*"):
        spark.sql(f"DROP TABLE {table.name}")
    grouped_df = (
        read_bucketed_table(spark, path, "numbers").groupBy("part", "id").count()
    )
    assert len(grouped_df.collect()) == 50 and "Exchange" not in get_physical_plan(
        grouped_df
    )
    with pytest.raises(FileNotFoundError):
        read_bucketed_table(spark, str(tmp_path), "numbers")
    with pytest.raises(FileExistsError, match="no bucketed tables"):
        write_bucketed_tables(make_range_df(spark, 0, 1), str(tmp_path), ["id"], 2)


def test_dose_tables_join_without_shuffle_and_split_skewed_stay(
    spark, hospital, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hospital.stay("hot", 2000)
    hospital.call("hot", 1000.5)
    for dose in range(4000):
        hospital.dose("hot", dose / 2, "drug")
    source = hospital.write()
    output = str(tmp_path / "tables")
    medications.write_dose_tables(spark, source, lags=3, buckets=8, output=output)

    tables_dir = f"{output}/dose_tables"
    hours_by_bucket = [
        pq.read_table(f)["med_evt_ordinal_hr"]
        for f in Path(tables_dir, "doses").glob("part-*")
    ]
    assert len(hours_by_bucket) == 8 and max(map(len, hours_by_bucket)) < 4000 / 6
    assert all(
        hours.to_pylist() == sorted(hours.to_pylist()) for hours in hours_by_bucket
    )
    assert "Exchange" not in get_physical_plan(
        count_hourly_doses(read_bucketed_table(spark, tables_dir, "doses"))
    )

    mtimes_before = get_file_mtimes(output)
    doses_df = medications.load_lag_buckets(spark, source, output=output)
    _, join_node, join_inputs = get_physical_plan(doses_df).partition("SortMergeJoin")
    assert (
        join_node
        and "Exchange" not in join_inputs
        and join_inputs.count("Bucketed: true") == 2
    )
    drugs_df = medications.load_lag_buckets(spark, source, distinct=True, output=output)
    assert (doses_df.first()[-4:], drugs_df.first()[-4:]) == (
        (1, 2, 2, 2),
        (1, 1, 1, 1),
    )
    with pytest.raises(ValueError, match="another source or study"):
        medications.load_lag_buckets(
            spark, source, output=output, study=Study(dose_class="1")
        )
    assert get_file_mtimes(output) == mtimes_before


@pytest.mark.parametrize("records", ["awkward_source", "empty_source"])
def test_lag_buckets_from_stored_tables_match_reference_sql(spark, request, records):
    source = request.getfixturevalue(records)
    result = medications.load_lag_buckets(spark, source)
    assert_matches_sql(result, source, load_sql_statement("medication_lag_buckets"))
