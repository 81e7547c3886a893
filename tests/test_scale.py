"""Tests for query plan properties that let the jobs scale to large, skewed clinical event data."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, plans_written_by_thread
from wardsignal import session
from wardsignal.operators import intervals, ordered
from wardsignal.operators.joins import join_lookup
from wardsignal.plans.features import anchor_features
from wardsignal.sources.workspace import stage

# Simulate large inputs: disable broadcast joins and lower the skew threshold to a few kilobytes.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def skewed(spark, configure):
    """Return skewed events where a single stay accounts for a third of the rows."""
    configure(CLUSTER_LIKE_CONF)
    stay_id_expr = "if(id % 3 = 0, 'hot', string(id % 5000)) AS encntr_id"
    return spark.range(0, 120_000, 1, 16).selectExpr(
        stay_id_expr, "id AS at_ms", "md5(string(id)) AS text"
    )


def largest_task_share(df):
    """Return the largest fraction of total ``text`` length handled by one final-stage task."""
    per_task_df = df.groupBy(F.spark_partition_id()).agg(F.sum(F.length("text")))
    sizes = [row[1] for row in per_task_df.collect()]
    return max(sizes) / sum(sizes)


def test_join_with_per_stay_aggregates_splits_skewed_stay(skewed):
    first_times_df = skewed.groupBy("encntr_id").agg(F.min("at_ms").alias("first_ms"))
    assert largest_task_share(join_lookup(skewed, first_times_df, "encntr_id")) < 0.1


def test_row_numbering_splits_skewed_stay(skewed):
    numbered_df = ordered.with_running_totals(
        skewed, ["encntr_id"], ["at_ms"], {"n": ordered.sum_of("1")}
    )
    assert largest_task_share(numbered_df.filter("n_before >= 0")) < 0.1
    assert numbered_df.filter("encntr_id = 'hot' AND n_before * 3 <> at_ms").isEmpty()


def test_overlapping_windows_do_not_cause_join_explosion(spark):
    """A naive range join of these windows and points would produce ten billion rows."""
    size = 100_000
    windows_df = spark.range(size).selectExpr(
        "id", "'hot' AS encntr_id", "id AS timestart", f"id + {size} AS timeend"
    )
    points_df = spark.range(2 * size).selectExpr(
        "id AS point_id",
        "'hot' AS encntr_id",
        "'x' AS series",
        "id AS at_ms",
        "double(id) number",
    )
    staged_windows = intervals.stage_windows(windows_df, size)
    summaries_df = intervals.summarize_series(staged_windows, ["id"], points_df, ["x"])
    matches_expected = (
        f"mean_value = id + {size / 2} AND recent_value = id + {size - 1}"
    )
    assert (
        summaries_df.filter(f"readings = {size - 1} AND {matches_expected}").count()
        == size
    )


def largest_shuffle_share(spark, action):
    """Run ``action`` and return the largest per-task share of reads in any shuffle-heavy stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, shares = sc.statusTracker(), []
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = sc._jsc.sc().statusStore().taskList(stage_id, 0, 1000)
            metrics = (tasks.apply(i).taskMetrics().get() for i in range(tasks.size()))
            records_read = [task.shuffleReadMetrics().recordsRead() for task in metrics]
            shares += (
                [max(records_read) / sum(records_read)]
                if sum(records_read) > 20_000
                else []
            )
    return max(shares)


@pytest.mark.parametrize("most_joined", [32, 0], ids=["joined", "swept"])
def test_skewed_window_is_split_across_tasks(spark, skewed, most_joined):
    points_df = skewed.selectExpr(
        "*", "text AS point_id", "'x' AS series", "double(at_ms) AS number"
    )
    windows_df = skewed.selectExpr(
        "encntr_id AS id", "encntr_id", "-1L timestart", "200000L timeend"
    )
    staged_windows = intervals.stage_windows(
        windows_df.distinct(), 200_000, most_joined
    )

    def summarize():
        summaries_df = stage(
            intervals.summarize_series(staged_windows, ["id"], points_df, ["x"])
        )
        assert summaries_df.filter("id = 'hot'").first()[2:] == (
            40_000,
            59_998.5,
            119_997,
            119_997,
        )

    assert largest_shuffle_share(spark, summarize) < 0.1


def test_feature_table_scans_clinical_events_twice_with_predicate_pushdown(
    spark, small_source, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    with plans_written_by_thread() as plans_by_thread:
        final_plan = get_physical_plan(anchor_features(spark, small_source))
    [staged_plans] = plans_by_thread.values()
    plans = "\n".join([*staged_plans, final_plan])
    scans = re.findall(r"FileScan.*clinical_event\.parquet.*", plans)
    assert len(scans) == 2
    for scan in scans:
        pushed_filters, _, read_schema = scan.partition("PushedFilters")[2].partition(
            "ReadSchema"
        )
        assert (
            "In(event_cd" in pushed_filters
            and "GreaterThan(valid_until_dt_tm" in pushed_filters
        )
        assert "event_title_text" not in read_schema


def test_shuffle_partitions_grow_with_input_size_unless_set_by_user(spark):
    conf_key = "spark.sql.shuffle.partitions"
    new_session = spark.newSession()
    new_session.conf.unset(conf_key)
    for input_bytes, expected_partitions in [
        (2**36, "1024"),
        (2**40, "16384"),
        (1, "16384"),
    ]:
        session.configure_shuffle_partitions(new_session, lambda size=input_bytes: size)
        assert new_session.conf.get(conf_key) == expected_partitions
    new_session.conf.set(conf_key, "7")
    session.configure_shuffle_partitions(new_session, lambda: 2**41)
    assert new_session.conf.get(conf_key) == "7"
