"""Tests for the physical plan properties that jobs need to run at scale."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.support import (
    as_if_large,
    assert_same_rows,
    collect_sorted_rows,
    task_metrics,
    write_fleet,
)
from tripgauge.operators.summaries import summarise_trips
from tripgauge.plans.counts import merge_count_files
from tripgauge.plans.labels import label_trips
from tripgauge.plans.quality import validate_telemetry
from tripgauge.plans.reports import top_aggressive_trips
from tripgauge.plans.requests import parse_column_requests, request_rejects
from tripgauge.plans.steps import project_trip_table
from tripgauge.plans.trips import (
    derive_event_counts,
    join_telemetry,
    load_trips,
    load_vehicle_trips,
    nearest_time_join,
    time_weighted_speed,
    trip_summary,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, small_fleet, plan_of
):
    plan = plan_of(load_vehicle_trips(spark, small_fleet, vehicle_id=7, trip_id="abc"))
    assert (
        plan.count("EqualTo(vehicle_id,7)"),
        plan.count("EqualTo(trip_id,abc)"),
    ) == (2, 3)
    assert "received_at" not in plan and "Python" not in plan


@pytest.mark.parametrize("job", [nearest_time_join, time_weighted_speed])
def test_unskewed_trips_are_shuffled_once(spark, small_fleet, plan_of, job):
    assert count_shuffles(plan_of(job(spark, small_fleet))) == 1


@pytest.mark.parametrize("job", [trip_summary, load_trips])
def test_hot_trip_and_null_key_are_read_once_and_split_across_tasks(
    spark, tmp_path, job
):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(seconds=second) for second in range(30_000)
    ]
    samples = [
        {"vehicle_id": 1, "trip_id": trip_id, "datetime": ts}
        for ts in timestamps
        for trip_id in ("huge", None)
    ]
    fleet = write_fleet(
        tmp_path, trip=samples, drive=samples, accel=[{"trip_id": "huge"}]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with task_metrics(spark, tmp_path) as tasks:
        job(session, fleet).collect()
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in tasks)
        <= 2 * len(samples) + 1
    )
    shuffle_reads = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    assert (
        2 * len(timestamps) <= sum(shuffle_reads) < 2.1 * len(timestamps)
        and max(shuffle_reads) < sum(shuffle_reads) / 6
    )


def test_payloads_are_shuffled_once(spark, small_fleet, plan_of):
    assert count_shuffles(plan_of(request_rejects(spark, small_fleet))) == 1


def test_array_payloads_are_filtered_out_before_columnar_parsing(spark, small_fleet):
    plan = (
        parse_column_requests(spark, small_fleet)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert (
        re.search(r"Filter .* = \{", plan[plan.rindex("Repartition") :])
        and plan.count("from_json(") == 2
    )


def test_labels_are_assigned_without_a_shuffle(spark, small_fleet, plan_of):
    assert count_shuffles(plan_of(label_trips(spark, small_fleet))) == 0


def test_top_trips_use_partial_window_group_limit(spark, small_fleet, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(top_aggressive_trips(spark, small_fleet))
    )


def test_filtering_requests_does_not_reparse_json(spark, small_fleet, plan_of):
    assert plan_of(request_rejects(spark, small_fleet)).count("from_json(") == 2


@pytest.mark.parametrize("job", [join_telemetry, project_trip_table, merge_count_files])
def test_aqe_can_split_skewed_join_partitions(spark, odd_fleet, plan_of, job):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "0")
    result_df = job(session, odd_fleet)
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_duplicate_samples_are_counted_without_join_explosion(spark):
    duplicates_df = spark.range(1_000_000).selectExpr(
        "1L AS vehicle_id",
        "'a' AS trip_id",
        "timestamp_ntz'2024-01-01 00:00:00' AS datetime",
        "5D AS velocity",
    )
    readings = dict.fromkeys(
        ["engine_coolant_temp", "eng_load", "fuel_level", "iat", "rpm"], lit(1.0)
    )
    summary_df = summarise_trips(duplicates_df, duplicates_df.withColumns(readings))
    assert collect_sorted_rows(summary_df.select("n_samples", "avg_velocity")) == [
        (10**12, 5.0)
    ]


@pytest.mark.parametrize(
    "job", [trip_summary, nearest_time_join, derive_event_counts, validate_telemetry]
)
def test_splitting_all_trips_above_hot_trip_limit_preserves_results(
    spark, odd_fleet, monkeypatch, job
):
    expected_df = job(spark, odd_fleet)
    monkeypatch.setattr("tripgauge.operators.partitioning.MAX_HOT_TRIPS", 0)
    with as_if_large():
        assert_same_rows(job(spark, odd_fleet), expected_df)


def test_hot_trip_is_split_across_partitions(spark, odd_fleet):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with as_if_large():
        joined_df = nearest_time_join(session, odd_fleet)
    hot_trip_df = joined_df.withColumn("task", spark_partition_id()).filter(
        "trip_id = 'huge'"
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            hot_trip_df.groupBy("task").agg(count("engine_time"))
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2
