"""Tests for total and per-task shuffle volume on trips without skew."""

from datetime import datetime, timedelta

import pytest

from tests.odd_fleet import make_constant_model
from tests.support import task_metrics, write_fleet
from tripgauge.plans import reports, trips, upkeep
from tripgauge.streaming import telemetry
from tripgauge.streaming.feed import StreamingJob
from tripgauge.workspace import Workspace

START = datetime(2024, 1, 1)
N_TRIPS = 400
N_MOMENTS = 40_000


@pytest.fixture(scope="module")
def ordinary_fleet(tmp_path_factory):
    samples = [
        {
            "vehicle_id": 1,
            "trip_id": str(trip),
            "datetime": timestamp,
            "received_at": START,
            "velocity": 10,
        }
        for trip in range(N_TRIPS)
        for timestamp in (
            START + timedelta(seconds=second) for second in range(N_MOMENTS // N_TRIPS)
        )
    ]
    tables = {
        "accel": [{"trip_id": str(trip)} for trip in range(N_TRIPS)],
        "saved_models": [make_constant_model(1, 90.0)],
    }
    return write_fleet(
        tmp_path_factory.mktemp("ordinary_fleet"), trip=samples, drive=samples, **tables
    )


def count_shuffled_rows(spark, job, fleet, metrics_dir):
    """Count the shuffle records a job writes, with AQE partition coalescing disabled to mimic a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with task_metrics(spark, metrics_dir) as tasks:
        assert job(session, fleet).collect()
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


@pytest.mark.parametrize(
    "job", [upkeep.refresh_trip_table, telemetry.stream_trip_scores]
)
def test_new_trip_moments_are_shuffled_only_for_storage(
    spark, ordinary_fleet, tmp_path, job
):
    assert count_shuffled_rows(spark, job, ordinary_fleet, tmp_path) < 3.2 * N_MOMENTS


@pytest.mark.parametrize("samples_per_task", [1_000, 1_000_000])
def test_moments_are_written_without_extra_shuffle(
    spark, ordinary_fleet, tmp_path, monkeypatch, samples_per_task
):
    monkeypatch.setattr(
        "tripgauge.operators.partitioning.SAMPLES_PER_TASK", samples_per_task
    )
    assert (
        count_shuffled_rows(
            spark, telemetry.stream_trip_scores, ordinary_fleet, tmp_path
        )
        < 2.2 * N_MOMENTS
    )


def test_replay_copies_samples_without_sorting(spark, ordinary_fleet, tmp_path):
    streaming_job = StreamingJob(
        Workspace(spark, ordinary_fleet), "copy", "trip", "drive", has_state=False
    )
    with task_metrics(spark, tmp_path) as tasks:
        streaming_job.run(streaming_job.stream("trip"), lambda batch_df, batch_id: None)
    write_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert (
        sum(task["Output Metrics"]["Records Written"] for task in write_tasks)
        == 2 * N_MOMENTS
    )
    assert not any(task["Peak Execution Memory"] for task in write_tasks)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize("job", [trips.derive_event_counts, trips.time_weighted_speed])
def test_shuffle_read_per_task_is_bounded(
    spark, ordinary_fleet, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("tripgauge.operators.partitioning.SAMPLES_PER_TASK", 1_000)
    with task_metrics(spark, tmp_path) as tasks:
        assert len(job(spark, ordinary_fleet).collect()) == N_TRIPS
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 4_000
    )


@pytest.mark.parametrize("job", [trips.clean_trip_table, reports.clean_label_shift])
def test_raw_and_cleaned_samples_are_each_shuffled_once(
    spark, ordinary_fleet, tmp_path, job
):
    assert count_shuffled_rows(spark, job, ordinary_fleet, tmp_path) < 4.3 * N_MOMENTS


@pytest.mark.parametrize("job", [trips.clean_trip_table, reports.clean_label_shift])
def test_raw_and_cleaned_samples_share_one_shuffle(
    spark, ordinary_fleet, tmp_path, job
):
    assert count_shuffled_rows(spark, job, ordinary_fleet, tmp_path) < 2.3 * N_MOMENTS
