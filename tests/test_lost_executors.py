"""Tests that results stay correct when shuffle outputs are lost mid-job, as happens on executor failure."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import as_if_large, assert_matches_sql
from tripgauge.plans import labels, labels_sql, quality, quality_sql, trips, trips_sql

SQL_BY_JOB = {
    labels.label_trips: labels_sql.TRIP_LABELS,
    trips.nearest_time_join: trips_sql.NEAREST_PAIRS,
    quality.validate_telemetry: quality_sql.VERDICT_COUNTS,
}


def drop_shuffle_outputs_until(spark, is_done):
    """Unregister all shuffle outputs once during each Spark job, and return the number of retried stages."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    seen_job_ids = set()
    while not is_done():
        if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
            seen_job_ids |= new_job_ids
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        time.sleep(0.002)
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in seen_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return sum(stage.currentAttemptId > 0 for stage in stages if stage)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_recovers_from_lost_shuffle_outputs(spark, odd_fleet, job):
    with as_if_large(), ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: job(spark, odd_fleet).toArrow())
        assert drop_shuffle_outputs_until(spark, future.done) > 0
    assert_matches_sql(future.result(), SQL_BY_JOB[job], odd_fleet)
