"""Tests that approximate jobs stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_matches_sql,
    collect_dicts,
    collect_sorted_rows,
    run_sql,
)
from tripgauge.operators.statistics import (
    approximate_percentiles,
    estimate_daily_activity,
)
from tripgauge.plans import labels_sql
from tripgauge.plans.labels import approx_label_trips
from tripgauge.plans.quality import approx_daily_activity, approx_sensor_quantiles


@pytest.fixture(params=["sample_fleet", "odd_fleet"])
def fleet(request):
    return request.getfixturevalue(request.param)


def assert_close_in_rank(values, pct, estimate):
    assert np.mean(values < estimate) * 100 <= pct + 0.1
    assert np.mean(values <= estimate) * 100 >= pct - 0.1


def test_approx_buckets_are_within_one_of_exact_buckets(spark, fleet):
    labelled_df = approx_label_trips(spark, fleet)
    columns = ["vehicle_id", "trip_id", "rate_10", "rate_3"]
    assert_matches_sql(
        labelled_df.select(*columns),
        f"SELECT {', '.join(columns)} FROM ({labels_sql.TRIP_LABELS})",
        fleet,
    )
    assert labelled_df.filter("NOT approx_score <=> bucket_10 + bucket_3").isEmpty()
    for threshold in (10, 3):
        pairs = collect_sorted_rows(
            labelled_df.select(f"rate_{threshold}", f"bucket_{threshold}").dropna("all")
        )
        values, buckets = map(list, zip(*pairs))
        assert buckets == sorted(buckets) and 1 <= buckets[0] and buckets[-1] <= 100
        for value, bucket in pairs:
            assert 100 * bisect_left(values, value) / len(values) - 1 <= bucket
            assert bucket <= 100 * bisect_right(values, value) / len(values) + 2


def test_sensor_percentiles_are_within_rank_error(spark, fleet):
    rows = collect_sorted_rows(approx_sensor_quantiles(spark, fleet))
    assert len(rows) == 42
    for sensor, pct, n_values, estimate in rows:
        table = "trip" if sensor == "velocity" else "drive"
        values = run_sql(
            f"SELECT {sensor} FROM {table} WHERE {sensor} IS NOT NULL", fleet
        )[0].to_numpy()
        assert n_values == len(values)
        assert_close_in_rank(values, pct, estimate)


def test_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    samples_df = spark.range(2_000_000).select(
        col("id").cast("double"), lit(None).cast("double").alias("silent")
    )
    rows = collect_sorted_rows(
        approximate_percentiles(samples_df, ["id", "silent"], [1, 50, 99])
    )
    for _, pct, _, estimate in rows[:3]:
        assert_close_in_rank(np.arange(2_000_000), pct, estimate)
    assert rows[3:] == [("silent", pct, 0, None) for pct in (1, 50, 99)]


def test_daily_activity_is_close_to_exact_counts(spark, fleet):
    sql = "SELECT datetime::DATE, vehicle_id, trip_id FROM trip WHERE datetime || vehicle_id || trip_id IS NOT NULL"
    samples = collect_sorted_rows(
        run_sql(sql.replace("datetime ||", "datetime::VARCHAR ||"), fleet)
    )
    rows = collect_sorted_rows(approx_daily_activity(spark, fleet))
    assert [row[0] for row in rows] == sorted({day for day, _, _ in samples})
    for day, n_samples, *estimates in rows:
        daily_samples = [sample for sample in samples if sample[0] == day]
        weekly_vehicles = {
            vehicle
            for sample_day, vehicle, _ in set(samples)
            if day - timedelta(6) <= sample_day <= day
        }
        assert n_samples == len(daily_samples)
        exact_counts = [
            len({vehicle for _, vehicle, _ in daily_samples}),
            len(set(daily_samples)),
            len(weekly_vehicles),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_daily_activity_stays_accurate_for_large_fleet(spark):
    samples_df = spark.range(600_000).selectExpr(
        "id div 3 AS vehicle_id",
        "string(id) AS trip_id",
        "timestamp_ntz'2024-01-01 12:00:00' AS datetime",
    )
    [activity] = collect_dicts(estimate_daily_activity(samples_df))
    assert list(activity.values())[1:] == pytest.approx(
        [600_000, 200_000, 600_000, 200_000], rel=0.05
    )
