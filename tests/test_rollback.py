"""Tests for release rollback, using a dataset small enough to verify by hand.

vehicle, trip   month       label
1, a            January     2
2, b            February    4 and 6 (two count rows for this trip)
3, c            February    8
4, d            February    null
"""

from datetime import datetime, timedelta
from math import sqrt

import pytest

from tests.odd_fleet import make_constant_model
from tests.support import assert_rows, make_two_sample_trips, write_fleet
from tripgauge import Settings
from tripgauge.columns import BRAKE_COUNTS
from tripgauge.models.registry import ModelStore
from tripgauge.plans.training import release_rollback

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))


def write_fleet_with_models(base_dir, *predictions, released=FEBRUARY):
    """Write the test dataset with one registered model per constant prediction and return its settings."""
    starts = zip("abcd", [JANUARY, FEBRUARY, FEBRUARY, FEBRUARY])
    trips = [
        (vehicle_id, *trip, timedelta(hours=1), (10, 50), (9, 8))
        for vehicle_id, trip in enumerate(starts, start=1)
    ]
    counts = [
        {"trip_id": trip_id} | dict.fromkeys(BRAKE_COUNTS, n)
        for trip_id, n in zip("abbcd", [1, 2, 2, 3, None])
    ]
    models = [
        make_constant_model(*model) | {"registered_at": released}
        for model in enumerate(predictions, start=1)
    ]
    data_dir = write_fleet(
        base_dir / "data",
        **make_two_sample_trips(*trips),
        accel=counts,
        saved_models=models,
    )
    return Settings(data_dir=data_dir, output_dir=str(base_dir / "out"))


def get_promotion_registry(spark, settings):
    return ModelStore(spark, f"{settings.output_dir}/promotion/registry")


def test_worse_release_is_rolled_back_once_and_all_versions_are_retained(
    spark, tmp_path
):
    # Per-vehicle MSEs are 26 and 64, versus 2 and 4: a mean increase of 42, with a standard error of 18.
    settings = write_fleet_with_models(tmp_path, 6.0, 0.0)
    review_df = release_rollback(spark, settings, min_vehicles=2)
    assert_rows(review_df, [(2, 1, 3, 2, sqrt(116 / 3), sqrt(8 / 3), 42 / 18, True, 3)])
    assert_rows(
        release_rollback(spark, settings, min_vehicles=2),
        [(3, 2, 0, 0, None, None, None, False, 3)],
    )
    assert_rows(
        get_promotion_registry(spark, settings)
        .table()
        .select("model_version", "base_score"),
        [(1, 6), (2, 0), (3, 6)],
    )
    assert spark.read.parquet(f"{settings.output_dir}/promotion/reviews").count() == 2


@pytest.mark.parametrize(
    "predictions, min_vehicles, released, t_value",
    [
        pytest.param((0.0, 6.0), 2, FEBRUARY, -42 / 18, id="better"),
        pytest.param((6.0, 6.0), 2, FEBRUARY, 0.0, id="tie"),
        pytest.param((6.0, 5.0), 2, FEBRUARY, 2 / 3, id="worse within the noise"),
        pytest.param((6.0, 0.0), 3, FEBRUARY, 42 / 18, id="too few vehicles"),
        pytest.param((6.0, 0.0), 0, MARCH, None, id="no trips since"),
    ],
)
def test_release_is_not_rolled_back_without_sufficient_evidence(
    spark, tmp_path, predictions, min_vehicles, released, t_value
):
    settings = write_fleet_with_models(tmp_path, *predictions, released=released)
    review_df = release_rollback(spark, settings, min_vehicles=min_vehicles)
    assert_rows(
        review_df.select("t_value", "rolled_back", "serving_version"),
        [(t_value, False, 2)],
    )
    assert get_promotion_registry(spark, settings).is_empty()


def test_rollback_is_noop_for_first_release(spark, tmp_path):
    assert release_rollback(spark, write_fleet_with_models(tmp_path, 0.0)).count() == 0
