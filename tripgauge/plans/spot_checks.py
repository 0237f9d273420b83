"""Smoke-test jobs that run the lookups without requiring known ids, for example after setting up an environment.

Each job selects its own arguments and returns no rows if the fleet has no id to select.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripgauge.columns import SCORE
from tripgauge.plans import features, fleet, scoring, steps, trips
from tripgauge.workspace import SettingsOrPath, Workspace


def _read_vehicle_ids(spark: SparkSession, source: SettingsOrPath) -> DataFrame:
    return Workspace(spark, source).table("trip", "vehicle_id")


def load_first_vehicle(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Look up the trip table for the vehicle with the smallest id."""
    return fleet.look_up_min_id(
        _read_vehicle_ids(spark, data), partial(trips.load_vehicle_trips, spark, data)
    )


def score_first_trip(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Score the trip with the smallest id for the vehicle with the smallest id."""

    def score_first_trip_for_vehicle(vehicle_id: int | None = None) -> DataFrame:
        trip_ids = trips.load_vehicle_trips(spark, data, vehicle_id=vehicle_id).select(
            "trip_id"
        )
        return fleet.look_up_min_id(
            trip_ids,
            partial(scoring.score_one_trip, spark, data, vehicle_id=vehicle_id),
        )

    return fleet.look_up_min_id(
        _read_vehicle_ids(spark, data), score_first_trip_for_vehicle
    )


def filter_first_vehicle(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return all trip summaries for the vehicle with the smallest id."""
    return fleet.look_up_min_id(
        _read_vehicle_ids(spark, data), partial(steps.filter_vehicle, spark, data)
    )


def filter_first_trip(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return the summaries for the smallest trip id that has both speed samples and event counts."""
    accel_trip_ids, speed_trip_ids = (
        Workspace(spark, data).table(name, "trip_id").distinct()
        for name in ("accel", "trip")
    )
    return fleet.look_up_min_id(
        accel_trip_ids.intersect(speed_trip_ids),
        partial(steps.filter_trip, spark, data),
    )


def select_with_target(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Select three features from a list that also includes the target, which must be excluded with a warning."""
    return features.select_features(
        spark, data, features=["max_rpm", SCORE, "avg_velocity", "max_eng_load"]
    )
