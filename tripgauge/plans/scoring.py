"""Jobs that score trips from raw telemetry. No labels are computed, so a trip's score is independent of other trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgauge.columns import TRIP_KEYS
from tripgauge.models.scoring import (
    explain,
    compute_partial_dependence,
    with_prediction,
    with_model_version,
)
from tripgauge.operators.features import replace_zeros_with_null
from tripgauge.operators.motion import count_events
from tripgauge.operators.partitioning import broadcast_if_small
from tripgauge.operators.ranking import compute_exact_quantiles, with_row_ids
from tripgauge.operators.reports import aggregate_scores_by_call
from tripgauge.operators.summaries import summarise_trips
from tripgauge.operators.trips import is_moving, with_brake_rates
from tripgauge.plans import fleet
from tripgauge.plans.training import load_or_train_model
from tripgauge.sources.storage import materialize
from tripgauge.workspace import SettingsOrPath, Workspace


def _score_with_registered_model(workspace: Workspace, trips: DataFrame) -> DataFrame:
    model = fleet.load_registered_model(workspace)
    return with_model_version(with_prediction(trips, model), model).select(
        *TRIP_KEYS, "model_version", "prediction"
    )


def score_trips(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    vehicle_id: int | None = None,
    trip_id: str | None = None,
    environment: str = "dev",
) -> DataFrame:
    """Score the fleet, a vehicle or a trip with the model saved by ``train_model``, and write the scores."""
    workspace = Workspace(spark, data, environment)
    scored = with_prediction(
        fleet.build_rated_trips(workspace, vehicle_id, trip_id),
        load_or_train_model(workspace),
    )
    return workspace.publish(
        scored.select(*TRIP_KEYS, "rate_10", "prediction"),
        "trip_scores",
        vehicle_id,
        trip_id,
    )


def score_fleet(
    spark: SparkSession, data: SettingsOrPath = None, *, environment: str = "dev"
) -> DataFrame:
    """Score every trip with the current registered model, and write the scores with the model version."""
    workspace = Workspace(spark, data, environment)
    return workspace.publish(
        _score_with_registered_model(workspace, fleet.build_rated_trips(workspace)),
        "fleet_scores",
    )


def score_one_trip(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    vehicle_id: int | None = None,
    trip_id: str | None = None,
    environment: str = "dev",
) -> DataFrame:
    """Score one trip of one vehicle with the current registered model. Omitting an id skips that filter.

    Returns no rows if the trip is stationary, has no event counts or does not exist.
    """
    workspace = Workspace(spark, data, environment)
    return _score_with_registered_model(
        workspace, fleet.build_rated_trips(workspace, vehicle_id, trip_id)
    )


def score_uncounted_trips(
    spark: SparkSession, data: SettingsOrPath = None
) -> DataFrame:
    """Score the moving trips that ``score_fleet`` drops for missing event counts, deriving counts from speed samples."""
    workspace = Workspace(spark, data)
    speed, accel_trip_ids = (
        fleet.read_speed_samples(workspace),
        workspace.table("accel", "trip_id").distinct(),
    )
    unmatched_keys = (
        speed.select(*TRIP_KEYS).distinct().join(accel_trip_ids, "trip_id", "left_anti")
    )
    unmatched_keys = broadcast_if_small(materialize(unmatched_keys))
    speed, engine = (
        df.join(unmatched_keys, list(TRIP_KEYS), "left_semi")
        for df in (speed, fleet.read_engine_samples(workspace))
    )
    trips = (
        summarise_trips(speed, engine)
        .filter(is_moving())
        .join(count_events(speed), list(TRIP_KEYS))
    )
    return _score_with_registered_model(workspace, with_brake_rates(trips))


def answer_calls(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Score the fleet once and aggregate the scores per scoring call. Calls filter by trip, vehicle, both or neither."""
    workspace = Workspace(spark, data)
    calls = workspace.table("scoring_calls", "call_id", *TRIP_KEYS)
    return aggregate_scores_by_call(
        calls,
        _score_with_registered_model(workspace, fleet.build_rated_trips(workspace)),
    )


def explain_scores(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Decompose the current model's score for each trip into per-feature contributions."""
    workspace = Workspace(spark, data)
    return explain(
        fleet.build_rated_trips(workspace), fleet.load_registered_model(workspace)
    )


def partial_dependence(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Compute the fleet's mean score with each feature in turn set to null and to each of its nine deciles."""
    workspace = Workspace(spark, data)
    model = fleet.load_registered_model(workspace)
    features = list(dict.fromkeys(model.features))
    inputs = with_row_ids(
        replace_zeros_with_null(fleet.build_rated_trips(workspace), features).select(
            *features
        )
    )
    grids = {
        name: [None, *deciles]
        for name, deciles in compute_exact_quantiles(inputs, features, 10).items()
    }
    return compute_partial_dependence(inputs, model, grids)
