"""Individual loading, labelling and training steps. Each can run standalone to inspect or export its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, to_date

from tripgauge.columns import (
    BRAKE_COUNTS,
    BUCKETS,
    FEATURES,
    RATES,
    SCORE,
    TRIP_KEYS,
    TRIP_TIMES,
)
from tripgauge.functions.metrics import pearson, rmse
from tripgauge.functions.times import month_start
from tripgauge.models.evaluation import evaluate_splits
from tripgauge.models.registry import ModelStore, build_registry_row
from tripgauge.models.scoring import with_prediction, with_model_version
from tripgauge.operators.features import replace_zeros_with_null
from tripgauge.operators.reports import union_with_names
from tripgauge.operators.trips import is_moving, build_trip_table, with_duration
from tripgauge.plans import fleet
from tripgauge.plans.training import load_or_retrain_if_stale
from tripgauge.sources import requests
from tripgauge.sources.storage import write_json, write_table
from tripgauge.workspace import SettingsOrPath, Workspace


def scan_parquet(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Register the sources as views and return the union of the raw speed and engine samples."""
    sources = fleet.register_sources(Workspace(spark, data))
    return union_with_names(
        "source_name", {name: sources[name] for name in ("trip", "drive")}
    )


def scan_json_records(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return the trip records of all valid requests, in either the ``rows`` or ``columns`` layout."""
    deduplicated = requests.deduplicate_requests(
        Workspace(spark, data).table("scoring_requests")
    )
    validators = {
        "rows": requests.check_requests,
        "columns": requests.check_column_requests,
    }
    return union_with_names(
        "layout",
        {
            layout: requests.explode_request_records(validate(deduplicated))
            for layout, validate in validators.items()
        },
    )


def filter_moving_trips(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return the summaries of moving trips, including those without event counts."""
    return fleet.build_summaries(Workspace(spark, data)).filter(is_moving())


def filter_vehicle(
    spark: SparkSession, data: SettingsOrPath = None, *, vehicle_id: int | None = None
) -> DataFrame:
    """Return trip summaries, including stationary trips, optionally filtered by ``vehicle_id``."""
    return fleet.build_summaries(Workspace(spark, data), vehicle_id=vehicle_id)


def filter_trip(
    spark: SparkSession, data: SettingsOrPath = None, *, trip_id: str | None = None
) -> DataFrame:
    """Return trip summaries, optionally filtered by ``trip_id``. A trip id can match multiple vehicles."""
    return fleet.build_summaries(Workspace(spark, data), trip_id=trip_id)


def join_brake_counts(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return the moving trips with their hard-brake counts and number of paired samples."""
    workspace = Workspace(spark, data)
    trips = build_trip_table(
        fleet.build_summaries(workspace), fleet.counts(workspace), keep=["n_samples"]
    )
    return trips.select(*TRIP_KEYS, "n_samples", *BRAKE_COUNTS)


def project_trip_table(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return the trip table without writing it, for ad hoc queries."""
    return fleet.build_trips(Workspace(spark, data))


def sink_trip_table(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Write the trip table partitioned by month, so that date-range reports can prune partitions."""
    workspace = Workspace(spark, data)
    trips = fleet.build_trips(workspace).withColumn(
        "trip_month", month_start(col("min_time"))
    )
    return write_table(
        trips.hint("rebalance", "trip_month"),
        workspace.output("trips_by_month"),
        ["trip_month"],
    )


def trip_duration(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return each trip's start time, end time and duration in hours."""
    return with_duration(fleet.build_trips(Workspace(spark, data))).select(
        *TRIP_KEYS, *TRIP_TIMES, "duration"
    )


def brake_rates(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return each trip's hard brakes per hour, reusing the count column names."""
    return fleet.build_rated_trips(Workspace(spark, data)).select(
        *TRIP_KEYS, *BRAKE_COUNTS
    )


def percentile_buckets(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return each trip's two brake rates and their fleet-wide percentile buckets."""
    return fleet.build_labelled_trips(Workspace(spark, data)).select(
        *TRIP_KEYS, *RATES, *BUCKETS
    )


def aggressiveness_score(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return only the keys and label of each trip."""
    return fleet.build_labelled_trips(Workspace(spark, data)).select(*TRIP_KEYS, SCORE)


def drop_helper_columns(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return only the features and label, for sharing without vehicle ids, trip ids or timestamps."""
    return fleet.build_training_table(Workspace(spark, data)).drop(*TRIP_KEYS)


def zero_as_missing(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return each trip's model input features, with zeros replaced by null."""
    return replace_zeros_with_null(
        fleet.build_rated_trips(Workspace(spark, data)), FEATURES
    ).select(*TRIP_KEYS, *FEATURES)


def holdout_labels(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return the test split labels, for evaluating other models."""
    return fleet.build_prepared_splits(Workspace(spark, data)).test_labels()


def train_gbt(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return every node of the boosted trees, fitting on the train split unless the saved model is up to date."""
    workspace = Workspace(spark, data)
    model = load_or_retrain_if_stale(workspace, fleet.build_prepared_splits(workspace))
    return build_registry_row(spark, model, model.version, {}).select(inline("nodes"))


def predict(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Add the current registered model's prediction to every row of the training table."""
    workspace = Workspace(spark, data)
    return with_prediction(
        fleet.build_training_table(workspace), fleet.load_registered_model(workspace)
    )


def metric_pearson(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Compute the Pearson correlation between the current registered model's predictions and the labels."""
    correlation = pearson(col(SCORE), col("prediction"))
    return predict(spark, data).agg(
        count(SCORE).alias("n_rows"), correlation.alias("pearson_r")
    )


def metric_rmse(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Compute the root mean squared error of the current registered model's predictions."""
    error = rmse(col(SCORE), col("prediction"))
    return predict(spark, data).agg(count(SCORE).alias("n_rows"), error.alias("rmse"))


def evaluation_report(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Evaluate the current registered model with the same per-split metrics as ``train_model``, for comparison."""
    workspace = Workspace(spark, data)
    return evaluate_splits(
        fleet.build_prepared_splits(workspace), fleet.load_registered_model(workspace)
    )


def model_roundtrip(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Export and reload the current registered model, then score every trip with both to check the round trip."""
    workspace = Workspace(spark, data)
    model = fleet.load_registered_model(workspace)
    reloaded_model = ModelStore(spark, workspace.output("exported_model")).save(
        model, {"copy_of": model.version}
    )
    scored = with_prediction(
        with_prediction(fleet.build_rated_trips(workspace), model),
        reloaded_model,
        "reloaded_prediction",
    )
    return scored.select(*TRIP_KEYS, "prediction", "reloaded_prediction")


def sink_scores_json(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Export each trip's date and score from the current registered model as JSON Lines, for downstream systems."""
    workspace = Workspace(spark, data)
    model = fleet.load_registered_model(workspace)
    scored = with_model_version(
        with_prediction(fleet.build_rated_trips(workspace), model), model
    )
    scores = scored.select(
        *TRIP_KEYS,
        to_date("min_time").alias("trip_date"),
        "model_version",
        "prediction",
    )
    return write_json(scores, workspace.output("fleet_scores.json"))
