"""Jobs that run training experiments. None of them modifies the model saved by ``train_model``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripgauge.columns import FEATURES, SCORE, SENSOR_FEATURES, TRIP_KEYS
from tripgauge.functions.times import month_start
from tripgauge.models import selection
from tripgauge.models.boosting import fit
from tripgauge.models.classifier import fit_classifier
from tripgauge.models.evaluation import regression_metrics, evaluate_splits
from tripgauge.models.registry import ModelStore
from tripgauge.models.scoring import with_prediction
from tripgauge.operators.features import prepare_model_input
from tripgauge.operators.labels import get_score_band
from tripgauge.operators.reports import union_with_names
from tripgauge.plans import fleet
from tripgauge.sources.storage import materialize
from tripgauge.workspace import SettingsOrPath, Workspace

# Experiments that fit many models use few boosting rounds and a high learning rate.
QUICK_ROUNDS = 50
QUICK_LEARNING_RATE = 0.1

log = logging.getLogger(__name__)


def _load_labelled_rows(workspace: Workspace, *columns: str) -> DataFrame:
    labelled = fleet.build_labelled_trips(workspace, *FEATURES, *columns).dropna(
        subset=SCORE
    )
    return labelled.select(
        *TRIP_KEYS, *FEATURES, *columns, col(SCORE).cast("double").alias("label")
    )


def early_stopping(
    spark: SparkSession, data: SettingsOrPath = None, *, patience: int = 10
) -> DataFrame:
    """Train until the validation RMSE stops improving, and save the model from the best boosting round."""
    workspace = Workspace(spark, data)
    params = workspace.settings.boosting
    learning_curve, model = selection.fit_with_early_stopping(
        fleet.build_prepared_splits(workspace), params, patience
    )
    if model is not None:
        ModelStore(spark, workspace.model_path("stopped_early")).save(
            model, asdict(params) | {"patience": patience}
        )
    return learning_curve


def train_without_leak(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Compare models with and without the brake rate, which leaks half of the label, and save the latter."""
    workspace = Workspace(spark, data)
    splits = fleet.build_prepared_splits(workspace)
    params = workspace.settings.boosting
    feature_sets = {"all": FEATURES, "sensors": SENSOR_FEATURES}
    train = splits.split("train")
    models = selection.fit_concurrently(
        spark, feature_sets, lambda name: fit(train, feature_sets[name], params)
    )
    ModelStore(spark, workspace.model_path("sensors_only")).save(
        models["sensors"], asdict(params)
    )
    metrics = {
        name: evaluate_splits(splits, model).withColumn(
            "n_features", lit(len(model.features))
        )
        for name, model in models.items()
    }
    return union_with_names("feature_set", metrics).select(
        "feature_set",
        "split",
        "n_features",
        "n_rows",
        "pearson_r",
        "rmse",
        "baseline_rmse",
    )


def train_band_model(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Train a score band classifier (low, mid, high), and save it as an MLlib model that outputs band names."""
    workspace = Workspace(spark, data)
    splits = prepare_model_input(
        fleet.build_splits(workspace, *FEATURES).withColumn(
            "band", get_score_band(col(SCORE))
        ),
        "band",
        FEATURES,
    )
    bands = [
        row.band
        for row in sorted(splits.dictionary.collect(), key=lambda row: row.label_code)
    ]
    model = fit_classifier(
        splits.split("train"),
        FEATURES,
        bands,
        workspace.settings.boosting.seed,
        "predicted_band",
    )
    model.write().overwrite().save(workspace.model_path("bands"))
    return model.transform(splits.rows).select(
        *TRIP_KEYS, "split", "band", "predicted_band"
    )


def cross_validate_by_vehicle(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    n_folds: int = 5,
    rounds: int = QUICK_ROUNDS,
    learning_rate: float = QUICK_LEARNING_RATE,
) -> DataFrame:
    """Compute out-of-fold predictions for labelled trips, with folds grouped by vehicle, and report fold metrics."""
    workspace = Workspace(spark, data)
    params = replace(
        workspace.settings.boosting, rounds=rounds, learning_rate=learning_rate
    )
    predictions = selection.out_of_fold_predictions(
        _load_labelled_rows(workspace), FEATURES, params, n_folds
    )
    predictions = workspace.publish(
        predictions.select(*TRIP_KEYS, "label", "fold", "prediction"),
        "cross_validation/predictions",
    )
    metrics = workspace.publish(
        predictions.groupBy("fold").agg(*regression_metrics()),
        "cross_validation/metrics",
    )
    for fold_metrics in sorted(metrics.collect()):
        log.info("Fold %d: %d rows, correlation %s, RMSE %s", *fold_metrics)
    return predictions


def tune_model(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    depths: Sequence[int] = (2, 3, 5),
    learning_rates: Sequence[float] = (0.1, 0.3),
    rounds: int = QUICK_ROUNDS,
) -> DataFrame:
    """Grid-search tree depth and learning rate on the validation split; test and save only the best model."""
    workspace = Workspace(spark, data)
    param_grid = [
        replace(
            workspace.settings.boosting,
            rounds=rounds,
            max_depth=depth,
            learning_rate=rate,
        )
        for depth, rate in product(depths, learning_rates)
    ]
    metrics, best_params, best_model = selection.search_grid(
        fleet.build_prepared_splits(workspace), param_grid
    )
    ModelStore(spark, workspace.model_path("tuned")).save(
        best_model, asdict(best_params)
    )
    return metrics


def monthly_backtest(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    min_train_rows: int = 32,
    rounds: int = QUICK_ROUNDS,
    learning_rate: float = QUICK_LEARNING_RATE,
) -> DataFrame:
    """Backtest monthly retraining with an expanding window: fit on all earlier trips and evaluate on the next month."""
    workspace = Workspace(spark, data)
    params = replace(
        workspace.settings.boosting, rounds=rounds, learning_rate=learning_rate
    )
    labelled = materialize(
        _load_labelled_rows(workspace, "min_time").withColumn(
            "trip_month", month_start(col("min_time"))
        )
    )
    return selection.backtest(labelled, FEATURES, params, min_train_rows)


def continue_training(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    rounds: int = QUICK_ROUNDS,
    learning_rate: float = QUICK_LEARNING_RATE,
) -> DataFrame:
    """Warm-start from the current registered model, fit more trees on the fleet's trips, and save the next version."""
    workspace = Workspace(spark, data)
    params = replace(
        workspace.settings.boosting, rounds=rounds, learning_rate=learning_rate
    )
    splits = fleet.build_prepared_splits(workspace)
    current_model = fleet.load_registered_model(workspace)
    extended_model = fit(
        splits.split("train"), splits.features, params, start=current_model
    )
    store = ModelStore(spark, workspace.model_path("extended"))
    saved_model = store.save(
        extended_model,
        asdict(params) | {"extends": current_model.version},
        workspace.table("saved_models"),
    )
    predictions = with_prediction(
        with_prediction(splits.rows, current_model, "prediction_before"),
        saved_model,
        "prediction_after",
    )
    return predictions.select(
        *TRIP_KEYS, "split", "label", "prediction_before", "prediction_after"
    )
