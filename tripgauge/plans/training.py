"""Jobs that train, evaluate, promote and roll back the aggressiveness model.

Jobs that train a model return no rows if the train split is empty.
"""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, now

from tripgauge.columns import FEATURES, SCORE, TRIP_KEYS
from tripgauge.models.boosting import fit
from tripgauge.models.ensemble import TreeEnsemble
from tripgauge.models.evaluation import (
    compute_error_curve,
    regression_metrics,
    log_curve,
    compare_model_errors,
    permutation_importance,
    evaluate_splits,
)
from tripgauge.models.registry import ModelError, ModelStore, load_latest_models
from tripgauge.models.scoring import with_prediction
from tripgauge.operators.features import PreparedSplits
from tripgauge.plans import fleet
from tripgauge.sources.storage import materialize, write_parquet
from tripgauge.sources.tables import create_small_dataframe
from tripgauge.workspace import SettingsOrPath, Workspace

# A candidate must lower the test RMSE by more than this to be promoted.
MIN_IMPROVEMENT = 1e-6

_DECISION_SCHEMA = """n_test bigint, current_pearson_r double, current_rmse double, candidate_pearson_r double,
    candidate_rmse double, promoted boolean, serving_version bigint"""
_REVIEW_SCHEMA = """current_version bigint, previous_version bigint, n_rows bigint, n_vehicles bigint, current_rmse double,
    previous_rmse double, t_value double, rolled_back boolean, serving_version bigint"""

log = logging.getLogger(__name__)


def _get_model_store(workspace: Workspace) -> ModelStore:
    return ModelStore(workspace.spark, workspace.model_path("aggressiveness"))


def _get_promotion_store(workspace: Workspace) -> ModelStore:
    return ModelStore(workspace.spark, workspace.output("promotion/registry"))


def _build_provenance(
    workspace: Workspace, splits: PreparedSplits
) -> dict[str, object]:
    """Return the hyperparameters and training data fingerprint that fully determine a fitted model."""
    return asdict(workspace.settings.boosting) | {
        "train_rows": splits.fingerprint("train")
    }


def fit_and_report(
    workspace: Workspace, splits: PreparedSplits, output_dir: str
) -> tuple[TreeEnsemble, DataFrame]:
    """Fit the model, log its progress and test metrics, and write per-split metrics under ``output_dir``.

    If the train split is empty, the model has no trees and the report is empty.
    """
    model = TreeEnsemble(0.0, tuple(splits.features))
    train = splits.split("train")
    if not train.isEmpty():
        model = fit(
            train,
            splits.features,
            workspace.settings.boosting,
            valid=splits.split("valid"),
        )
    report = workspace.publish(
        _empty_unless_fitted(evaluate_splits(splits, model), model),
        f"{output_dir}/metrics",
    )
    for test_metrics in report.filter(col("split") == "test").collect():
        log.info(
            "Test correlation %s, test RMSE %s",
            test_metrics.pearson_r,
            test_metrics.rmse,
        )
    return model, report


def _empty_unless_fitted(rows: DataFrame, model: TreeEnsemble) -> DataFrame:
    return rows if model.trees else rows.limit(0)


def _train(
    workspace: Workspace, splits: PreparedSplits
) -> tuple[TreeEnsemble, DataFrame]:
    model, report = fit_and_report(workspace, splits, "training")
    return (
        _get_model_store(workspace).save(model, _build_provenance(workspace, splits))
        if model.trees
        else model
    ), report


def load_or_train_model(workspace: Workspace) -> TreeEnsemble:
    """Load the latest model saved by :func:`train_model`, regardless of its training data. Train one if none exists."""
    store = _get_model_store(workspace)
    model = (
        _train(workspace, fleet.build_prepared_splits(workspace))[0]
        if store.is_empty()
        else store.load()
    )
    if not model.trees:
        raise ModelError("No model is saved, and there are no rows to train on")
    return model


def load_or_retrain_if_stale(
    workspace: Workspace, splits: PreparedSplits
) -> TreeEnsemble:
    """Load the latest saved model if its training data and hyperparameters match; otherwise train a new one."""
    store = _get_model_store(workspace)
    notes = store.notes()
    if notes and notes[max(notes)] == _build_provenance(workspace, splits):
        return store.load()
    return _train(workspace, splits)[0]


def train_model(
    spark: SparkSession, data: SettingsOrPath = None, *, environment: str = "dev"
) -> DataFrame:
    """Train the model from raw telemetry and save it. Returns its correlation and RMSE on each split."""
    workspace = Workspace(spark, data, environment)
    return _train(workspace, fleet.build_prepared_splits(workspace))[1]


def split_predictions(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Return the label, prediction and residual of every train, validation and test trip, for error analysis."""
    workspace = Workspace(spark, data)
    splits = fleet.build_prepared_splits(workspace)
    model = load_or_retrain_if_stale(workspace, splits)
    scored = _empty_unless_fitted(with_prediction(splits.rows, model), model)
    residual = (col("label") - col("prediction")).alias("residual")
    return scored.select(*TRIP_KEYS, "split", "label", "prediction", residual)


def learning_curve(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Compute the trained model's train and validation RMSE after each boosting round, logging every 50th round."""
    workspace = Workspace(spark, data)
    splits = fleet.build_prepared_splits(workspace)
    curve = materialize(
        compute_error_curve(splits, load_or_retrain_if_stale(workspace, splits))
    )
    log_curve(curve)
    return curve


def feature_importance(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Rank the trained model's features by permutation importance on the test split."""
    workspace = Workspace(spark, data)
    splits = fleet.build_prepared_splits(workspace)
    model = load_or_retrain_if_stale(workspace, splits)
    return _empty_unless_fitted(
        permutation_importance(
            splits.split("test"), model, workspace.settings.boosting.seed
        ),
        model,
    )


def promote_model(
    spark: SparkSession, data: SettingsOrPath = None, *, environment: str = "dev"
) -> DataFrame:
    """Train a candidate, and register it only if its test RMSE is lower than the current model's.

    The job's registry, ``promotion/registry``, is seeded from ``saved_models``; later runs compare against its latest
    version. Each decision is appended to ``promotion/decisions``. Returns both predictions for every labelled trip.
    """
    workspace = Workspace(spark, data, environment)
    splits = fleet.build_prepared_splits(workspace)
    saved_models = workspace.table("saved_models")
    registry = _get_promotion_store(workspace)
    current = next(
        iter(load_latest_models(registry.with_inherited(saved_models), 1)), None
    )
    candidate, _ = fit_and_report(workspace, splits, "promotion/candidate")

    def compute_test_metrics(
        model: TreeEnsemble,
    ) -> tuple[int, float | None, float | None]:
        return (
            with_prediction(splits.split("test"), model)
            .agg(*regression_metrics())
            .first()
        )

    scored = with_prediction(splits.rows, candidate, "candidate_prediction")
    n_test, candidate_r, candidate_rmse = compute_test_metrics(candidate)
    if current is None:
        scored = scored.withColumn("current_prediction", lit(None).cast("double"))
        current_r = None
        current_rmse = None
        version = 0
        should_promote = True
    else:
        scored = with_prediction(scored, current, "current_prediction")
        (_, current_r, current_rmse), version = (
            compute_test_metrics(current),
            current.version,
        )
        should_promote = n_test > 0 and current_rmse - candidate_rmse > MIN_IMPROVEMENT

    if should_promote and candidate.trees:
        version = registry.save(
            candidate, _build_provenance(workspace, splits), saved_models
        ).version
    decision_row = (
        n_test,
        current_r,
        current_rmse,
        candidate_r,
        candidate_rmse,
        should_promote,
        version,
    )
    decision = _empty_unless_fitted(
        create_small_dataframe(spark, [decision_row], _DECISION_SCHEMA), candidate
    )
    write_parquet(
        decision.withColumn("decided_at", now()),
        workspace.output("promotion/decisions"),
        "append",
    )
    decision_cols = [
        lit(value).cast(field.dataType).alias(field.name)
        for field, value in zip(decision.schema, decision_row)
    ]
    result = scored.select(
        *TRIP_KEYS,
        "split",
        "label",
        "current_prediction",
        "candidate_prediction",
        *decision_cols,
    )
    return _empty_unless_fitted(
        result.drop("n_test", "current_pearson_r", "candidate_pearson_r"), candidate
    )


def release_rollback(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    min_vehicles: int = 30,
    min_t: float = 2.0,
    environment: str = "dev",
) -> DataFrame:
    """Roll back to the previous model if the current one has performed significantly worse since it was registered.

    Both models score the labelled trips that started since then, which neither could have been trained on. If those
    cover at least ``min_vehicles`` vehicles and the current model's error is higher by at least ``min_t`` standard
    errors, the previous model is saved as the next version in the :func:`promote_model` registry. Versions are never
    deleted.

    Returns a single review row, also appended to ``promotion/reviews``, or no rows if fewer than two versions exist.
    """
    workspace = Workspace(spark, data, environment)
    registry = _get_promotion_store(workspace)
    saved_models = workspace.table("saved_models")
    versions = registry.with_inherited(saved_models)
    models = load_latest_models(versions, 2)
    if len(models) < 2:
        return create_small_dataframe(spark, [], _REVIEW_SCHEMA)
    current, previous = models
    registered_at = versions.agg(
        max_by("registered_at", "model_version").cast("string")
    ).first()[0]
    labelled = fleet.build_labelled_trips(workspace, "min_time", *FEATURES).dropna(
        subset=SCORE
    )
    unseen_trips = labelled.filter(
        col("min_time") >= lit(registered_at).cast("timestamp_ntz")
    )
    comparison = compare_model_errors(unseen_trips, SCORE, current, previous).first()

    should_roll_back = (
        comparison.n_vehicles >= min_vehicles
        and comparison.t_value is not None
        and comparison.t_value >= min_t
    )
    serving = (
        registry.save(previous, {"restores": previous.version}, saved_models)
        if should_roll_back
        else current
    )
    review = create_small_dataframe(
        spark,
        [
            (
                current.version,
                previous.version,
                *comparison,
                should_roll_back,
                serving.version,
            )
        ],
        _REVIEW_SCHEMA,
    )
    write_parquet(
        review.withColumn("reviewed_at", now()),
        workspace.output("promotion/reviews"),
        "append",
    )
    return review
