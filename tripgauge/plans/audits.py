"""Jobs that evaluate the registered models on current fleet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tripgauge.columns import SCORE
from tripgauge.functions.metrics import rmse
from tripgauge.models.evaluation import regression_metrics
from tripgauge.models.registry import iter_models, load_latest_models
from tripgauge.models.scoring import compute_staged_errors, with_prediction
from tripgauge.operators.splits import with_stratum
from tripgauge.plans import fleet
from tripgauge.sources.tables import create_small_dataframe
from tripgauge.workspace import SettingsOrPath, Workspace

_CHANGE_SCHEMA = (
    "vehicle_id bigint, n_rows bigint, mean_previous double, mean_current double, "
    "mean_abs_change double, max_abs_change double"
)


def evaluate_saved_models(
    spark: SparkSession, data: SettingsOrPath = None
) -> DataFrame:
    """Evaluate every registered model against the current labels using Pearson correlation and RMSE."""
    workspace = Workspace(spark, data)
    labelled = fleet.build_training_table(workspace).dropna(subset=SCORE)
    results = [
        (
            model.version,
            *with_prediction(labelled, model).agg(*regression_metrics(SCORE)).first(),
        )
        for model in iter_models(workspace.table("saved_models"))
    ]
    return create_small_dataframe(
        spark,
        results,
        "model_version bigint, n_rows bigint, pearson_r double, rmse double",
    )


def compare_model_versions(
    spark: SparkSession, data: SettingsOrPath = None
) -> DataFrame:
    """Compare the previous and current registered models' predictions by vehicle.

    The result is empty if fewer than two models are registered.
    """
    workspace = Workspace(spark, data)
    models = load_latest_models(workspace.table("saved_models"), 2)
    if len(models) < 2:
        return create_small_dataframe(spark, [], _CHANGE_SCHEMA)
    scored = with_prediction(
        with_prediction(fleet.build_rated_trips(workspace), models[0], "current"),
        models[1],
        "previous",
    )
    abs_change = F.abs(col("current") - col("previous"))
    return scored.groupBy("vehicle_id").agg(
        count("*").alias("n_rows"),
        avg("previous").alias("mean_previous"),
        avg("current").alias("mean_current"),
        avg(abs_change).alias("mean_abs_change"),
        F.max(abs_change).alias("max_abs_change"),
    )


def error_by_stratum(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Report the current model's error by label decile to show where it over- or underpredicts."""
    workspace = Workspace(spark, data)
    scored = with_prediction(
        with_stratum(fleet.build_training_table(workspace)),
        fleet.load_registered_model(workspace),
    )
    return scored.groupBy("stratum").agg(
        count("*").alias("n_rows"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
        avg(SCORE).alias("mean_score"),
        avg("prediction").alias("mean_prediction"),
        rmse(col(SCORE), col("prediction")).alias("rmse"),
    )


def saved_model_curve(
    spark: SparkSession, data: SettingsOrPath = None, *, every: int = 50
) -> DataFrame:
    """Compute the current model's error at intervals of ``every`` trees to show how many are needed for scoring."""
    workspace = Workspace(spark, data)
    model = fleet.load_registered_model(workspace)
    stages = [*range(every, len(model.trees), every), len(model.trees)]
    return compute_staged_errors(
        fleet.build_training_table(workspace), model, SCORE, stages
    )
