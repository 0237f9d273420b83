"""Model selection: early stopping, grid search, cross-validation and backtesting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from datetime import date
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tripgauge.functions.metrics import rmse
from tripgauge.models.boosting import boost, fit
from tripgauge.models.ensemble import TreeEnsemble
from tripgauge.models.evaluation import compute_error_curve, pivot_error_curve
from tripgauge.models.scoring import with_prediction
from tripgauge.operators.features import PreparedSplits
from tripgauge.operators.splits import with_vehicle_fold
from tripgauge.settings import Boosting
from tripgauge.sources.storage import materialize
from tripgauge.sources.tables import create_small_dataframe

MAX_CONCURRENT_FITS = 6

Case = TypeVar("Case")
Result = TypeVar("Result")

_EARLY_STOPPING_SCHEMA = (
    "round_no int, train_rmse double, valid_rmse double, is_best boolean"
)
_GRID_SCHEMA = (
    "max_depth int, learning_rate double, n_train bigint, n_valid bigint, train_rmse double, valid_rmse double, "
    "is_best boolean, test_rmse double"
)
_BACKTEST_SCHEMA = (
    "trip_month date, n_train bigint, n_test bigint, rmse double, baseline_rmse double"
)


def fit_concurrently(
    spark: SparkSession, cases: Iterable[Case], fit_case: Callable[[Case], Result]
) -> dict[Case, Result]:
    """Run one fit per case in a thread pool, since a single fit leaves the cluster idle between passes."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = {
            case: pool.submit(inheritable_thread_target(spark)(fit_case), case)
            for case in cases
        }
        return {case: future.result() for case, future in futures.items()}


def _compute_split_errors(
    splits: PreparedSplits, model: TreeEnsemble, *split_names: str
) -> dict[str, float | None]:
    """Compute the row count ``n_<split>`` and the model's ``<split>_rmse`` for each named split."""
    metrics = []
    for name in split_names:
        label = when(col("split") == name, col("label"))
        metrics += [
            count(label).alias(f"n_{name}"),
            rmse(label, col("prediction")).alias(f"{name}_rmse"),
        ]
    return (
        with_prediction(splits.split(*split_names), model)
        .agg(*metrics)
        .first()
        .asDict()
    )


def find_early_stopping_round(
    errors: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """Return the best boosting round (1-based) and the round that triggers early stopping, or ``None`` if none does."""
    best_round = 1
    for round_no, error in enumerate(errors, start=1):
        if error < errors[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return best_round, round_no
    return best_round, None


def fit_with_early_stopping(
    splits: PreparedSplits, settings: Boosting, patience: int
) -> tuple[DataFrame, TreeEnsemble | None]:
    """Boost until the validation RMSE hasn't improved for ``patience`` rounds; return the curve and the best model."""
    spark = splits.rows.sparkSession
    if splits.split("train").isEmpty() or splits.split("valid").isEmpty():
        return create_small_dataframe(spark, [], _EARLY_STOPPING_SCHEMA), None
    curve = []
    for model in boost(splits.split("train"), splits.features, settings):
        curve += sorted(
            pivot_error_curve(
                compute_error_curve(splits, model, first=len(curve) + 1)
            ).collect()
        )
        best_round, stop_round = find_early_stopping_round(
            [row.valid_rmse for row in curve], patience
        )
        if stop_round is not None:
            break
    report_df = create_small_dataframe(
        spark,
        [(*row, row.round_no == best_round) for row in curve[:stop_round]],
        _EARLY_STOPPING_SCHEMA,
    )
    return report_df, model.first_trees(best_round)


def search_grid(
    splits: PreparedSplits, grid: Sequence[Boosting]
) -> tuple[DataFrame, Boosting, TreeEnsemble]:
    """Run a grid search on validation RMSE; return the report, the best settings and the best model.

    Ties are broken by lower depth, then lower learning rate. Only the best model is evaluated on the test split.
    """

    def run_trial(settings: Boosting) -> tuple[dict, TreeEnsemble]:
        model = fit(splits.split("train"), splits.features, settings)
        return {
            **asdict(settings),
            **_compute_split_errors(splits, model, "train", "valid"),
            "is_best": False,
        }, model

    spark = splits.rows.sparkSession
    trials = fit_concurrently(spark, grid, run_trial)
    best_settings = min(
        trials,
        key=lambda settings: (
            trials[settings][0]["valid_rmse"] or 0,
            settings.max_depth,
            settings.learning_rate,
        ),
    )
    best_row, best_model = trials[best_settings]
    best_row.update(_compute_split_errors(splits, best_model, "test"), is_best=True)
    return (
        create_small_dataframe(
            spark, [row for row, _ in trials.values()], _GRID_SCHEMA
        ),
        best_settings,
        best_model,
    )


def out_of_fold_predictions(
    df: DataFrame, features: Sequence[str], settings: Boosting, n_folds: int
) -> DataFrame:
    """Add each vehicle's ``fold`` and the prediction of a model fitted on the other folds; null if they are empty."""
    folds_df = materialize(with_vehicle_fold(df, n_folds, settings.seed))
    folds = [row.fold for row in folds_df.select("fold").distinct().collect()]
    if len(folds) < 2:
        return folds_df.withColumn("prediction", lit(None).cast("double"))

    def fit_excluding_fold(fold: int) -> TreeEnsemble:
        return fit(folds_df.filter(col("fold") != fold), features, settings)

    models = fit_concurrently(df.sparkSession, folds, fit_excluding_fold)
    holdout_dfs = [
        with_prediction(folds_df.filter(col("fold") == fold), model)
        for fold, model in models.items()
    ]
    return reduce(DataFrame.unionByName, holdout_dfs)


def backtest(
    df: DataFrame, features: Sequence[str], settings: Boosting, min_train_rows: int
) -> DataFrame:
    """Run an expanding-window backtest on each ``trip_month`` that has at least ``min_train_rows`` earlier rows."""
    month = col("trip_month")
    train_stats: dict[date, tuple[int, float]] = {}
    n_prior_rows, label_sum = 0, 0.0
    for month_start, n_rows, month_sum in sorted(
        df.groupBy(month).agg(count("*"), F.sum("label")).collect()
    ):
        if n_prior_rows >= min_train_rows:
            train_stats[month_start] = n_prior_rows, label_sum / n_prior_rows
        n_prior_rows = n_prior_rows + n_rows
        label_sum = label_sum + month_sum

    def backtest_month(month_start: date) -> tuple:
        n_train, mean_label = train_stats[month_start]
        model = fit(df.filter(month < month_start), features, settings)
        rmse_cols = [
            rmse(col("label"), prediction)
            for prediction in (col("prediction"), lit(mean_label))
        ]
        return (
            month_start,
            n_train,
            *with_prediction(df.filter(month == month_start), model)
            .agg(count("*"), *rmse_cols)
            .first(),
        )

    return create_small_dataframe(
        df.sparkSession,
        list(fit_concurrently(df.sparkSession, train_stats, backtest_month).values()),
        _BACKTEST_SCHEMA,
    )
