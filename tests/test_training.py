"""Tests for the training jobs, run on the sample fleet with production settings."""

import json
import logging
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from logging.handlers import BufferingHandler

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_sorted_rows,
    write_fleet,
)
from tripgauge import Boosting, Settings
from tripgauge.columns import BRAKES_10, FEATURES, SENSOR_FEATURES
from tripgauge.models.registry import ModelStore, iter_models
from tripgauge.models.selection import (
    out_of_fold_predictions,
    find_early_stopping_round,
)
from tripgauge.plans import experiments, fleet, scoring, scoring_sql, steps, training
from tripgauge.workspace import Workspace

FURTHER_JOBS = [
    training.split_predictions,
    training.learning_curve,
    training.feature_importance,
    experiments.early_stopping,
    experiments.train_without_leak,
    experiments.train_band_model,
    experiments.cross_validate_by_vehicle,
    experiments.tune_model,
    experiments.monthly_backtest,
    experiments.continue_training,
]


@pytest.fixture(scope="module")
def settings(sample_fleet, tmp_path_factory):
    return Settings(sample_fleet, output_dir=str(tmp_path_factory.mktemp("trained")))


@pytest.fixture(scope="module")
def log():
    handler = BufferingHandler(10_000)
    logger = logging.getLogger("tripgauge")
    logger.addHandler(handler)
    logger.setLevel(logging.INFO)
    yield handler.buffer
    logger.removeHandler(handler)


@pytest.fixture(scope="module")
def report(spark, settings, log):
    return {
        row["split"]: row
        for row in collect_dicts(training.train_model(spark, settings))
    }


@pytest.fixture(scope="module")
def result_of(spark, settings, report):
    """Run the post-training jobs concurrently and yield a function that returns a job's result."""
    with ThreadPoolExecutor(4) as pool:
        futures = {job: pool.submit(job, spark, settings) for job in FURTHER_JOBS}
        yield lambda job: futures[job].result()
        pool.shutdown(cancel_futures=True)


def get_model_store(spark, settings, name):
    return ModelStore(spark, f"{settings.output_dir}/models/{name}")


def compute_rmse(pdf, prediction_col="prediction"):
    return np.sqrt(np.mean((pdf["label"] - pdf[prediction_col]) ** 2))


def test_model_beats_mean_baseline_on_every_split(report):
    assert set(report) == {"train", "valid", "test"}
    for row in report.values():
        assert row["pearson_r"] >= 0.75 and row["rmse"] <= 0.65 * row["baseline_rmse"]


def test_training_logs_progress_and_saves_features(spark, settings, report, log):
    assert [record.args[0] for record in log[:20]] == list(range(50, 1001, 50))
    assert log[20].args == (report["test"]["pearson_r"], report["test"]["rmse"])
    model = get_model_store(spark, settings, "aggressiveness").load()
    assert (model.features, len(model.trees)) == (FEATURES, 1000)
    assert steps.train_gbt(spark, settings).where("node_no = 0").count() == 1000


def test_reloaded_model_reproduces_reported_metrics(report, result_of):
    predictions_pdf = result_of(training.split_predictions).toPandas()
    train_mean = predictions_pdf[predictions_pdf.split == "train"].label.mean()
    for split, split_pdf in predictions_pdf.assign(mean=train_mean).groupby("split"):
        metrics = [
            len(split_pdf),
            split_pdf.label.corr(split_pdf.prediction),
            compute_rmse(split_pdf),
            compute_rmse(split_pdf, "mean"),
        ]
        assert metrics == pytest.approx(list(report[split].values())[1:], rel=1e-9)
        assert (split_pdf.residual == split_pdf.label - split_pdf.prediction).all()


def test_scores_match_sql_traversal_of_saved_trees(
    spark, settings, small_fleet, report, tmp_path
):
    for name in ("trip", "drive", "accel"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_fleet}/{name}.parquet")
    (tmp_path / "saved_models.parquet").symlink_to(
        get_model_store(spark, settings, "aggressiveness").path
    )
    scoring_settings = replace(settings, data_dir=small_fleet)
    scores_df = scoring.score_trips(spark, scoring_settings)
    sql = f"SELECT vehicle_id, trip_id, rate_10, prediction FROM ({scoring_sql.add_predictions_sql(scoring_sql.RATED_TRIPS)})"
    assert_matches_sql(scores_df, sql, tmp_path)

    vehicle_id, trip_id, *_ = collect_sorted_rows(scores_df)[-1]
    single_trip_df = scoring.score_trips(
        spark, scoring_settings, vehicle_id=vehicle_id, trip_id=trip_id
    )
    assert collect_sorted_rows(single_trip_df) == [
        row
        for row in collect_sorted_rows(scores_df)
        if row[:2] == (vehicle_id, trip_id)
    ]
    assert get_model_store(spark, settings, "aggressiveness").table().count() == 1


def test_scoring_trains_first_if_no_model_is_saved(spark, odd_fleet, tmp_path):
    untrained_settings = Settings(
        odd_fleet, output_dir=str(tmp_path), boosting=Boosting(rounds=5)
    )
    scores_pdf = scoring.score_trips(spark, untrained_settings).toPandas()
    assert np.isfinite(scores_pdf.prediction).all() and scores_pdf.rate_10.isna().any()
    assert not get_model_store(spark, untrained_settings, "aggressiveness").is_empty()


def test_learning_curve_decreases_to_reported_rmse(report, result_of):
    curve_pdf = result_of(training.learning_curve).toPandas().sort_values("round_no")
    assert set(curve_pdf.split) == {"train", "valid"}
    for split, split_pdf in curve_pdf.groupby("split"):
        assert list(split_pdf.round_no) == list(range(1, 1001)) and set(
            split_pdf.n_rows
        ) == {report[split]["n_rows"]}
        assert split_pdf.rmse.iloc[-1] == pytest.approx(report[split]["rmse"], rel=1e-9)
    assert (np.diff(curve_pdf[curve_pdf.split == "train"].rmse.iloc[49::50]) < 0).all()


def test_brake_rate_has_highest_feature_importance(report, result_of):
    ranking_pdf = result_of(training.feature_importance).toPandas().sort_values("place")
    assert list(ranking_pdf.place) == list(range(1, 11)) and set(
        ranking_pdf.feature
    ) == set(FEATURES)
    assert (
        ranking_pdf.feature.iloc[0] == BRAKES_10 and ranking_pdf.importance.iloc[0] > 0
    )
    assert ranking_pdf.importance.is_monotonic_decreasing
    assert list(ranking_pdf.base_rmse) == pytest.approx([report["test"]["rmse"]] * 10)
    assert set(ranking_pdf.n_rows) == {report["test"]["n_rows"]}


@pytest.mark.parametrize(
    ("errors", "expected"),
    [([3, 2, 1], (3, None)), ([3, 2, 2, 2, 1], (2, 4)), ([3, 4, 2, 5], (3, None))],
)
def test_early_stopping_patience_counts_from_first_best_round(errors, expected):
    assert find_early_stopping_round(errors, 2) == expected


def test_early_stopping_saves_best_model(spark, settings, result_of):
    curve_pdf = (
        result_of(experiments.early_stopping)
        .toPandas()
        .set_index("round_no")
        .sort_index()
    )
    best_round = curve_pdf.valid_rmse.idxmin()
    assert list(curve_pdf.index) == list(range(1, best_round + 11)) and list(
        curve_pdf.index[curve_pdf.is_best]
    ) == [best_round]
    full_model = get_model_store(spark, settings, "aggressiveness").load()
    assert (
        get_model_store(spark, settings, "stopped_early").load().trees
        == full_model.trees[:best_round]
    )


def test_early_stopping_returns_empty_curve_for_empty_input(spark, tmp_path):
    assert experiments.early_stopping(spark, write_fleet(tmp_path)).isEmpty()


def test_sensor_only_rmse_is_between_full_model_and_baseline(
    spark, settings, report, result_of
):
    comparison_df = result_of(experiments.train_without_leak)
    rows = {
        (row["feature_set"], row["split"]): row for row in collect_dicts(comparison_df)
    }
    full_metrics = rows["all", "test"]
    sensor_metrics = rows["sensors", "test"]
    assert len(rows) == 6 and (
        full_metrics["n_features"],
        sensor_metrics["n_features"],
    ) == (10, 9)
    assert full_metrics["rmse"] == pytest.approx(report["test"]["rmse"], rel=1e-9)
    assert (
        full_metrics["rmse"] < sensor_metrics["rmse"] < sensor_metrics["baseline_rmse"]
    )
    assert (
        get_model_store(spark, settings, "sensors_only").load().features
        == SENSOR_FEATURES
    )


def test_band_model_beats_majority_class_baseline(settings, result_of):
    predictions_pdf = result_of(experiments.train_band_model).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert (
        test_pdf.band == test_pdf.predicted_band
    ).mean() >= test_pdf.band.value_counts(normalize=True).max() + 0.1
    saved_model = PipelineModel.load(f"{settings.output_dir}/models/bands")
    assert (
        set(predictions_pdf.predicted_band)
        == set(saved_model.stages[-1].getLabels())
        == {"low", "mid", "high"}
    )


def test_model_generalises_to_unseen_vehicles(spark, settings, report, result_of):
    predictions_pdf = result_of(experiments.cross_validate_by_vehicle).toPandas()
    assert len(predictions_pdf) == sum(split["n_rows"] for split in report.values())
    assert (
        predictions_pdf.label.corr(predictions_pdf.prediction) >= 0.75
        and predictions_pdf.groupby("vehicle_id").fold.nunique().max() == 1
    )
    assert np.ptp(predictions_pdf.groupby("fold").vehicle_id.nunique()) <= 1
    metrics = collect_sorted_rows(
        spark.read.parquet(f"{settings.output_dir}/cross_validation/metrics")
    )
    assert [row[-1] for row in metrics] == pytest.approx(
        [compute_rmse(fold_pdf) for _, fold_pdf in predictions_pdf.groupby("fold")]
    )


def test_out_of_fold_predictions_train_on_other_folds_only(spark):
    df = spark.range(2).selectExpr(
        "id AS vehicle_id", "'a' AS trip_id", "1D AS x", "id * 10D AS label"
    )
    scored_df = out_of_fold_predictions(df, ["x"], Boosting(rounds=1, max_depth=1), 5)
    assert collect_sorted_rows(scored_df.select("label", "prediction")) == [
        (0, 10),
        (10, 0),
    ]
    assert (
        out_of_fold_predictions(df.limit(1), ["x"], Boosting(), 5).first().prediction
        is None
    )


def test_tuning_tests_and_saves_only_best_model(spark, settings, report, result_of):
    grid = collect_dicts(result_of(experiments.tune_model))
    best_trial = min(grid, key=lambda row: row["valid_rmse"])
    assert Counter((row["is_best"], row["test_rmse"] is None) for row in grid) == {
        (True, False): 1,
        (False, True): 5,
    }
    assert (
        best_trial["is_best"]
        and best_trial["test_rmse"] <= 0.65 * report["test"]["baseline_rmse"]
    )
    assert (best_trial["n_train"], best_trial["n_valid"]) == (
        report["train"]["n_rows"],
        report["valid"]["n_rows"],
    )
    notes = json.loads(
        spark.read.parquet(get_model_store(spark, settings, "tuned").path).first().notes
    )
    assert (notes["max_depth"], notes["learning_rate"]) == (
        best_trial["max_depth"],
        best_trial["learning_rate"],
    )


def test_monthly_backtest_uses_expanding_window(report, result_of):
    *_, february, march = collect_dicts(
        result_of(experiments.monthly_backtest).orderBy("trip_month")
    )
    assert (
        march["trip_month"] == date(2024, 3, 1)
        and march["n_train"] == february["n_train"] + february["n_test"]
    )
    assert march["n_train"] + march["n_test"] == sum(
        split["n_rows"] for split in report.values()
    )
    assert march["rmse"] <= 0.7 * march["baseline_rmse"]


def test_continued_training_appends_trees_without_modifying_current_model(
    spark, settings, report, result_of
):
    predictions_by_split = dict(
        list(result_of(experiments.continue_training).toPandas().groupby("split"))
    )
    assert compute_rmse(
        predictions_by_split["train"], "prediction_after"
    ) < compute_rmse(predictions_by_split["train"], "prediction_before")
    assert (
        compute_rmse(predictions_by_split["test"], "prediction_after")
        <= 0.65 * report["test"]["baseline_rmse"]
    )
    for metrics_before in collect_dicts(steps.evaluation_report(spark, settings)):
        assert metrics_before["rmse"] == pytest.approx(
            compute_rmse(
                predictions_by_split[metrics_before["split"]], "prediction_before"
            )
        )

    workspace = Workspace(spark, settings)
    registry_df = get_model_store(spark, settings, "extended").table()
    extended_model = next(iter_models(registry_df))
    current_model = fleet.load_registered_model(workspace)
    assert (
        extended_model.version == current_model.version + 1
        and extended_model.trees[:-50] == current_model.trees
    )
    assert_same_rows(
        registry_df.where(f"model_version <= {current_model.version}"),
        workspace.table("saved_models"),
    )
