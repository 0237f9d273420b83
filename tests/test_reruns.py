"""Tests that a rerun in the same output directory matches a fresh run, even after inputs or settings change."""

from dataclasses import replace
from datetime import datetime

import pytest

from tests.odd_fleet import make_constant_model, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_sorted_rows,
    write_fleet,
    write_source,
)
from tripgauge import Boosting, Settings
from tripgauge.models.registry import ModelError, ModelStore
from tripgauge.plans import steps, training, upkeep, upkeep_sql
from tripgauge.plans.requests_sql import REQUEST_RECORDS
from tripgauge.plans.scoring_sql import add_rates_sql, add_predictions_sql
from tripgauge.streaming import release

EVALUATION_JOBS = [
    training.learning_curve,
    training.split_predictions,
    training.feature_importance,
    steps.train_gbt,
]


@pytest.fixture
def settings(odd_fleet, tmp_path):
    return Settings(
        odd_fleet,
        output_dir=str(tmp_path / "out"),
        boosting=Boosting(rounds=3, learning_rate=0.5),
    )


@pytest.mark.parametrize("job", EVALUATION_JOBS, ids=lambda job: job.__name__)
def test_evaluation_reuses_model_only_if_data_and_settings_match(
    spark, settings, small_fleet, monkeypatch, job
):
    expected = job(spark, settings).toArrow()
    for other_settings in (
        replace(settings, data_dir=small_fleet),
        replace(settings, boosting=Boosting(rounds=1)),
    ):
        training.train_model(spark, other_settings)
        assert_same_rows(job(spark, settings), expected)
    monkeypatch.setattr(training, "fit", None)
    assert_same_rows(job(spark, settings), expected)


@pytest.mark.parametrize(
    "job",
    [training.train_model, training.promote_model, *EVALUATION_JOBS],
    ids=lambda job: job.__name__,
)
def test_empty_training_set_returns_no_rows_and_saves_no_model(
    spark, settings, empty_fleet, tmp_path, job
):
    assert job(spark, replace(settings, data_dir=empty_fleet)).collect() == []
    assert not [*tmp_path.glob("out/models"), *tmp_path.glob("out/promotion/registry")]


def test_refreshed_scores_reflect_model_sample_and_count_changes(
    spark, settings, tmp_path
):
    tables = generate_edge_case_tables()
    settings = replace(settings, data_dir=write_fleet(tmp_path / "in", **tables))
    upkeep.refresh_scores(spark, settings)
    changes = {
        "saved_models": [make_constant_model(9, 70.0)],
        "trip": tables["trip"][::3],
        "accel": tables["accel"][::2],
    }
    for name, rows in changes.items():
        write_source(tmp_path / f"in/{name}.parquet", name, rows)
        assert_matches_sql(
            upkeep.refresh_scores(spark, settings),
            upkeep_sql.REFRESHED_SCORES,
            settings.data_dir,
        )


def get_decision(df):
    (decision,) = collect_sorted_rows(
        df.select(
            "current_rmse", "candidate_rmse", "promoted", "serving_version"
        ).distinct()
    )
    return decision


def test_better_model_is_promoted_once(spark, settings):
    result_df = training.promote_model(spark, settings)
    rmse_exprs = [
        f"sqrt(avg(pow(label - {name}_prediction, 2)))"
        for name in ("current", "candidate")
    ]
    current_rmse, candidate_rmse = (
        result_df.filter("split = 'test'").selectExpr(*rmse_exprs).first()
    )
    assert candidate_rmse < current_rmse and get_decision(result_df) == pytest.approx(
        (current_rmse, candidate_rmse, True, 6)
    )
    assert get_decision(training.promote_model(spark, settings)) == pytest.approx(
        (candidate_rmse, candidate_rmse, False, 6)
    )
    registry_df = ModelStore(spark, f"{settings.output_dir}/promotion/registry").table()
    assert collect_sorted_rows(registry_df.select("model_version")) == [
        (1,),
        (2,),
        (5,),
        (6,),
    ]
    assert spark.read.parquet(f"{settings.output_dir}/promotion/decisions").count() == 2


def test_first_model_is_promoted_when_registry_is_empty(spark, settings, tmp_path):
    fleet_without_models = write_fleet(
        tmp_path / "in", **generate_edge_case_tables() | {"saved_models": []}
    )
    result_df = training.promote_model(
        spark, replace(settings, data_dir=fleet_without_models)
    )
    assert result_df.filter("current_prediction IS NOT NULL").isEmpty()
    assert (
        get_decision(result_df)[::2] == (None, True)
        and get_decision(result_df)[-1] == 1
    )


def test_requests_use_release_active_on_arrival_and_rerun_adds_release(
    spark, settings, small_fleet, tmp_path
):
    settings = replace(settings, data_dir=small_fleet)
    february, march = release.RELEASE_TIMES
    release.successive_releases(spark, settings, times=[datetime(1999, 1, 1), february])
    scores_df = release.successive_releases(spark, settings)

    (tmp_path / "scoring_requests.parquet").symlink_to(
        settings.source_path("scoring_requests")
    )
    (tmp_path / "saved_models.parquet").symlink_to(
        tmp_path / "out/successive_releases/registry"
    )
    expected_sql = f"""
    SELECT request_id, record_no, model_version, prediction
    FROM ({add_predictions_sql(add_rates_sql(REQUEST_RECORDS), "FROM saved_models WHERE model_version >= 3")})
    JOIN (SELECT DISTINCT request_id, received_at FROM scoring_requests) USING (request_id)
    WHERE model_version = 3 + (received_at >= '{february}')::INT + (received_at >= '{march}')::INT
    """
    assert_matches_sql(scores_df.drop("n_train"), expected_sql, tmp_path)

    tables = {
        name: collect_dicts(spark.read.parquet(settings.source_path(name)))
        for name in ("trip", "drive", "accel")
    }
    for name in ("trip", "drive"):
        tables[name] = [
            row
            for row in tables[name]
            if (row["received_at"] or datetime.min) < february
        ]
    january_metrics_df = training.train_model(
        spark, replace(settings, data_dir=write_fleet(tmp_path / "january", **tables))
    )
    train_sizes = dict(
        collect_sorted_rows(scores_df.select("model_version", "n_train").distinct())
    )
    assert (
        train_sizes[3] is None
        and train_sizes[5]
        > train_sizes[4]
        == january_metrics_df.filter("split = 'train'").first().n_rows
    )
    with pytest.raises(ModelError, match="can't follow"):
        release.successive_releases(spark, settings, times=[datetime(2024, 2, 15)])
