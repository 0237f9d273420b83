"""Tests for settings, source schema validation, the checkpoint directory and the CLI."""

import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import collect_sorted_rows
from tripgauge import Boosting, Settings, cli, load_settings
from tripgauge.columns import BRAKE_COUNTS, BRAKES_3, BRAKES_10
from tripgauge.plans.quality import source_profile
from tripgauge.plans.trips import load_trips
from tripgauge.settings import SettingsError
from tripgauge.sources.storage import require_shared_path, get_checkpoint_root
from tripgauge.sources.tables import SchemaError, read_source


def stored(spark, base_dir, columns):
    spark.sql(f"SELECT {columns}").write.parquet(str(base_dir / "table"))
    return str(base_dir / "table")


def test_source_paths_resolve_against_data_dir_unless_absolute():
    settings = Settings(
        "hdfs://cluster/fleet",
        sources={"drive": "/other/engine", "accel": "file:/counts.csv"},
    )
    paths = [settings.source_path(name) for name in ("trip", "drive", "accel")]
    assert paths == [
        "hdfs://cluster/fleet/trip.parquet",
        "/other/engine",
        "file:/counts.csv",
    ]


def test_default_environment_uses_production_hyperparameters():
    assert load_settings().boosting == Boosting(1000, 0.01, 3, 16, 0.75, 0.8076, 3451)


@pytest.mark.parametrize(
    "text",
    ["", "data_dir: a\ncolour: red", "data_dir: a\nboosting: {learning_rate: 0}"],
)
def test_invalid_settings_are_rejected(tmp_path, text):
    (tmp_path / "wrong.yaml").write_text(text)
    with pytest.raises(SettingsError):
        load_settings(str(tmp_path / "wrong.yaml"))


def test_unknown_environment_is_rejected(spark):
    with pytest.raises(SettingsError, match="staging"):
        load_trips(spark, environment="staging")


def test_environment_configures_source_and_output_paths(spark, small_fleet, tmp_path):
    (tmp_path / "site.yaml").write_text(
        f"data_dir: {small_fleet}\noutput_dir: {tmp_path}/out"
    )
    trips_df = load_trips(spark, environment=str(tmp_path / "site.yaml"))
    assert (
        0 < trips_df.count() == spark.read.parquet(str(tmp_path / "out/trips")).count()
    )


def test_schema_error_reports_missing_column(spark, tmp_path):
    with pytest.raises(SchemaError, match="'trip'.* lacks the column.* velocity"):
        read_source(
            spark,
            "trip",
            stored(spark, tmp_path, "1L AS vehicle_id"),
            ["vehicle_id", "velocity"],
        )


def test_schema_error_reports_type_mismatch(spark, tmp_path):
    with pytest.raises(SchemaError, match="velocity as string, not as double"):
        read_source(
            spark, "trip", stored(spark, tmp_path, "'fast' AS velocity"), ["velocity"]
        )


def test_read_source_casts_narrow_numerics_zoned_timestamps_and_epoch_seconds(
    spark, tmp_path
):
    columns = "1 vehicle_id, 'a' trip_id, 86400 datetime, 5S velocity, timestamp'2024-03-10 02:30:00Z' received_at"
    rows = collect_sorted_rows(
        read_source(spark, "trip", stored(spark, tmp_path, columns))
    )
    assert rows == [(1, "a", datetime(1970, 1, 2), 5.0, datetime(2024, 3, 10, 2, 30))]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    csv_dir = tmp_path / "counts.csv"
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text(f"trip_id,{BRAKES_10},{BRAKES_3}\na,1,2")
    (csv_dir / "2.csv").write_text(f"trip_id,{BRAKES_3},{BRAKES_10}\nb,2,1")
    with pytest.raises(Exception, match="header"):
        read_source(spark, "accel", str(csv_dir), ["trip_id", *BRAKE_COUNTS]).collect()


def test_sources_are_registered_as_views_and_weather_is_optional(
    spark, small_fleet, tmp_path
):
    session = spark.newSession()
    source_profile(session, small_fleet)
    assert {table.name for table in session.catalog.listTables()} == {
        "trip",
        "drive",
        "accel",
    }
    source_profile(
        session,
        Settings(
            small_fleet, sources={"weather": stored(spark, tmp_path, "'rain' AS sky")}
        ),
    )
    assert session.table("weather").first().sky == "rain"


def test_checkpoint_root_uses_configured_directory(spark):
    assert get_checkpoint_root(spark).startswith(
        "file:" + spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_cluster_rejects_local_output_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    require_shared_path(spark, "file:///mnt/shared")
    with pytest.raises(SettingsError, match="local folder"):
        require_shared_path(spark, "output")


def test_cli_passes_typed_options(spark, odd_fleet, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    path_args = [
        "--data-dir",
        odd_fleet,
        "--output-dir",
        str(tmp_path),
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(["score_one_trip", *path_args, "--vehicle-id", "1", "--trip-id", "huge"])
    assert {
        row[:2]
        for row in collect_sorted_rows(spark.read.parquet(str(tmp_path / "result")))
    } == {(1, "huge")}


def test_cli_parses_lists_and_dates():
    parse = cli.build_parser().parse_args
    assert parse(["tune_model", "--depths", "2", "4"]).depths == [2, 4]
    assert (
        parse(["refresh_trip_table", "--through", "2024-02-01"]).through
        == datetime(2024, 2, 1).date()
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert set(cli.discover_jobs()) <= set(re.findall(r"`(\w+)`", readme))
