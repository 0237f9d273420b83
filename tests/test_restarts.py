"""Tests that stateful jobs produce the same rows when interrupted and restarted."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_fleet import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_fleet,
)
from tripgauge import Boosting, Settings
from tripgauge.columns import BRAKES_3, BRAKES_10, SAMPLE_KEYS
from tripgauge.plans import (
    counts,
    counts_sql,
    quality,
    requests_sql,
    trips_sql,
    upkeep,
    upkeep_sql,
)
from tripgauge.settings import SettingsError
from tripgauge.sources import batches
from tripgauge.sources.batches import AppendTable, UpsertTable
from tripgauge.sources.tables import create_small_dataframe
from tripgauge.streaming import release, serving, serving_sql, telemetry, telemetry_sql


@contextmanager
def stopped_while_writing(table, batch):
    """Simulate a job failure after a batch's rows are written but before the batch is committed."""
    original_write = AppendTable.write

    def write_and_fail(self, df, batch_id):
        original_write(self, df, batch_id)
        if self.path.endswith(table) and batch_id == batch:
            Path(self.path, f"batch={batch_id}", "_SUCCESS").unlink()
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(AppendTable, "write", write_and_fail)
        yield


@pytest.fixture
def settings(odd_fleet, tmp_path):
    return Settings(odd_fleet, output_dir=str(tmp_path), boosting=Boosting(rounds=5))


def read_output(spark, settings, name):
    return spark.read.parquet(f"{settings.output_dir}/{name}").drop("batch")


INTERRUPTION_CASES = [
    (counts.merge_count_files, "files_done", 2, counts_sql.MERGED_COUNTS),
    (upkeep.refresh_trip_table, "trips", 202402, upkeep_sql.REFRESHED_TRIPS),
    (upkeep.refresh_scores, "scores", 1, upkeep_sql.REFRESHED_SCORES),
    (serving.stream_request_stats, "hours", 1, serving_sql.HOURLY_REQUESTS),
    (serving.stream_vehicle_scores, "profiles", 1, serving_sql.VEHICLE_PROFILES),
    (telemetry.stream_trip_scores, "scores", 1, telemetry_sql.RUNNING_SCORES),
    (telemetry.stream_late_samples, "hours", 1, telemetry_sql.HOURLY_DELAYS),
]


@pytest.mark.parametrize(
    ("job", "table", "batch", "sql"),
    INTERRUPTION_CASES,
    ids=[case[0].__name__ for case in INTERRUPTION_CASES],
)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    spark, settings, job, table, batch, sql
):
    with stopped_while_writing(table, batch):
        job(spark, settings)
    assert_matches_sql(job(spark, settings), sql, settings.data_dir)


def test_serving_resumes_and_processes_each_request_exactly_once(spark, settings):
    with stopped_while_writing("replies", 1):
        serving.score_stream(spark, settings)
    assert_matches_sql(
        serving.score_stream(spark, settings),
        serving_sql.RECORD_SCORES,
        settings.data_dir,
    )
    accepted_sql = (
        f"SELECT * EXCLUDE (accepted) FROM ({requests_sql.REPLIES}) WHERE accepted"
    )
    assert_matches_sql(
        read_output(spark, settings, "served/replies"), accepted_sql, settings.data_dir
    )
    assert_matches_sql(
        read_output(spark, settings, "served/quarantine"),
        requests_sql.REJECTED_REQUESTS,
        settings.data_dir,
    )


def test_stream_join_resumes_and_quarantines_all_late_samples(spark, settings):
    with stopped_while_writing("late", 2):
        telemetry.stream_join_telemetry(spark, settings)
    assert_matches_sql(
        telemetry.stream_join_telemetry(spark, settings),
        telemetry_sql.ON_TIME_PAIRS,
        settings.data_dir,
    )
    for name in ("trip", "drive"):
        expected = run_sql(
            f"FROM {name} WHERE (received_at <= datetime + INTERVAL 24 HOUR) IS NOT true",
            settings.data_dir,
        )
        late_df = read_output(spark, settings, "paired_samples/late").filter(
            f"source_name = '{name}'"
        )
        assert_same_rows(late_df.select(*expected.column_names), expected)


def test_release_resumes_serving_without_retraining(
    spark, settings, monkeypatch, tmp_path
):
    with stopped_while_writing("scores", 1):
        release.train_register_serve(spark, settings)
    monkeypatch.setattr(release, "fit_and_report", None)
    scores_df = release.train_register_serve(spark, settings)

    assert collect_sorted_rows(
        read_output(spark, settings, "releases/6/registry").select("model_version")
    ) == [(1,), (2,), (5,), (6,)]
    assert (
        read_output(spark, settings, "releases/6/metrics")
        .filter("split = 'test' AND rmse > 0")
        .count()
        == 1
    )
    (tmp_path / "scoring_requests.parquet").symlink_to(
        settings.source_path("scoring_requests")
    )
    (tmp_path / "saved_models.parquet").symlink_to(tmp_path / "releases/6/registry")
    assert_matches_sql(
        scores_df,
        f"SELECT * EXCLUDE (vehicle_id, trip_id) FROM ({serving_sql.RECORD_SCORES})",
        tmp_path,
    )


def test_trip_table_refresh_respects_cutoff_and_is_idempotent(
    spark, settings, tmp_path
):
    delivered_ctes = ", ".join(
        f"{name} AS (FROM main.{name} WHERE received_at IS NULL OR received_at < '2024-02-01')"
        for name in ("trip", "drive")
    )
    january_df = upkeep.refresh_trip_table(spark, settings, through=date(2024, 1, 31))
    assert_matches_sql(
        january_df.drop("last_delivery"),
        f"WITH {delivered_ctes} {trips_sql.TRIP_TABLE}",
        settings.data_dir,
    )
    files_before = set(tmp_path.rglob("*"))
    upkeep.refresh_trip_table(spark, settings, through=date(2024, 1, 31))
    assert set(tmp_path.rglob("*")) == files_before


def test_trip_table_refresh_reprocesses_month_with_new_rows(spark, settings, tmp_path):
    tables = generate_edge_case_tables()
    for name in ("trip", "drive"):
        tables[name] = [
            row
            for row in tables[name]
            if (row["received_at"] or datetime.min) < datetime(2024, 1, 20)
        ]
    upkeep.refresh_trip_table(
        spark, replace(settings, data_dir=write_fleet(tmp_path / "so_far", **tables))
    )
    assert_matches_sql(
        upkeep.refresh_trip_table(spark, settings),
        upkeep_sql.REFRESHED_TRIPS,
        settings.data_dir,
    )


def test_resuming_replay_raises_if_source_changed(spark, settings, empty_fleet):
    telemetry.stream_late_samples(spark, replace(settings, data_dir=empty_fleet))
    with pytest.raises(SettingsError, match="have changed"):
        telemetry.stream_late_samples(spark, settings)


def test_score_refresh_is_idempotent(spark, settings):
    upkeep.refresh_scores(spark, settings)
    assert_matches_sql(
        upkeep.refresh_scores(spark, settings),
        upkeep_sql.REFRESHED_SCORES,
        settings.data_dir,
    )
    assert read_output(spark, settings, "refreshed_scores/scores/batch=2").isEmpty()


def test_out_of_order_file_does_not_overwrite_newer_counts(spark, settings, tmp_path):
    def make_count_file(file_id, day, *lines):
        content = "\n".join([f"trip_id,{BRAKES_10},{BRAKES_3}", *lines])
        return {
            "file_id": file_id,
            "received_at": datetime(2024, 1, day),
            "content": content,
        }

    newer = make_count_file(1, 9, "a,NA,2", "a,x,2")
    older = make_count_file(2, 5, "a,7,7", "b,3,3")
    for name, files in (("first", [newer]), ("second", [newer, older])):
        data_dir = write_fleet(
            tmp_path / name,
            accel=[{"trip_id": "a", BRAKES_10: 1}] * 2,
            accel_files=files,
        )
        merged_df = counts.merge_count_files(
            spark, replace(settings, data_dir=data_dir), batches=1
        )
    assert collect_sorted_rows(merged_df) == [("a", None, 2, 1), ("b", 3, 3, 2)]
    assert collect_sorted_rows(
        read_output(spark, settings, "merged_counts/quarantine")
    ) == [(1, 3, "bad_number", "a,x,2")]


def test_compaction_is_idempotent_and_writes_sorted_files(spark, settings, tmp_path):
    upkeep.compact_telemetry(spark, settings)
    upkeep.compact_telemetry(spark, settings)
    for name in ("trip", "drive"):
        compacted_df = read_output(spark, settings, f"compacted/{name}")
        assert_matches_sql(
            compacted_df.drop("sample_date"), f"FROM {name}", settings.data_dir
        )
    for file in tmp_path.glob("compacted/*/sample_date=*/*.parquet"):
        keys = pq.ParquetFile(file).read(SAMPLE_KEYS)
        assert keys == keys.sort_by(
            [(key, "ascending") for key in SAMPLE_KEYS], null_placement="at_start"
        )


def test_validation_deduplicates_to_latest_sample_without_data_loss(spark, settings):
    quality.validate_telemetry(spark, settings)
    validated_df = read_output(spark, settings, "validated/trip")
    assert_matches_sql(
        validated_df.drop("verdict", "part"), "FROM trip", settings.data_dir
    )
    latest_sql = """
    SELECT vehicle_id, trip_id, datetime, max(received_at) AS received_at FROM trip
    WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND datetime IS NOT NULL AND (velocity < 0) IS NOT true
    GROUP BY ALL
    """
    clean_df = read_output(spark, settings, "validated/trip/part=clean")
    assert_matches_sql(
        clean_df.select(*SAMPLE_KEYS, "received_at"), latest_sql, settings.data_dir
    )


@pytest.mark.parametrize("batches_per_snapshot", [2, 32])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, tmp_path, monkeypatch, batches_per_snapshot
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", batches_per_snapshot)
    batch_keys = [["a", "a", "b", None], ["a"], [], ["b", "b", None], ["c"], ["a"]]
    batch_dfs = [
        create_small_dataframe(spark, [(key, n) for key in keys], "key string, n int")
        for n, keys in enumerate(batch_keys)
    ]
    table = UpsertTable(spark, str(tmp_path), batch_dfs[0].schema, ["key"])
    assert table.read().isEmpty()
    for batch in (0, 1, 2, 3, 4, 4, 5):
        table.write(batch_dfs[batch], batch)
    assert collect_sorted_rows(table.read()) == [
        ("a", 5),
        ("b", 3),
        ("b", 3),
        ("c", 4),
        (None, 0),
        (None, 3),
    ]
    assert collect_sorted_rows(table.read(before=2)) == [("a", 1), ("b", 0), (None, 0)]
