"""What a small delivery makes the incremental jobs read stays about level while their history grows tenfold."""

import hashlib
from datetime import datetime, timedelta

import pytest

from tests.odd_fleet import make_constant_model
from tests.support import (
    make_two_sample_trips,
    collect_sorted_rows,
    task_metrics,
    write_source,
)
from tripgauge import Settings
from tripgauge.plans.upkeep import refresh_trip_table
from tripgauge.sources import tiers
from tripgauge.sources.tables import create_small_dataframe
from tripgauge.streaming.telemetry import stream_trip_scores

START, TRIPS_PER_DAY = datetime(2024, 1, 1), 1000


def trip_id(number):
    return hashlib.md5(str(number).encode()).hexdigest()


def write_trip_batch(folder, name, numbers, received_at):
    days = [START + timedelta(days=number // TRIPS_PER_DAY) for number in numbers]
    driven = [
        (1, trip_id(number), day, timedelta(hours=1), (10, 20), (5, 5))
        for number, day in zip(numbers, days)
    ]
    for source, rows in make_two_sample_trips(*driven).items():
        stamped = [row | {"received_at": received_at} for row in rows]
        write_source(folder / f"{source}.parquet/{name}.parquet", source, stamped)


@pytest.mark.parametrize(
    "job", [refresh_trip_table, stream_trip_scores], ids=lambda job: job.__name__
)
def test_late_samples_of_a_few_trips_do_not_cost_the_history(spark, tmp_path, job):
    def records_read(n_days):
        folder = tmp_path / str(n_days)
        numbers = range(n_days * TRIPS_PER_DAY)
        write_source(
            folder / "accel.parquet",
            "accel",
            [{"trip_id": trip_id(number)} for number in numbers],
        )
        write_source(
            folder / "saved_models.parquet",
            "saved_models",
            [make_constant_model(1, 90.0)],
        )
        inboxes = {name: f"{name}.parquet" for name in ("trip", "drive")}
        settings = Settings(
            str(folder), inboxes=inboxes, output_dir=str(folder / "out")
        )
        write_trip_batch(folder, "history", numbers, datetime(2024, 1, 31))
        job(spark, settings)
        write_trip_batch(folder, "late", [1, 2, 3], datetime(2024, 2, 2))
        with task_metrics(spark, folder) as tasks:
            table = job(spark, settings)
        assert table.count() == len(numbers)
        return sum(task["Input Metrics"]["Records Read"] for task in tasks)

    assert 0 < records_read(30) < 1.5 * records_read(3)


def test_merged_runs_hold_every_batch_once_and_are_few(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tiers, "RUNS_PER_MERGE", 2)
    batches = [
        create_small_dataframe(
            spark, [("a", n % 2, n)] * (n != 2), "trip_id string, day int, n int"
        )
        for n in range(7)
    ]
    table = tiers.TieredTable(spark, str(tmp_path), batches[0].schema, divided_by="day")
    for number in (0, 1, 2, 3, 3, 4, 5, 6):
        table.write(batches[number], number)
    assert collect_sorted_rows(table.read(7).select("n")) == [
        (0,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(table.read(5, ["1"]).select("n")) == [(1,), (3,)]
    assert (
        len(table.read(4, ["1"]).inputFiles()) == 1
        and table.read(0).isEmpty()
        and table.read(7, []).isEmpty()
    )
