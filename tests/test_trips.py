"""Tests for the trip table and its labels, using a dataset small enough to verify by hand."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.odd_fleet import make_constant_model
from tests.support import assert_same_rows, collect_sorted_rows, write_fleet
from tripgauge import Settings, cli
from tripgauge.columns import BRAKES_3, BRAKES_10
from tripgauge.plans.labels import label_trips
from tripgauge.plans.quality import trip_outcomes
from tripgauge.plans.scoring import score_one_trip
from tripgauge.plans.spot_checks import filter_first_trip, score_first_trip
from tripgauge.plans.trips import (
    derive_event_counts,
    load_trips,
    load_vehicle_trips,
    time_weighted_speed,
)
from tripgauge.sources.tables import read_source

# Vehicle ID, trip ID, time, speed, and the number of engine samples with the same join key.
SAMPLES = [
    (1, "a", "08:00", 0, 1),
    (1, "a", "08:15", 60, 1),
    (1, "a", "08:30", 30, 1),
    (1, "a", "08:45", 200, 0),
    (1, "b", "09:00", 10, 2),
    (1, "b", "11:00", 40, 1),
    (2, "c", "10:00", 0, 1),
    (2, "c", "10:10", 0, 1),
    (2, "d", "12:00", 50, 1),
    (3, "e", "13:00", 20, 1),
    (3, "e", "14:00", None, 1),
    (3, "f", "15:00", 35, 1),
]
COUNTS = {"a": (1, 4), "b": (4, 2), "c": (0, 0), "d": (1, 0), "e": (0, 3), "z": (9, 9)}


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    speed_rows, engine_rows = [], []
    for vehicle_id, trip_id, time, velocity, n_engine_samples in SAMPLES:
        keys = {
            "vehicle_id": vehicle_id,
            "trip_id": trip_id,
            "datetime": datetime.fromisoformat(f"2024-01-01 {time}"),
        }
        speed_rows.append({**keys, "velocity": velocity})
        engine_rows += [{**keys, "rpm": 900}] * n_engine_samples
    counts = [
        {"trip_id": trip_id, BRAKES_10: brakes_10, BRAKES_3: brakes_3}
        for trip_id, (brakes_10, brakes_3) in COUNTS.items()
    ]
    data_dir = tmp_path_factory.mktemp("by_hand")
    return write_fleet(
        data_dir,
        trip=speed_rows,
        drive=engine_rows,
        accel=counts,
        saved_models=[make_constant_model(4, 90.0)],
    )


def test_speed_aggregates_exclude_unmatched_samples_and_include_duplicates(
    spark, fleet
):
    speeds_df = load_trips(spark, fleet).select(
        "trip_id", "max_velocity", "avg_velocity"
    )
    assert collect_sorted_rows(speeds_df) == [
        ("a", 60, 30),
        ("b", 40, 20),
        ("d", 50, 50),
        ("e", 20, 20),
    ]


def test_labels_break_ties_by_id_and_are_null_for_zero_duration_trips(spark, fleet):
    assert collect_sorted_rows(label_trips(spark, fleet)) == [
        (1, "a", 0.5, 2, 8, 2, 3, 5),
        (1, "b", 2, 2, 1, 3, 1, 4),
        (2, "d", 0, None, None, None, None, None),
        (3, "e", 1, 0, 3, 1, 2, 3),
    ]


def test_trip_outcomes_report_drop_reason(spark, fleet):
    dropped_df = (
        trip_outcomes(spark, fleet)
        .filter("n_table_rows = 0")
        .select("trip_id", "outcome")
    )
    assert collect_sorted_rows(dropped_df) == [("c", "not_moving"), ("f", "no_counts")]


FILTERS = [
    ({}, "abde"),
    ({"vehicle_id": 1}, "ab"),
    ({"vehicle_id": 2}, "d"),
    ({"trip_id": "e"}, "e"),
    ({"trip_id": "A"}, ""),
    ({"vehicle_id": 1, "trip_id": "b"}, "b"),
    ({"vehicle_id": 1, "trip_id": "e"}, ""),
    ({"vehicle_id": 1, "trip_id": "a' OR '1'='1"}, ""),
]


@pytest.mark.parametrize(("filters", "expected"), FILTERS)
def test_filters_are_optional_and_treated_as_literals(
    spark, fleet, tmp_path, monkeypatch, filters, expected
):
    assert (
        "".join(
            row[1]
            for row in collect_sorted_rows(load_vehicle_trips(spark, fleet, **filters))
        )
        == expected
    )
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    options = {
        **filters,
        "data_dir": fleet,
        "output_dir": tmp_path,
        "save": tmp_path / "scores",
    }
    cli.main(
        [
            "score_one_trip",
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )
    assert (
        "".join(
            row[1]
            for row in collect_sorted_rows(spark.read.parquet(str(options["save"])))
        )
        == expected
    )


def test_spot_checks_return_no_rows_when_no_id_is_found(spark, fleet, empty_fleet):
    no_counts_settings = Settings(
        fleet, sources={"accel": f"{empty_fleet}/accel.parquet"}
    )
    assert (
        filter_first_trip(spark, no_counts_settings).isEmpty()
        and score_first_trip(spark, no_counts_settings).isEmpty()
    )


@pytest.mark.parametrize(
    ("trip_id", "expected"), [("d", [(2, "d", 4, 90.0)]), ("c", [])]
)
def test_single_trip_is_scored_only_if_in_trip_table(spark, fleet, trip_id, expected):
    assert (
        collect_sorted_rows(score_one_trip(spark, fleet, vehicle_id=2, trip_id=trip_id))
        == expected
    )


def test_loading_one_vehicle_does_not_overwrite_full_trip_table(spark, fleet, tmp_path):
    settings = Settings(fleet, output_dir=str(tmp_path))
    load_trips(spark, settings)
    assert load_trips(spark, settings, vehicle_id=3).count() == 1
    assert spark.read.parquet(str(tmp_path / "trips")).count() == 4


def test_reads_counts_from_csv_in_any_column_order(spark, fleet, tmp_path):
    lines = [
        f"note,{BRAKES_3},trip_id,{BRAKES_10}",
        *[
            f'"x, y",{brakes_3},{trip_id},{brakes_10}'
            for trip_id, (brakes_10, brakes_3) in COUNTS.items()
        ],
    ]
    Path(tmp_path, "counts.csv").write_text("\n".join(lines))
    csv_trips_df = load_trips(
        spark, Settings(fleet, sources={"accel": str(tmp_path / "counts.csv")})
    )
    assert_same_rows(csv_trips_df, load_trips(spark, fleet))


@pytest.fixture
def one_drive(tmp_path):
    """Return settings for a single trip with two accelerating intervals, a gap, then two braking intervals."""
    speed_samples = [
        ("00:00", 0),
        ("00:02", 20),
        ("00:12", 50),
        ("05:00", 60),
        ("05:01", 50),
        ("05:11", 40),
        ("05:12", -1),
    ]
    keys = {"vehicle_id": 1, "trip_id": ' "a", b'}
    rows = [
        {
            **keys,
            "datetime": datetime.fromisoformat(f"2024-01-01 08:{offset}"),
            "velocity": velocity,
        }
        for offset, velocity in speed_samples
    ]
    return Settings(
        write_fleet(tmp_path / "in", trip=rows * 2), output_dir=str(tmp_path / "out")
    )


def test_derived_counts_round_trip_through_csv(spark, one_drive):
    counts_df = derive_event_counts(spark, one_drive)
    assert collect_sorted_rows(counts_df) == [(1, ' "a", b', 1, 1, 1, 11, 1, 1, 2, 12)]
    assert_same_rows(
        read_source(spark, "accel", f"{one_drive.output_dir}/event_counts.csv"),
        counts_df.drop("vehicle_id"),
    )


def test_distance_excludes_gaps(spark, one_drive):
    [(_, _, *metrics)] = collect_sorted_rows(time_weighted_speed(spark, one_drive))
    assert metrics == pytest.approx([23 / 3600, 875 / 3600, 875 / 23, 220 / 6])
