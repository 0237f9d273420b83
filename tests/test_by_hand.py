"""Test reports, audits and checks against hand-computed results on small fleets with nulls, duplicates and ties.

vehicle, trip   day     hours   speeds    counts         rates     buckets        label   prediction
1, a            Jan 1   1       10, 50    0, 2           0, 2      1, 2           3       4
1, b            Jan 1   2       20, 100   4, 4 (twice)   2, 2      2, 3 and 3, 4  5, 7    7
2, c            Feb 5   0.5     40, 80    1, 0           2, 0      4, 1           5       7
3, d            Feb 5   1       30, 60    null, 3        null, 3   null, 5        null    4
4, e            Feb 5   1 s     90, 10    none
"""

import json
from datetime import date, datetime, timedelta
from math import log, sqrt

import pytest

from tests.odd_fleet import make_constant_model
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_two_sample_trips,
    collect_sorted_rows,
    write_fleet,
)
from tripgauge import Settings
from tripgauge.columns import BRAKES_3, BRAKES_10
from tripgauge.operators.reports import compute_label_shifts
from tripgauge.plans import (
    audits,
    features,
    labels,
    quality,
    reports,
    requests,
    scoring,
    scoring_sql,
    trips,
)
from tripgauge.sources.tables import create_small_dataframe

JANUARY = datetime(2024, 1, 1, 8)
FEBRUARY = datetime(2024, 2, 5, 8)
HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)


def make_two_split_model():
    """Build a 51-tree model with a base score of 4.

    The first tree adds -1 if the maximum speed is below 80, else 2 if there are fewer than three brakes per hour,
    else 6. The last tree adds 1, and the others add 0.
    """

    def make_split(feature, threshold, left_child, missing_child):
        return dict(
            feature=feature,
            threshold=threshold,
            if_less=left_child,
            if_not_less=left_child + 1,
            if_missing=missing_child,
        )

    splits = {
        0: make_split("max_velocity", 80, 1, 1),
        2: make_split(BRAKES_10, 3, 3, 4),
    }
    first_tree = [
        {"tree_no": 1, "node_no": n, "weight": w, **splits.get(n, {})}
        for n, w in enumerate([0.5, -1, 1, 2, 6])
    ]
    single_leaf_trees = [
        {"tree_no": tree_no, "node_no": 0, "weight": float(tree_no == 51)}
        for tree_no in range(2, 52)
    ]
    return make_constant_model(2, 4.0, ["max_velocity", BRAKES_10, "max_iat"]) | {
        "nodes": first_tree + single_leaf_trees
    }


def make_count_rows(*rows):
    return [
        {"trip_id": trip_id, BRAKES_10: hard_brakes, BRAKES_3: mild_brakes}
        for trip_id, hard_brakes, mild_brakes in rows
    ]


def make_duplicate_deliveries(id_column, rows):
    return [
        {id_column: i, "received_at": JANUARY, **row} for i, row in enumerate(rows)
    ] * 2


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    samples = make_two_sample_trips(
        (1, "a", JANUARY, HOUR, (10, 50), (50, 40)),
        (1, "b", JANUARY, 2 * HOUR, (20, 100), (30, 30)),
        (2, "c", FEBRUARY, HOUR / 2, (40, 80), (None, None)),
        (3, "d", FEBRUARY, HOUR, (30, 60), (0, 0)),
        (4, "e", FEBRUARY, SECOND, (90, 10), (None, None)),
    )
    counts = make_count_rows(
        ("a", 0, 2), ("b", 4, 4), ("b", 4, 4), ("c", 1, 0), ("d", None, 3)
    )
    counts[3]["ft_sum_time_accel_val"] = -1
    one_hour_trip = {"min_time": 0, "max_time": 3600}
    payloads = [
        [
            one_hour_trip | {BRAKES_10: 2, BRAKES_3: 9, "max_velocity": 100},
            one_hour_trip | {BRAKES_10: 0},
            {BRAKES_10: 1},
        ],
        {
            "max_velocity": [79, 80, None, 80],
            BRAKES_10: [1, 1, 1, 0],
            "min_time": [0] * 4,
            "max_time": [3600] * 4,
        },
        {"max_velocity": [], "trip_id": []},
        {"max_velocity": [1], "trip_id": "a"},
        {"max_velocity": ["fast"]},
    ]
    calls = [(None, None), (1, None), (None, "b"), (2, "b"), (None, "B")]
    return write_fleet(
        tmp_path_factory.mktemp("by_hand"),
        **samples,
        accel=counts,
        saved_models=[make_constant_model(1, 5.0), make_two_split_model()],
        scoring_requests=make_duplicate_deliveries(
            "request_id", [{"payload": json.dumps(payload)} for payload in payloads]
        ),
        scoring_calls=make_duplicate_deliveries(
            "call_id",
            [
                {"vehicle_id": vehicle_id, "trip_id": trip_id}
                for vehicle_id, trip_id in calls
            ],
        ),
    )


EXPECTED = {
    labels.label_requests: [
        (0, 0, 2, 9, 2, 5, 7),
        (0, 1, 0, None, 1, None, None),
        (0, 2, *[None] * 5),
    ],
    labels.monthly_labels: [
        (1, "a", date(2024, 1, 1), 1, 1, 2, 3),
        (1, "b", date(2024, 1, 1), 2, 2, 4, 5),
        (1, "b", date(2024, 1, 1), 3, 3, 6, 7),
        (2, "c", date(2024, 2, 1), 1, 1, 2, 5),
        (3, "d", date(2024, 2, 1), None, 2, None, None),
    ],
    scoring.score_uncounted_trips: [(4, "e", 2, 11)],
    scoring.answer_calls: [
        (0, 5, 4, 29 / 5, 7),
        (1, 3, 4, 6, 7),
        (2, 2, 7, 7, 7),
        (3, 0, None, None, None),
        (4, 0, None, None, None),
    ],
    audits.evaluate_saved_models: [
        (1, 4, None, sqrt(8 / 4)),
        (2, 4, 6 / sqrt(8 * 6.75), sqrt(9 / 4)),
    ],
    audits.compare_model_versions: [
        (1, 3, 5, 6, 5 / 3, 2),
        (2, 1, 5, 7, 2, 2),
        (3, 1, 5, 4, 1, 1),
    ],
    audits.error_by_stratum: [
        (0, 1, 3, 3, 3, 4, 1),
        (2, 2, 5, 5, 5, 7, 2),
        (7, 1, 7, 7, 7, 7, 0),
    ],
    audits.saved_model_curve: [
        (50, 4, 21 / 4, sqrt(3 / 4)),
        (51, 4, 25 / 4, sqrt(9 / 4)),
    ],
    reports.fleet_daily_report: [
        (date(2024, 1, 1), 3, 1, 5, 8 / 5, 10 / 3, 5),
        (date(2024, 2, 5), 2, 2, 1.5, 2, 0, 5),
    ],
    reports.vehicle_scorecard: [
        (1, 3, 2, 5, 5, 6, 7, 1),
        (2, 1, 1, 0.5, 5, 7, 7, 1),
        (3, 1, 1, 1, None, 4, 4, None),
    ],
    requests.answer_column_requests: [
        (1, True, 4, "[4,7,4,11]"),
        (2, True, 0, "[]"),
        (3, False, None, None),
        (4, False, None, None),
    ],
    trips.extra_event_rates: [
        (1, "a", 1, 0, 2, *[None] * 6),
        *[(1, "b", 2, 2, 2, *[None] * 6)] * 2,
        (2, "c", 0.5, 2, 0, *[None] * 5, -2),
        (3, "d", 1, None, 3, *[None] * 6),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_rows(spark, fleet, job):
    assert_rows(job(spark, fleet), EXPECTED[job])


def test_feature_profile_distinguishes_null_zero_and_nonzero_values(spark, fleet):
    profile = {
        name: values
        for name, *values in collect_sorted_rows(features.feature_profile(spark, fleet))
    }
    assert profile["max_velocity"] == [0, 0, 5, 50, 100, 78, 80]
    assert profile["max_fuel_level"] == pytest.approx([1, 1, 3, 30, 50, 110 / 3, 30])
    assert profile["max_iat"] == [5, 0, 0, None, None, None, None]


def test_correlations_use_pairwise_complete_labelled_rows(spark, fleet):
    correlations = {
        (first, second): stats
        for first, second, *stats in collect_sorted_rows(
            features.feature_correlations(spark, fleet)
        )
    }
    assert len(correlations) == 55
    assert correlations["aggressiveness_score", BRAKES_10] == pytest.approx(
        [4, 4 / sqrt(8 * 3)]
    )
    assert correlations["max_fuel_level", "max_velocity"] == pytest.approx([3, -1])
    assert (
        correlations["max_rpm", "max_velocity"],
        correlations["max_iat", "max_rpm"],
    ) == ([4, None], [0, None])


def test_request_drift_computes_smoothed_psi_over_eleven_bins(spark, fleet):
    # Bin edges 50, 50, 60, 60, 80, 80, 100, 100, 100 put the fleet in four bins; two request records have no speed.
    bin_counts = [(1, 0), (1, 0), (1, 0), (2, 1), (0, 2), *[(0, 0)] * 6]
    proportions = [
        ((baseline + 0.5) / 10.5, (current + 0.5) / 8.5)
        for baseline, current in bin_counts
    ]
    psi = sum(
        (current - baseline) * log(current / baseline)
        for baseline, current in proportions
    )
    assert_rows(
        features.request_drift(spark, fleet).filter("feature = 'max_velocity'"),
        [("max_velocity", 5, 3, psi)],
    )


def test_decision_path_contributions_are_attributed_to_split_features(spark, fleet):
    contributions_df = scoring.explain_scores(spark, fleet).filter(
        "vehicle_id = 1 AND feature <> 'max_iat'"
    )
    trip_a_rows = [
        (1, "a", BRAKES_10, None, 0, 5.5),
        (1, "a", "max_velocity", 50, -1.5, 5.5),
    ]
    assert_rows(
        contributions_df,
        trip_a_rows
        + [(1, "b", BRAKES_10, 2, 1, 5.5)] * 2
        + [(1, "b", "max_velocity", 100, 0.5, 5.5)] * 2,
    )


def test_partial_dependence_overrides_one_feature_in_every_row(spark, fleet, odd_fleet):
    # At a speed of 80 or more, trips a and d score 11 because their rate is missing; the other three rows score 7.
    rate_rows = [
        (BRAKES_10, 0, None, 5, 41 / 5),
        *[(BRAKES_10, i, 2, 5, 29 / 5) for i in range(1, 10)],
    ]
    grid = [None, 50, 50, 60, 60, 80, 80, 100, 100, 100]
    speed_rows = [
        ("max_velocity", i, value, 5, 43 / 5 if i > 4 else 4)
        for i, value in enumerate(grid)
    ]
    assert_rows(
        scoring.partial_dependence(spark, fleet),
        [*rate_rows, ("max_iat", 0, None, 5, 29 / 5), *speed_rows],
    )
    assert_matches_sql(
        scoring.partial_dependence(spark, odd_fleet),
        scoring_sql.PARTIAL_DEPENDENCE,
        odd_fleet,
    )


def test_partial_dependence_on_empty_input_has_only_null_grid_points(
    spark, empty_fleet
):
    assert_rows(
        scoring.partial_dependence(spark, empty_fleet).drop("feature"),
        [(0, None, 0, None)] * 10,
    )


@pytest.fixture(scope="module")
def loggers(tmp_path_factory):
    """Write a fleet with data logger faults.

    Vehicle 1 has duplicate timestamps. Vehicle 2 reuses trip ID "a", and its engine clock is mostly one second ahead.
    """

    def make_samples(sensor, rows):
        return [
            {
                "vehicle_id": vehicle_id,
                "trip_id": trip_id,
                "datetime": JANUARY + offset * SECOND,
                sensor: value,
            }
            for vehicle_id, trip_id, offset, value in rows
        ]

    speed_rows = [
        (1, "a", 0, 255),
        (1, "a", 0, 255),
        (1, "b", 0, 0),
        (1, None, 0, 5),
        (None, "a", 0, 5),
    ]
    speed_rows += [(2, "a", 10, None), (2, "a", 20, None), (2, "a", 30, None)]
    rpm_rows = [(1, "a", 0, 900)] * 3 + [
        (2, "a", 11, 16383.75),
        (2, "a", 21, 0),
        (2, "a", 29, 0),
        (2, "a", 31, 0),
    ]
    counts = make_count_rows(
        ("a", 1, 1),
        ("b", None, 1),
        ("b", None, 1),
        ("b", 2, 1),
        ("A", 1, 1),
        (None, 1, 1),
    )
    folder = tmp_path_factory.mktemp("loggers")
    return write_fleet(
        folder,
        trip=make_samples("velocity", speed_rows),
        drive=make_samples("rpm", rpm_rows),
        accel=counts,
    )


def test_join_coverage_counts_unmatched_samples_and_fan_out(spark, loggers):
    assert_rows(
        quality.join_coverage(spark, loggers),
        [(1, 4, 3, 2, 0, 6), (2, 3, 4, 3, 4, 0), (None, 1, 0, 1, 0, 0)],
    )


def test_count_conflicts_reports_duplicate_shared_and_unknown_trip_ids(spark, loggers):
    assert_rows(
        quality.count_conflicts(spark, loggers),
        [("A", 1, 1, 0), ("a", 1, 1, 2), ("b", 3, 2, 1)],
    )


def test_faulty_and_inactive_sensors_are_counted_per_trip(spark, loggers):
    faults_df = quality.sensor_faults(spark, loggers).filter(
        "sensor IN ('rpm', 'velocity')"
    )
    assert_rows(
        faults_df,
        [
            (1, "rpm", 1, 0, 0),
            (1, "velocity", 2, 1, 1),
            (2, "rpm", 1, 1, 0),
            (2, "velocity", 1, 0, 1),
        ],
    )


def test_clock_offset_breaks_ties_with_earlier_sample(spark, loggers):
    assert_rows(
        quality.clock_offsets(spark, loggers), [(2, "a", 3, 0, (1 + 1 - 1) / 3)]
    )


def test_trip_overlaps_do_not_double_count_time(spark, tmp_path):
    intervals = {
        "a": (0, 4),
        "b": (1, 2),
        "c": (1, 2),
        "d": (3, 6),
        "e": (6, 7),
        "f": (5, 5),
        None: (0, 9),
    }
    vehicle_trips = [
        (1, trip_id, JANUARY + start * HOUR, (end - start) * HOUR, (1, 1), (1, 1))
        for trip_id, (start, end) in intervals.items()
    ]
    unset_clock_trip = (1, "e", datetime(2000, 1, 1, 9), HOUR, (1, 1), (1, 1))
    other_vehicle_trip = (2, "a", JANUARY, HOUR, (1, 1), (1, 1))
    overlaps_df = trips.trip_overlaps(
        spark,
        write_fleet(
            tmp_path,
            **make_two_sample_trips(
                *vehicle_trips, *vehicle_trips, unset_clock_trip, other_vehicle_trip
            ),
        ),
    )
    assert_rows(
        overlaps_df.drop("start_time", "end_time"),
        [(1, "a", 3, 7200), (1, "b", 2, 3600), (1, "c", 2, 3600), (1, "d", 1, 3600)]
        + [(1, "e", 0, 0), (1, "f", 0, 0), (2, "a", 0, 0)],
    )


def test_trend_alert_requires_rise_over_four_week_baseline_with_min_trips(
    spark, tmp_path
):
    daily_speeds = [(0, 50), (6, 50), (28, 90), (29, 90), (35, 90)]
    vehicle_trips = [
        (1, str(day), JANUARY + timedelta(days=day), HOUR, (speed, 1), (1, 1))
        for day, speed in daily_speeds
    ]
    counts = make_count_rows(
        *[(str(day), 1, 1) for day, _ in daily_speeds], ("29", None, 1)
    )
    folder = write_fleet(
        tmp_path,
        **make_two_sample_trips(*vehicle_trips),
        accel=counts,
        saved_models=[make_two_split_model()],
    )
    assert_rows(
        reports.vehicle_trend_alerts(spark, folder, min_trips=2, min_rise=5),
        [
            (1, date(2024, 1, 1), 2, 4, 0, None, False),
            (1, date(2024, 1, 29), 2, (7 + 11) / 2, 2, 4, True),
            (1, date(2024, 2, 5), 1, 7, 2, 9, False),
        ],
    )


def test_cleaning_changes_values_and_labels_and_may_drop_trips(spark, tmp_path):
    samples = make_two_sample_trips(
        (1, "a", JANUARY, HOUR, (255, 50), (102.4, 40)),
        (1, "a", datetime(2000, 1, 1), HOUR, (70, 70), (1, 1)),
        (1, "b", JANUARY, HOUR, (255, 0), (1, 1)),
        (1, "c", JANUARY, HOUR, (20, 30), (1, 1)),
    )
    counts = make_count_rows(("a", 5, 5), ("b", 1, 1), ("c", 1, 1), ("c", -1, 1))
    settings = Settings(
        write_fleet(tmp_path, **samples, accel=counts), output_dir=str(tmp_path / "out")
    )
    columns = [
        f"{prefix}_{name}"
        for name in ("max_velocity", "aggressiveness_score")
        for prefix in ("raw", "clean")
    ]
    assert_rows(
        trips.clean_trip_table(spark, settings).select(
            "trip_id", "kept", *columns, "clean_max_fuel_level"
        ),
        [
            ("a", True, 255, 50, 2 + 1, 2 + 3, 40),
            ("b", False, 255, None, 3 + 2, None, None),
            ("c", True, 30, 30, 1 + 3, None, 1),
            ("c", True, 30, 30, 4 + 4, 1 + 1, 1),
        ],
    )
    assert spark.read.parquet(f"{settings.output_dir}/clean_trips").count() == 3


def test_label_shifts_count_dropped_unlabelled_and_rebanded_rows(spark):
    rows = [
        (1, True, 67, 68),
        (1, True, 67, 68),
        (1, True, 134, 68),
        (1, True, 90, 90),
        (1, False, 200, None),
    ]
    rows += [(2, True, 5, None), (2, True, None, None)]
    schema = "vehicle_id long, kept boolean, raw_aggressiveness_score int, clean_aggressiveness_score int"
    expected = [(1, 5, 1, 0, 2, (1 + 1 - 66 + 0) / 4, 66), (2, 2, 0, 1, 0, None, None)]
    assert_rows(
        compute_label_shifts(create_small_dataframe(spark, rows, schema)), expected
    )
