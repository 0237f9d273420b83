"""Edge-case fleet data: nulls, duplicates, ties, unusual IDs, clock skew, late-arriving rows and one oversized trip.

All data, including the malformed CSV and JSON, is synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tripgauge.columns import (
    BRAKE_COUNTS,
    ENGINE_READINGS,
    EVENT_COUNTS,
    FEATURES,
    SENSOR_FEATURES,
)

# Hour and month boundaries, plus both daylight saving transitions in the test session's time zone.
START_TIMES = [
    datetime(2024, 1, 5, 7, 58),
    datetime(2024, 1, 31, 23, 57),
    datetime(2024, 2, 29, 23, 59),
    datetime(2024, 3, 10, 1, 58),
    datetime(2023, 11, 5, 1, 59),
]
EDGE_CASE_IDS = [
    "",
    " t1",
    "T1",
    "it's",
    "100%",
    'say "hi"',
    "ü",
    "～",
    "\U0001f697",
    "t1",
]
HUGE_TRIP_ID = "huge"


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    trips = [(rng.choice([1, 1, 2, 3, 4, 5, 6, 7]), f"t{i}") for i in range(130)]
    trips += [(8, trip_id) for trip_id in EDGE_CASE_IDS] + [
        (1, HUGE_TRIP_ID),
        (9, ""),
        (None, "t2"),
        (3, None),
    ]
    speed_rows, engine_rows = _generate_samples(rng, trips)
    trip_ids = [trip_id for _, trip_id in trips]
    return {
        "trip": speed_rows,
        "drive": engine_rows,
        "accel": _counts(rng, trip_ids),
        "accel_files": _add_random_duplicates(
            rng, [_generate_count_file(rng, i, trip_ids) for i in range(25)]
        ),
        "scoring_requests": _add_random_duplicates(
            rng, [_generate_request(rng, i) for i in range(90)]
        ),
        "scoring_calls": _add_random_duplicates(
            rng, [_generate_call(rng, i, trips) for i in range(60)]
        ),
        "saved_models": [
            make_random_model(rng, 5, 60),
            make_random_model(rng, 2, 7, SENSOR_FEATURES),
            make_constant_model(1, 90.0),
        ],
    }


def _maybe_null(rng, value, null_probability=0.05):
    return None if rng.random() < null_probability else value


def _add_random_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_arrival_time(rng, event_time):
    delay = rng.choice(
        [0, 60, 60, 60, 60, 3600, 3600.5, 86400, 86400.000001, 35 * 86400, -20 * 86400]
    )
    return _maybe_null(
        rng,
        min(
            max(event_time + timedelta(seconds=delay), datetime(2024, 1, 1)),
            datetime(2024, 3, 31),
        ),
        0.02,
    )


def _generate_samples(rng, trips):
    speed_rows, engine_rows = [], []
    for vehicle_id, trip_id in trips:
        event_time = rng.choice(START_TIMES)
        speeds = rng.choice(
            [
                [0.0],
                [None],
                *[[None, -1.0, 0.0, 10.0, 13.0, 20.0, 50.25, 80.5, 255.0]] * 20,
            ]
        )
        clock_offset = timedelta(seconds=rng.choice([0] * 12 + [0.5, -2, 2.000001]))
        for _ in range(
            500 if trip_id == HUGE_TRIP_ID else rng.choice([1, 3, 6, 9, 14])
        ):
            event_time += timedelta(
                seconds=rng.choice([0, 0.25, 1, 1, 2, 4, 60, 60, 120, 120.5])
            )
            keys = {
                "vehicle_id": vehicle_id,
                "trip_id": trip_id,
                "datetime": _maybe_null(rng, event_time, 0.02),
            }
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                speed_rows.append(
                    {
                        **keys,
                        "velocity": rng.choice(speeds),
                        "received_at": _generate_arrival_time(rng, event_time),
                    }
                )
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                readings = {
                    name: rng.choice([None, 0.0, -5.0, 101.0, *range(10, 101, 5)])
                    for name in ENGINE_READINGS
                }
                engine_rows.append(
                    {
                        **keys,
                        "datetime": event_time + clock_offset,
                        **readings,
                        "received_at": _generate_arrival_time(rng, event_time),
                    }
                )
    hot_key_row = {
        "vehicle_id": 1,
        "trip_id": HUGE_TRIP_ID,
        "datetime": START_TIMES[0],
        "received_at": START_TIMES[0],
    }
    speed_rows += [{**hot_key_row, "velocity": float(i % 3)} for i in range(150)]
    engine_rows += [{**hot_key_row, "rpm": 900.0}] * 5
    return _add_random_duplicates(rng, speed_rows), _add_random_duplicates(
        rng, engine_rows
    )


def _counts(rng, trip_ids):
    trip_ids = (
        [trip_id for trip_id in trip_ids if rng.random() < 0.9]
        + trip_ids[:10]
        + ["unknown", None]
    )
    rows = [
        {
            "trip_id": trip_id,
            **{
                name: rng.choice([None, -1, 0, 0, 0, 0, 0, 1, 1, 2, 3, 8])
                for name in EVENT_COUNTS
            },
        }
        for trip_id in trip_ids
    ]
    return _add_random_duplicates(
        rng, rows + [{"trip_id": HUGE_TRIP_ID, **dict.fromkeys(EVENT_COUNTS, 1.0)}] * 70
    )


def _generate_count_file(rng, file_id, trip_ids):
    header = ["trip_id", *BRAKE_COUNTS, *rng.sample([*EVENT_COUNTS, "note"], 4)][
        rng.random() < 0.1 :
    ]
    rng.shuffle(header)

    def generate_cell(name):
        if name == "trip_id":
            return '"{}"'.format((rng.choice(trip_ids) or "").replace('"', '""'))
        if name == "note":
            return rng.choice(["ok", '"wet, slow"', '"a ""b"""', ""] * 5 + ['"open'])
        return rng.choice(
            ["0", "1", "2.5", " 3 ", "-1", "1e1", '"4"', "NA", ""] * 8
            + ["x", "NaN", "1,2"]
        )

    lines = [",".join(header)] + [
        rng.choice([",".join(map(generate_cell, header))] * 9 + [""])
        for _ in range(file_id % 9)
    ]
    content = rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)
    return {
        "file_id": file_id,
        "received_at": rng.choice(START_TIMES),
        "content": _maybe_null(rng, content),
    }


def _generate_record(rng):
    def serialize_timestamp(timestamp):
        variants = [
            timestamp.isoformat(),
            f"{timestamp}",
            f"{timestamp.isoformat()}Z",
            f"{timestamp.isoformat()}+05:30",
        ]
        return rng.choice([*variants, timestamp.replace(tzinfo=UTC).timestamp()])

    start = rng.choice(START_TIMES)
    end = start + timedelta(seconds=rng.choice([0, -60, 600, 1800.25, 3600]))
    record = {
        "vehicle_id": rng.randrange(5),
        "trip_id": "r",
        "min_time": serialize_timestamp(start),
        "max_time": serialize_timestamp(end),
    }
    record |= {
        name: rng.choice([0, 1, 2, 30.5, 70])
        for name in (*SENSOR_FEATURES, *BRAKE_COUNTS)
    }
    return {
        name: _maybe_null(rng, value)
        for name, value in record.items()
        if rng.random() < 0.95
    }


def _generate_request(rng, request_id):
    records = [_generate_record(rng) for _ in range(rng.randrange(1, 5))]
    columnar = {name: [record.get(name) for record in records] for name in records[0]}
    valid_payloads = [records] * 10 + [
        records[0],
        columnar,
        columnar,
        [],
        [{}],
        [{"extra": {"max_rpm": "x"}}],
    ]
    invalid_payloads = [
        [1],
        [records],
        [*records, None],
        42,
        [{"max_rpm": "3"}],
        [{"min_time": "2024-02-30 10:00:00"}],
    ]
    payload = rng.choice(
        [
            *map(json.dumps, valid_payloads + invalid_payloads),
            json.dumps(records)[:-2],
            None,
            " \n",
            "a=1",
        ]
    )
    received_at = rng.choice(START_TIMES) + timedelta(minutes=rng.choice([0, 2, 40]))
    return {"request_id": request_id, "received_at": received_at, "payload": payload}


def _generate_call(rng, call_id, trips):
    vehicle_id, trip_id = rng.choice(trips[-30:])
    arguments = {
        "vehicle_id": rng.choice([vehicle_id, vehicle_id, None, 2]),
        "trip_id": _maybe_null(rng, trip_id, 0.3),
    }
    return {"call_id": call_id, "received_at": START_TIMES[0], **arguments}


def _make_model_row(version, base_score, features, nodes):
    metadata = {"model_version": version, "registered_at": START_TIMES[0]}
    return {
        **metadata,
        "base_score": base_score,
        "features": list(features),
        "nodes": nodes,
    }


def make_constant_model(version, score, features=FEATURES):
    return _make_model_row(
        version, score, features, [{"tree_no": 1, "node_no": 0, "weight": 0.0}]
    )


def make_random_model(rng, version, n_trees, features=FEATURES):
    """Build a model with unbalanced trees, non-contiguous node numbers and thresholds that exactly match readings."""
    nodes = []

    def grow_subtree(tree_no, unused_node_nos, node_no, depth):
        node = {"tree_no": tree_no, "node_no": node_no, "weight": rng.uniform(-2, 5)}
        nodes.append(node)
        if depth < 3 and rng.random() < 0.85:
            left_child = unused_node_nos.pop()
            right_child = unused_node_nos.pop()
            node |= {
                "feature": rng.choice(features),
                "threshold": rng.choice([-1.0, 0.0, 11.1, 45.0, 70.0, 85.0]),
            }
            node |= {
                "if_less": left_child,
                "if_not_less": right_child,
                "if_missing": rng.choice([left_child, right_child]),
            }
            grow_subtree(tree_no, unused_node_nos, left_child, depth + 1)
            grow_subtree(tree_no, unused_node_nos, right_child, depth + 1)

    for tree_no in range(1, n_trees + 1):
        grow_subtree(tree_no, rng.sample(range(1, 99), 14), 0, 0)
    return _make_model_row(version, 0.5, features, rng.sample(nodes, len(nodes)))
