"""Tests for parsing and responding to JSON requests. All payloads, including the invalid ones, are synthetic."""

import json
import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_rows,
    make_source_df,
)
from tripgauge import Settings
from tripgauge.columns import TRIP_TABLE_COLUMNS
from tripgauge.functions.json_text import is_json
from tripgauge.functions.values import format_decimal
from tripgauge.plans.requests import answer_requests, build_requests, request_rejects
from tripgauge.plans.trips import load_trips
from tripgauge.sources.requests import (
    check_column_requests,
    check_requests,
    explode_request_records,
)

PAYLOADS_BY_REASON = {
    None: [
        "[]",
        " \n{}\t",
        "[{}, {}]",
        '{"max_rpm": null, "trip_id": ""}',
        '{"Max_Rpm": "other case", "x": {"a": 1, "a": 2}}',
        '{"max_rpm": "replaced", "max_rpm": 1e3}',
        '{"value": 1, "misfit": 2, "seal": 3}',
    ],
    "no_payload": [None, "", " \t\r\n"],
    "malformed": [
        "[{}",
        "[{},]",
        "{} {}",
        "[{}] x",
        "{},{}",
        "{}]",
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '[], "seal": 1',
        "\u00a0",
        "/* */ {}",
    ],
    "bad_shape": [
        "null",
        "42",
        '"ping"',
        "true",
        "[1]",
        "[null]",
        "[{}, null]",
        "[[{}]]",
        '[{"max_rpm": "x"}, ""]',
    ],
    "bad_field": [
        '{"vehicle_id": 1.0}',
        '{"vehicle_id": "1"}',
        '{"vehicle_id": 9223372036854775808}',
        '{"trip_id": 7}',
        '{"max_rpm": "7"}',
        '{"max_rpm": true}',
        '{"max_rpm": [7]}',
        '{"max_rpm": 1e999}',
        '{"max_rpm": {"a": 1, "a": 2}}',
        '{"max_rpm": 1, "max_rpm": "last"}',
        '[{}, {"min_time": "yesterday"}]',
        '{"min_time": "1700000000"}',
        '{"min_time": true}',
        '{"min_time": 1e18}',
        '{"min_time": "2024-01-01"}',
        '{"min_time": "2024-01-01T10:00"}',
        '{"min_time": "2023-02-29T10:00:00"}',
        '{"min_time": "2024-01-01T25:00:00"}',
        '{"min_time": "2024-01-01T10:00:00 CET"}',
        '{"min_time": "2024-01-01T10:00:00\\n"}',
    ],
}

TIMESTAMP_CASES = {
    '"2024-03-10 02:30:00"': datetime(2024, 3, 10, 2, 30),
    '"2024-03-10T02:30:00.25Z"': datetime(2024, 3, 10, 2, 30, 0, 250000),
    '"2024-03-10T02:30:00+05:30"': datetime(2024, 3, 9, 21, 0),
    '"2024-03-10T02:30:00-0800"': datetime(2024, 3, 10, 10, 30),
    '"2024-03-10T02:30:00+01"': datetime(2024, 3, 10, 1, 30),
    "1710037800": datetime(2024, 3, 10, 2, 30),
    "1710037800.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
    "1.7100378e9": datetime(2024, 3, 10, 2, 30),
    "-1": datetime(1969, 12, 31, 23, 59, 59),
}


def collect_checked_requests(spark, payloads, validator=check_requests):
    requests_df = make_source_df(
        spark,
        "scoring_requests",
        [{"request_id": i, "payload": p} for i, p in enumerate(payloads)],
    )
    return sorted(
        collect_dicts(validator(requests_df)), key=lambda row: row["request_id"]
    )


@pytest.mark.parametrize("reason", PAYLOADS_BY_REASON)
def test_payload_gets_first_matching_rejection_reason(spark, reason):
    actual = {
        payload: row["reason"]
        for payload, row in zip(
            PAYLOADS_BY_REASON[reason],
            collect_checked_requests(spark, PAYLOADS_BY_REASON[reason]),
        )
    }
    assert actual == dict.fromkeys(PAYLOADS_BY_REASON[reason], reason)


def test_timestamps_are_converted_to_utc(spark):
    rows = collect_checked_requests(
        spark, [f'{{"max_time": {text}}}' for text in TIMESTAMP_CASES]
    )
    assert [row["records"][0]["max_time"] for row in rows] == list(
        TIMESTAMP_CASES.values()
    )


def test_is_json_matches_python_parser_on_fuzzed_input(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_valid(text):
        try:
            json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return False
        return True

    rng, payloads = random.Random(1), []
    for _ in range(20_000):
        text = rng.choice(
            [
                '[{"a":[1,-2.5e3],"b":"x\\"\\u00e9"},{}]',
                '{"a":null,"b":{"c":true}}',
                '"b"',
                "1",
                "[]",
            ]
        )
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice([*'[]{}",:\\ 0.e-', "", '"b":', "],"])
                + text[index + rng.randrange(2) :]
            )
        payloads.append(text)
    requests_df = make_source_df(
        spark, "scoring_requests", [{"payload": text} for text in set(payloads)]
    )
    results = collect_sorted_rows(
        requests_df.select("payload", is_json(col("payload")))
    )
    assert [text for text, actual in results if actual != is_valid(text)] == []


def test_columnar_and_row_payloads_produce_same_records(spark):
    columnar_payload = (
        '{"vehicle_id": [1, null], "min_time": [0, "2024-01-01 00:00:00"], "other": 5}'
    )
    row_payload = (
        '[{"vehicle_id": 1, "min_time": 0}, {"min_time": "2024-01-01 00:00:00"}]'
    )
    assert collect_checked_requests(
        spark, [columnar_payload], check_column_requests
    ) == collect_checked_requests(spark, [row_payload])


def test_columns_must_be_equal_length_arrays_of_expected_type(spark):
    payloads = [
        '{"max_rpm": [1, 2], "max_iat": [1]}',
        '{"max_rpm": [1], "max_iat": 1}',
        '{"max_rpm": [1], "max_iat": null}',
        '{"max_rpm": [1, "2"]}',
        '{"max_rpm": [1]} x',
        '{"other": [1]}',
        '[{"max_rpm": [1]}]',
    ]
    results = [
        (row["reason"], row["records"])
        for row in collect_checked_requests(spark, payloads, check_column_requests)
    ]
    assert results == [("bad_shape", None)] * 3 + [("bad_field", None)]


def test_scores_are_formatted_as_plain_decimals(spark):
    expected = {90.0: "90", 100.0: "100", 87.1: "87.1", -1e-9: "0", 1e-4: "0.0001"}
    expected |= {1.00005: "1.0001", -1.00005: "-1.0001"}
    formatted_df = spark.range(1).select(
        *[format_decimal(lit(number), 4) for number in expected]
    )
    assert list(formatted_df.first()) == list(expected.values())


def test_replies_and_rejects_are_written(spark, odd_fleet, tmp_path):
    replies_df = answer_requests(spark, Settings(odd_fleet, output_dir=str(tmp_path)))
    lines = [
        json.loads(line)
        for file in (tmp_path / "replies").glob("*.json")
        for line in file.read_text().split()
    ]
    assert len(lines) == replies_df.count()
    assert all(
        len(json.loads(line["reply"])) == line["n_records"]
        for line in lines
        if line["accepted"]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine/requests")),
        request_rejects(spark, odd_fleet),
    )


@pytest.mark.parametrize("max_records", [None, 4])
def test_exported_payloads_round_trip_to_trip_table(spark, odd_fleet, max_records):
    payloads_df = build_requests(spark, odd_fleet, max_records=max_records)
    daily_stats_df = payloads_df.groupBy("vehicle_id", "trip_date").agg(
        count("*"), F.sum("n_records"), F.max("n_records")
    )
    for *_, n_payloads, n_records, max_size in collect_sorted_rows(daily_stats_df):
        assert max_size == min(
            n_records, max_records or n_records
        ) and n_payloads == math.ceil(n_records / max_size)
    requests_df = payloads_df.select(
        col("vehicle_id").alias("request_id"), lit(None).alias("received_at"), "payload"
    )
    records_df = explode_request_records(check_requests(requests_df))
    assert_same_rows(
        records_df.select(*TRIP_TABLE_COLUMNS), load_trips(spark, odd_fleet)
    )
    for row in collect_dicts(payloads_df):
        sort_keys = [
            (record["min_time"], record["trip_id"])
            for record in json.loads(row["payload"])
        ]
        assert sort_keys == sorted(sort_keys) and {
            min_time[:10] for min_time, _ in sort_keys
        } == {str(row["trip_date"])}
        assert (len(sort_keys), sort_keys[0][1], sort_keys[-1][1]) == (
            row["n_records"],
            row["first_trip_id"],
            row["last_trip_id"],
        )


def test_oversized_payload_error_suggests_max_records(spark, odd_fleet, monkeypatch):
    monkeypatch.setattr("tripgauge.sources.requests.MAX_PAYLOAD_RECORDS", 1)
    with pytest.raises(ValueError, match="Give max_records"):
        build_requests(spark, odd_fleet)
    assert not build_requests(spark, odd_fleet, max_records=1).isEmpty()
