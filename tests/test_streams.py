"""Tests for streaming jobs that ingest files from inbox directories."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta

from tests.odd_fleet import make_constant_model
from tests.support import collect_sorted_rows, write_fleet, write_source
from tripgauge import Settings
from tripgauge.sources.schemas import SCHEMAS
from tripgauge.streaming.serving import score_stream, stream_vehicle_scores
from tripgauge.streaming.telemetry import pair_on_time_samples, stream_join_telemetry

NOON = datetime(2024, 1, 10, 12)


def request_inbox(tmp_path):
    data_dir = write_fleet(tmp_path, saved_models=[make_constant_model(1, 90.0)])
    return Settings(
        data_dir,
        inboxes={"scoring_requests": "inbox"},
        output_dir=str(tmp_path / "out"),
    )


def test_late_and_duplicate_requests_are_scored_exactly_once(spark, tmp_path):
    settings = request_inbox(tmp_path)
    first = {"request_id": 1, "received_at": NOON, "payload": "[{}, {}]"}
    late = {"request_id": 2, "received_at": NOON - timedelta(days=900), "payload": "{}"}
    write_source(tmp_path / "inbox/1.parquet", "scoring_requests", [first, first])
    assert score_stream(spark, settings).count() == 2
    write_source(tmp_path / "inbox/2.parquet", "scoring_requests", [first, late])
    assert collect_sorted_rows(
        score_stream(spark, settings).select("request_id", "record_no")
    ) == [(1, 0), (1, 1), (2, 0)]


def test_follow_mode_processes_new_files_until_stopped(spark, tmp_path):
    def send_request(request_id):
        request = {"request_id": request_id, "received_at": NOON, "payload": "{}"}
        write_source(tmp_path / "inbox/.unfinished", "scoring_requests", [request])
        (tmp_path / "inbox/.unfinished").rename(
            tmp_path / f"inbox/{request_id}.parquet"
        )

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / f"out/served/checkpoint/commits/{batch_id}").exists():
            assert not job.done() and time.monotonic() < deadline
            time.sleep(0.1)

    send_request(0)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            score_stream,
            spark,
            replace(request_inbox(tmp_path), follow_every="200 milliseconds"),
        )
        try:
            wait_for_commit(0)
            send_request(1)
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert job.result().count() == 2


def test_out_of_order_trip_does_not_replace_latest_trip(spark, tmp_path):
    settings = request_inbox(tmp_path)
    for request_id, max_time in enumerate([86400, 0]):
        payload = f'{{"vehicle_id": 7, "max_time": {max_time}}}'
        request = {"request_id": request_id, "received_at": NOON, "payload": payload}
        write_source(
            tmp_path / f"inbox/{request_id}.parquet", "scoring_requests", [request]
        )
        profiles_df = stream_vehicle_scores(spark, settings)
    assert collect_sorted_rows(profiles_df) == [
        (7, 2, 90, 90, datetime(1970, 1, 2), 90)
    ]


def test_join_state_expires_over_time_but_not_on_future_timestamps(spark, tmp_path):
    def process_batch(file_id, **samples):
        for name, timestamps in samples.items():
            rows = [
                {
                    "vehicle_id": 1,
                    "trip_id": "a",
                    "datetime": event_time,
                    "received_at": received_at,
                }
                for event_time, received_at in timestamps
            ]
            write_source(tmp_path / name / f"{file_id}.parquet", name, rows)
        speed_df, engine_df = (
            spark.readStream.schema(SCHEMAS[name]).parquet(str(tmp_path / name))
            for name in samples
        )
        writer = pair_on_time_samples(speed_df, engine_df, day).writeStream.option(
            "checkpointLocation", str(tmp_path / "state")
        )
        query = writer.trigger(availableNow=True).start(str(tmp_path / "out"))
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    day = timedelta(days=1)
    future = datetime(2030, 1, 1)
    process_batch(
        1, trip=[(NOON, NOON), (future, NOON + day)], drive=[(future + day, NOON + day)]
    )
    assert process_batch(2, trip=[], drive=[(NOON, NOON + day)]) == 4
    assert (
        process_batch(
            3, trip=[(NOON + 9 * day, NOON + 9 * day)], drive=[(future, NOON + 9 * day)]
        )
        == 4
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")).select("datetime")
    ) == [(NOON,), (future,)]


def test_stream_join_keeps_samples_at_or_before_unix_epoch(spark, tmp_path):
    timestamps = [
        datetime(1900, 1, 1),
        datetime(1969, 12, 31),
        datetime(1970, 1, 1),
        NOON,
    ]
    rows = [
        {"vehicle_id": 1, "trip_id": "a", "datetime": ts, "received_at": ts}
        for ts in timestamps
    ]
    joined_df = stream_join_telemetry(
        spark, write_fleet(tmp_path, trip=rows, drive=rows)
    )
    assert collect_sorted_rows(joined_df.select("datetime")) == [
        (ts,) for ts in timestamps
    ]


def test_stream_join_spreads_skewed_key_across_tasks(spark, tmp_path):
    row = {"vehicle_id": 1, "trip_id": "a", "datetime": NOON, "received_at": NOON}
    write_source(tmp_path / "drive/0.parquet", "drive", [row] * 2)
    for file_id in range(16):
        write_source(tmp_path / f"trip/{file_id}.parquet", "trip", [row] * 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    joined_df = stream_join_telemetry(
        session, Settings(str(tmp_path), inboxes={"trip": "trip", "drive": "drive"})
    )
    rows_per_file = [
        count
        for _, count in collect_sorted_rows(
            joined_df.selectExpr("input_file_name() AS file").groupBy("file").count()
        )
    ]
    assert sum(rows_per_file) == 3200 and len(rows_per_file) > 1


def test_stream_join_retains_state_only_for_samples_that_can_still_match(
    spark, tmp_path
):
    timestamps = [NOON + timedelta(minutes=5 * i) for i in range(20_000)]
    rows = [
        {"vehicle_id": 1, "trip_id": f"{ts:%j%H}", "datetime": ts, "received_at": ts}
        for ts in timestamps
    ]
    settings = Settings(
        write_fleet(tmp_path, trip=rows, drive=rows), output_dir=str(tmp_path / "out")
    )
    assert stream_join_telemetry(spark, settings).count() == len(rows)
    subdirs = (tmp_path / "out/paired_samples").iterdir()
    sizes = {
        subdir.name: sum(file.stat().st_size for file in subdir.rglob("*.*"))
        for subdir in subdirs
    }
    assert sizes["checkpoint"] + sizes.get("waiting", 0) < sizes["replay"]


def test_stream_join_buffers_samples_until_max_delay_and_emits_each_match_once(
    spark, tmp_path
):
    def process_batch(file_id, **samples):
        for name, timestamps in samples.items():
            rows = [
                {
                    "vehicle_id": 1,
                    "trip_id": "a",
                    "datetime": event_time,
                    "received_at": received_at,
                }
                for event_time, received_at in timestamps
            ]
            write_source(tmp_path / name / f"{file_id}.parquet", name, rows)
        return collect_sorted_rows(
            stream_join_telemetry(spark, settings).select("datetime")
        )

    settings = Settings(
        str(tmp_path),
        inboxes={"trip": "trip", "drive": "drive"},
        output_dir=str(tmp_path / "out"),
    )
    deadline = NOON + timedelta(days=1)
    future = datetime(2030, 1, 1)
    assert process_batch(
        1, trip=[(NOON, NOON), (future, deadline)], drive=[(NOON, deadline)]
    ) == [(NOON,)]
    assert process_batch(2, drive=[(NOON, deadline)]) == [(NOON,)] * 2
    assert process_batch(3, trip=[(NOON, deadline)], drive=[(future, future)]) == [
        (NOON,)
    ] * 4 + [(future,)]
