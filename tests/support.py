"""Helpers for comparing tables and writing small test datasets."""

import json
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tripgauge.models import boosting, tallies
from tripgauge.operators import partitioning, ranking, splits
from tripgauge.sources import batches, tiers
from tripgauge.sources.schemas import SCHEMAS
from tripgauge.sources.tables import create_small_dataframe


@contextmanager
def as_if_large():
    """Lower the size thresholds so that a few hundred rows exercise the code paths meant for billions."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranking, "ONE_RANGE_ROWS", 10)
        patch.setattr(ranking, "ROWS_PER_RANGE", 7)
        patch.setattr(partitioning, "MIN_HOT_ROWS", 20)
        patch.setattr(partitioning, "MAX_TASK_ROWS", 60)
        patch.setattr(partitioning, "MAX_BROADCAST_ROWS", 2)
        patch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
        patch.setattr(tiers, "RUNS_PER_MERGE", 2)
        patch.setattr(tiers, "MAX_PUSHED_IDS", 20)
        patch.setattr(splits, "MAX_HISTOGRAM_VALUES", 5)
        patch.setattr(boosting, "AHEAD_ROWS", 1)
        patch.setattr(tallies, "FAN_IN", 2)
        patch.setattr(boosting, "MAX_TASK_ROWS", 80)
        yield


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is populated on exit with the block's task metrics, read from an event log under ``folder``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(folder, "events")
    metrics = []
    log_dir.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = "test", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "test").read_text().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def _as_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def collect_dicts(table):
    return _as_arrow(table).to_pylist()


def run_sql(sql, folder):
    """Run SQL in DuckDB over the tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(table):
    """Collect a DataFrame or Arrow table as sorted tuples, rounding sort keys to tolerate floating-point error."""
    rows = zip(*[column.to_pylist() for column in _as_arrow(table).columns])

    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that both tables have the same rows, including duplicates, within floating-point tolerance."""
    assert_rows(actual, collect_sorted_rows(expected))


def assert_rows(table, expected):
    """Assert that the table's rows match the expected tuples, which must be sorted ascending with nulls last."""
    actual = collect_sorted_rows(table)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(result, sql, folder):
    actual = _as_arrow(result)
    expected = run_sql(sql, folder)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def make_source_df(spark, table_name, rows):
    """Create a DataFrame with a source table's schema from dicts, which may omit columns."""
    return create_small_dataframe(spark, rows, SCHEMAS[table_name])


def make_two_sample_trips(*trips):
    """Build two trip and two drive rows for each (vehicle_id, trip_id, start, duration, speeds, fuel_levels) tuple."""
    tables = {"trip": [], "drive": []}
    for vehicle_id, trip_id, start, duration, speeds, fuel_levels in trips:
        for event_time, velocity, fuel_level in zip(
            (start, start + duration), speeds, fuel_levels
        ):
            keys = {
                "vehicle_id": vehicle_id,
                "trip_id": trip_id,
                "datetime": event_time,
            }
            tables["trip"].append(keys | {"velocity": velocity})
            tables["drive"].append(keys | {"fuel_level": fuel_level, "rpm": 1000})
    return tables


def write_fleet(folder, **tables):
    """Write all source tables to a folder and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_source(
            Path(folder) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(folder)


def write_source(path, table_name, rows):
    """Write a Parquet file with a source table's schema from dicts, which may omit columns."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])),
        path,
        row_group_size=100,
    )
