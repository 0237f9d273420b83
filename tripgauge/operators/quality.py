"""Data quality checks on raw telemetry: invalid rows, and records dropped or duplicated in the trip table."""

from __future__ import annotations

import math
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tripgauge.columns import BRAKE_COUNTS, SAMPLE_KEYS, TRIP_KEYS
from tripgauge.functions.times import seconds_between
from tripgauge.operators.partitioning import transform_by_trip, mark_first
from tripgauge.operators.summaries import is_paired, aggregate_by_moment, union_samples
from tripgauge.operators.trips import is_moving

# Inclusive (min, max) bounds for the readings that have a valid range.
VALID_RANGES = {
    "velocity": (0, math.inf),
    "rpm": (0, math.inf),
    "eng_load": (0, 100),
    "fuel_level": (0, 100),
}

# Sentinel values that a logger reports in place of a reading when the sensor fails.
FAULT_CODES = {
    "velocity": [-1, 255],
    "engine_coolant_temp": [-40],
    "eng_load": [255],
    "fuel_level": [102.4],
    "iat": [],
    "rpm": [16383.75],
}
FAULTY_COUNT = -1
# Default date that a logger reports until its clock is set.
UNSET_CLOCK = date(2000, 1, 1)


def drop_unset_clock_samples(
    samples: DataFrame, spare: Column | bool = False
) -> DataFrame:
    """Drop samples timestamped by an unset clock, except those matching ``spare``."""
    return samples.filter(~to_date("datetime").eqNullSafe(UNSET_CLOCK) | spare)


def nullify_fault_codes(df: DataFrame, spare: Column | bool = False) -> DataFrame:
    """Replace fault codes in readings and hard-brake counts with null, except in rows matching ``spare``."""
    codes = FAULT_CODES | dict.fromkeys(BRAKE_COUNTS, [FAULTY_COUNT])
    columns = [name for name in df.columns if name in codes]
    return df.withColumns(
        {
            name: when(~col(name).isin(codes[name]) | spare, col(name))
            for name in columns
        }
    )


def with_verdict(samples: DataFrame) -> DataFrame:
    """Classify each speed or engine sample as ``null_key``, ``out_of_range``, ``repeat`` or ``clean``.

    Among valid samples with the same key, the most recently received is ``clean`` and the rest are ``repeat``.
    """
    range_violations = [
        ~col(name).between(*bounds)
        for name, bounds in VALID_RANGES.items()
        if name in samples.columns
    ]
    has_null_key = reduce(or_, [col(key).isNull() for key in SAMPLE_KEYS])
    fault = when(has_null_key, "null_key").when(
        reduce(or_, range_violations), "out_of_range"
    )

    reading_cols = [
        name for name in samples.columns if name not in (*SAMPLE_KEYS, "received_at")
    ]
    dedup_keys = [*SAMPLE_KEYS, "fault"]
    order_by = [desc_nulls_last("received_at"), *reading_cols]
    flagged = transform_by_trip(
        samples.withColumn("fault", fault),
        lambda df: mark_first(df, "latest", dedup_keys, order_by),
        lambda df: df.withColumn(
            "latest",
            row_number().over(Window.partitionBy(*dedup_keys).orderBy(*order_by)) == 1,
        ),
    )
    verdict = coalesce("fault", when(col("latest"), "clean").otherwise("repeat"))
    return flagged.select(*samples.columns, verdict.alias("verdict"))


def compute_pairing_counts(speed: DataFrame, engine: DataFrame) -> DataFrame:
    """Compute sample, unmatched and pair counts and the maximum paired speed per vehicle and trip, keeping null IDs."""
    speed_rows = col("speed_rows")
    engine_rows = col("engine_rows")
    paired = is_paired()
    by_trip = aggregate_by_moment(union_samples(speed, engine)).groupBy(*TRIP_KEYS)
    return by_trip.agg(
        F.sum(speed_rows).alias("n_speed_rows"),
        F.sum(engine_rows).alias("n_engine_rows"),
        F.sum(when(paired, 0).otherwise(speed_rows)).alias("n_speed_unmatched"),
        F.sum(when(paired, 0).otherwise(engine_rows)).alias("n_engine_unmatched"),
        F.sum(when(paired, speed_rows * engine_rows).otherwise(0)).alias("n_pairs"),
        F.max(when(paired, col("max_velocity"))).alias("max_velocity"),
    )


def classify_trip_outcomes(
    pairing_counts: DataFrame, brake_counts: DataFrame
) -> DataFrame:
    """Label each trip from :func:`compute_pairing_counts` with the first load step that drops it, or ``kept``."""
    count_rows = brake_counts.groupBy("trip_id").agg(count("*").alias("count_rows"))
    outcome = (
        when(col("n_speed_rows") == 0, "no_speed_rows")
        .when(col("n_engine_rows") == 0, "no_engine_rows")
        .when(col("n_pairs") == 0, "no_common_time")
        .when(~is_moving(), "not_moving")
        .when(col("count_rows").isNull(), "no_counts")
        .otherwise("kept")
    )
    n_table_rows = zeroifnull(when(is_moving(), col("count_rows")))
    joined = pairing_counts.dropna(subset=list(TRIP_KEYS)).join(
        count_rows, "trip_id", "left"
    )
    return joined.select(
        *TRIP_KEYS, outcome.alias("outcome"), n_table_rows.alias("n_table_rows")
    )


def compute_pairing_coverage(pairing_counts: DataFrame) -> DataFrame:
    """Sum the counts from :func:`compute_pairing_counts` per vehicle."""
    count_cols = [name for name in pairing_counts.columns if name.startswith("n_")]
    return pairing_counts.groupBy("vehicle_id").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def find_count_conflicts(brake_counts: DataFrame, speed: DataFrame) -> DataFrame:
    """Find trip IDs in ``brake_counts`` that have multiple rows or don't map to exactly one vehicle."""
    version_counts = (
        brake_counts.filter(col("trip_id").isNotNull())
        .groupBy("trip_id", *BRAKE_COUNTS)
        .count()
        .groupBy("trip_id")
        .agg(F.sum("count").alias("n_count_rows"), count("*").alias("n_versions"))
    )
    vehicle_counts = speed.groupBy("trip_id").agg(
        count_distinct("vehicle_id").alias("n_vehicles")
    )
    return (
        version_counts.join(vehicle_counts, "trip_id", "left")
        .fillna({"n_vehicles": 0})
        .filter((col("n_count_rows") > 1) | (col("n_vehicles") != 1))
    )


def count_sensor_faults(samples: DataFrame) -> DataFrame:
    """Count all trips, trips with a fault code, and trips with only null or zero readings, per vehicle and sensor."""

    def build_sensor_status(sensor: str) -> Column:
        return struct(
            lit(sensor).alias("sensor"),
            (count_if(col(sensor).isin(FAULT_CODES[sensor])) > 0).alias("faulty"),
            (count_if(col(sensor) != 0) == 0).alias("silent"),
        )

    statuses = array(
        *[
            build_sensor_status(sensor)
            for sensor in FAULT_CODES
            if sensor in samples.columns
        ]
    )
    trips = (
        samples.dropna(subset=list(TRIP_KEYS))
        .groupBy(*TRIP_KEYS)
        .agg(statuses.alias("states"))
    )
    return (
        trips.select("vehicle_id", inline("states"))
        .groupBy("vehicle_id", "sensor")
        .agg(
            count("*").alias("n_trips"),
            count_if("faulty").alias("n_faulty_trips"),
            count_if("silent").alias("n_silent_trips"),
        )
    )


def offsets(nearest_pairs: DataFrame) -> DataFrame:
    """Find trips in which most nearest pairs have different timestamps, with their mean clock offset in seconds.

    A positive offset means the engine clock is ahead.
    """
    offset = seconds_between(col("datetime"), col("engine_time"))
    trips = nearest_pairs.groupBy(*TRIP_KEYS).agg(
        count("engine_time").alias("n_near"),
        count_if(col("engine_time") == col("datetime")).alias("n_exact"),
        avg(offset).alias("mean_offset_seconds"),
    )
    return trips.filter(2 * col("n_exact") < col("n_near"))
