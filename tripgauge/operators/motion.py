"""Trip metrics derived from speed samples alone: braking, acceleration and distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lag, try_divide, when, zeroifnull

from tripgauge.columns import BRAKES_3, BRAKES_10, EVENT_COUNTS, SAMPLE_KEYS, TRIP_KEYS
from tripgauge.functions.times import SECONDS_PER_HOUR, seconds_between
from tripgauge.operators.partitioning import (
    TIME_BLOCK,
    transform_by_trip,
    explode_time_blocks,
    time_block,
)

MAX_STEP_SECONDS = 120


def _clean_speed_samples(speed: DataFrame) -> DataFrame:
    """Keep samples with non-null keys and a non-negative speed, deduplicating by key to the maximum speed."""
    valid_samples = speed.dropna(subset=list(SAMPLE_KEYS)).filter(col("velocity") >= 0)
    return valid_samples.groupBy(*SAMPLE_KEYS).agg(F.max("velocity").alias("velocity"))


def _with_steps(samples: DataFrame, *extra_partition_cols: str) -> DataFrame:
    """Add metrics for each sample's step, the interval since the previous sample.

    Adds ``seconds``, ``mean_velocity``, ``change`` (acceleration in km/h per second) and ``previous_change``. After
    a gap, and at the start of a trip, ``seconds`` is null and ``change`` is 0.
    """
    window = Window.partitionBy(*TRIP_KEYS, *extra_partition_cols).orderBy("datetime")
    lag_columns = {
        f"previous_{name}": lag(name).over(window) for name in ("datetime", "velocity")
    }
    velocity = col("velocity")
    previous_velocity = col("previous_velocity")
    return (
        samples.withColumns(lag_columns)
        .withColumn(
            "seconds", seconds_between(col("previous_datetime"), col("datetime"))
        )
        .withColumn("seconds", when(col("seconds") <= MAX_STEP_SECONDS, col("seconds")))
        .withColumn(
            "change", zeroifnull((velocity - previous_velocity) / col("seconds"))
        )
        .withColumn("previous_change", lag("change", default=0.0).over(window))
        .withColumn("mean_velocity", (velocity + previous_velocity) / 2)
    )


def _with_steps_by_time_block(samples: DataFrame) -> DataFrame:
    """Apply :func:`_with_steps` per time block, for trips of any size. Blocks overlap by the two-step lookback."""
    steps = _with_steps(
        explode_time_blocks(samples, ahead=2 * MAX_STEP_SECONDS), TIME_BLOCK
    )
    return steps.filter(col(TIME_BLOCK) == time_block(col("datetime")))


def _aggregate_steps(speed: DataFrame, *aggregates: Column) -> DataFrame:
    return transform_by_trip(
        speed,
        lambda df: _with_steps_by_time_block(_clean_speed_samples(df))
        .groupBy(*TRIP_KEYS)
        .agg(*aggregates),
        lambda df: _with_steps(_clean_speed_samples(df))
        .groupBy(*TRIP_KEYS)
        .agg(*aggregates),
    )


def count_events(speed: DataFrame) -> DataFrame:
    """Compute the eight per-trip braking and acceleration metrics that loggers with a built-in sensor report."""
    accel = col("change")
    previous_accel = col("previous_change")

    def sum_seconds_if(condition: Column) -> Column:
        return F.sum(when(condition, col("seconds")).otherwise(0.0))

    metrics = {
        BRAKES_10: count_if(accel <= -10),
        BRAKES_3: count_if(accel <= -3),
        "ft_cnt_vehicle_deaccel_val": count_if((accel < 0) & (previous_accel >= 0)),
        "ft_sum_time_deaccel_val": sum_seconds_if(accel < 0),
        "ft_cnt_vehicle_accel_val": count_if((accel > 0) & (previous_accel <= 0)),
        "ft_sum_hard_accel_10_flg_val": count_if(accel >= 10),
        "ft_sum_hard_accel_3_flg_val": count_if(accel >= 3),
        "ft_sum_time_accel_val": sum_seconds_if(accel > 0),
    }
    return _aggregate_steps(
        speed, *[metrics[name].cast("double").alias(name) for name in EVENT_COUNTS]
    )


def measure_distance(speed: DataFrame) -> DataFrame:
    """Compute the duration and distance covered by each trip's steps, and its time-weighted and simple mean speeds."""
    hours = zeroifnull(F.sum("seconds")) / SECONDS_PER_HOUR
    distance = (
        zeroifnull(F.sum(col("mean_velocity") * col("seconds"))) / SECONDS_PER_HOUR
    )
    return _aggregate_steps(
        speed,
        hours.alias("covered_hours"),
        distance.alias("distance_km"),
        try_divide(distance, hours).alias("weighted_velocity"),
        avg("velocity").alias("plain_velocity"),
    )
