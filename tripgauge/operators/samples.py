"""Exact and nearest-timestamp joins between speed samples and engine samples."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    lag,
    least,
    lit,
    struct,
    when,
)

from tripgauge.columns import ENGINE_READINGS, SAMPLE_KEYS, TRIP_KEYS
from tripgauge.operators.partitioning import (
    SALT,
    TIME_BLOCK,
    transform_by_trip,
    explode_time_blocks,
    salt_hot_groups,
    time_block,
)

SPEED_COLUMNS = (*SAMPLE_KEYS, "velocity")
ENGINE_COLUMNS = (*SAMPLE_KEYS, *ENGINE_READINGS)
PAIR_COLUMNS = (*SPEED_COLUMNS, *ENGINE_READINGS)


def pair_samples(speed: DataFrame, engine: DataFrame) -> DataFrame:
    """Inner-join speed and engine samples on vehicle, trip and timestamp. Duplicate keys fan out.

    The timestamp in the join key distributes even very large trips; adaptive execution handles skew from duplicates.
    """
    return speed.select(*SPEED_COLUMNS).join(
        engine.select(*ENGINE_COLUMNS), list(SAMPLE_KEYS)
    )


def pair_nearest(
    speed: DataFrame, engine: DataFrame, tolerance_seconds: float
) -> DataFrame:
    """Match each speed sample to its trip's nearest engine sample in time, if one is within the tolerance.

    Ties are broken by earlier timestamp, then latest arrival, then highest readings. Both tables are unioned and sorted
    by time, so each speed sample is compared only with the previous and next engine samples.
    """
    if tolerance_seconds < 0:
        raise ValueError(f"The tolerance can't be negative: {tolerance_seconds}")
    candidates = engine.select(
        *SAMPLE_KEYS,
        struct("datetime", "received_at", *ENGINE_READINGS).alias("engine"),
    )
    samples = speed.select(*SPEED_COLUMNS).unionByName(
        candidates, allowMissingColumns=True
    )
    return transform_by_trip(
        samples.dropna(subset=list(SAMPLE_KEYS)),
        lambda df: _match_nearest(
            _partition_timelines(df, tolerance_seconds),
            [TIME_BLOCK, SALT],
            tolerance_seconds,
        ),
        lambda df: _match_nearest(df, [], tolerance_seconds),
    )


def _partition_timelines(samples: DataFrame, tolerance_seconds: float) -> DataFrame:
    """Partition large trips by time block and salt, replicating engine samples to every partition they may match in."""
    is_speed = col("engine").isNull()
    engine = (
        samples.filter(~is_speed)
        .groupBy(*SAMPLE_KEYS)
        .agg(F.max("engine").alias("engine"))
    )
    speed, engine = salt_hot_groups(
        samples.filter(is_speed).withColumn(TIME_BLOCK, time_block(col("datetime"))),
        explode_time_blocks(engine, back=tolerance_seconds, ahead=tolerance_seconds),
        [*TRIP_KEYS, TIME_BLOCK],
    )
    return speed.unionByName(engine, allowMissingColumns=True)


def _match_nearest(
    samples: DataFrame, partition_keys: Sequence[str], tolerance_seconds: float
) -> DataFrame:
    """Match samples within each partition of a trip. At each timestamp, the preferred engine sample sorts first."""
    window = Window.partitionBy(*TRIP_KEYS, *partition_keys).orderBy(
        "datetime", desc_nulls_last("engine")
    )
    is_first_at_timestamp = ~lag("datetime").over(window).eqNullSafe(col("datetime"))
    neighbours = {
        "before": expr("lag(best) IGNORE NULLS").over(window),
        "after": expr("lead(best) IGNORE NULLS").over(window),
    }
    gap_before = col("datetime") - col("before.datetime")
    gap_after = col("after.datetime") - col("datetime")
    min_gap = least(gap_before, gap_after, lit(timedelta(seconds=tolerance_seconds)))
    nearest_match = when(gap_before == min_gap, col("before")).when(
        gap_after == min_gap, col("after")
    )
    readings = [f"partner.{name}" for name in ENGINE_READINGS]
    return (
        samples.withColumn("best", when(is_first_at_timestamp, col("engine")))
        .withColumns(neighbours)
        .filter(col("engine").isNull())
        .withColumn("partner", nearest_match)
        .select(*SPEED_COLUMNS, col("partner.datetime").alias("engine_time"), *readings)
    )
