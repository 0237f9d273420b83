"""Partitioning and salting helpers that mitigate data skew from large vehicles, long trips and duplicate rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tripgauge.columns import TRIP_KEYS
from tripgauge.functions.times import SECONDS_PER_HOUR, epoch_seconds
from tripgauge.sources.storage import materialize

MAX_BROADCAST_ROWS = 200_000
MIN_HOT_ROWS = 25_000
MAX_TASK_ROWS = 2_000_000
MAX_HOT_TRIPS = 1_000
MAX_SALTS = 20_000
SAMPLES_PER_TASK = 500_000
# Approximate size of one sample in Parquet. Wider rows only result in smaller tasks.
STORED_SAMPLE_BYTES = 12
MAX_ESTIMATED_TASKS = 100_000

TIME_BLOCK = "_time_block"
SALT = "_salt"
TASK = "_task"

Step = Callable[[DataFrame], DataFrame]


def broadcast_if_small(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small; otherwise the join shuffles as usual.

    Triggers a count unless ``n_rows`` is given.
    """
    return (
        broadcast(rows)
        if (rows.count() if n_rows is None else n_rows) <= MAX_BROADCAST_ROWS
        else rows
    )


def estimate_task_count(spark: SparkSession, n_samples: float) -> int:
    """Estimate the number of tasks needed to sort or group ``n_samples`` in memory.

    The minimum is the session's shuffle partition count, or one task per core if unset. Adaptive query execution
    sizes partitions by compressed bytes, and samples compress to a tenth of their size or less.
    """
    min_tasks = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return max(min_tasks, math.ceil(n_samples / SAMPLES_PER_TASK))


def _estimate_size_and_hot_trips(rows: DataFrame) -> tuple[float, list[Row]]:
    """Use a small sample to estimate the row count and find up to ``MAX_HOT_TRIPS + 1`` trips too large for one task.

    The size threshold is half the rows per core, clamped between ``MIN_HOT_ROWS`` and ``MAX_TASK_ROWS``.
    """
    fraction = min(20 / MIN_HOT_ROWS, 1.0)
    sampled = rows.select(struct(*TRIP_KEYS).alias("trip")).sample(fraction, seed=0)
    sizes = sampled.rollup("trip").agg((count("*") / fraction).alias("n_rows"))
    top_sizes = dict(
        sizes.filter(col("n_rows") > MIN_HOT_ROWS)
        .orderBy(desc("n_rows"))
        .head(MAX_HOT_TRIPS + 2)
    )
    total_rows = top_sizes.pop(None, 0)
    rows_per_core = total_rows / rows.sparkSession.sparkContext.defaultParallelism
    return total_rows, [
        trip
        for trip, n_rows in top_sizes.items()
        if n_rows > min(rows_per_core / 2, MAX_TASK_ROWS)
    ]


def transform_by_trip(
    samples: DataFrame, transform: Step, fast_path: Step | None = None
) -> DataFrame:
    """Apply a transformation whose windows each stay within one trip, with as few shuffles as skew allows.

    Regular trips are repartitioned once by trip key, so Spark eliminates the transformation's own shuffles. Hot trips,
    which are too large for one task, rely on those shuffles to partition by time and deduplicate early. Both paths
    give the same result. ``fast_path`` is a cheaper equivalent of ``transform`` for trips that fit in one task.
    """
    n_samples, hot_trips = _estimate_size_and_hot_trips(samples)
    if len(hot_trips) > MAX_HOT_TRIPS:
        return transform(samples)

    def is_hot_key(key: str) -> Column:
        values = {trip[key] for trip in hot_trips}
        matches = col(key).isNotNull() & col(key).isin(sorted(values - {None}))
        return matches | col(key).isNull() if None in values else matches

    # Per-column IN filters are pushed down to the scans. False positives are harmless, as they match whole trips.
    is_hot = is_hot_key("vehicle_id") & is_hot_key("trip_id")
    n_tasks = estimate_task_count(samples.sparkSession, n_samples)
    regular_result = (fast_path or transform)(
        samples.filter(~is_hot).repartition(n_tasks, *TRIP_KEYS)
    )
    return (
        regular_result.unionByName(transform(samples.filter(is_hot)))
        if hot_trips
        else regular_result
    )


def time_block(timestamp: Column) -> Column:
    """Return a timestamp's hourly block index, used to bound window partitions regardless of trip length."""
    return floor(epoch_seconds(timestamp) / SECONDS_PER_HOUR)


def _estimate_sample_count(samples: DataFrame) -> float:
    """Estimate an upper bound on the sample count from Spark's plan statistics; return 0 if they are unusable."""
    if samples.isStreaming:
        return 0
    n_samples = (
        int(str(samples._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        / STORED_SAMPLE_BYTES
    )
    return n_samples if n_samples <= MAX_ESTIMATED_TASKS * SAMPLES_PER_TASK else 0


def repartition_by_trip_hour(samples: DataFrame) -> DataFrame:
    """Assign consecutive hours of a trip to consecutive partitions. Grouping by ``TASK`` needs no further shuffle.

    Co-located samples compress well and aggregate to few rows per trip, while long trips still span multiple tasks.
    """
    n_tasks = estimate_task_count(samples.sparkSession, _estimate_sample_count(samples))
    partition_id = pmod(
        F.hash(*TRIP_KEYS) + zeroifnull(time_block(col("datetime"))), lit(n_tasks)
    )
    return samples.withColumn(TASK, partition_id.cast("int")).repartitionById(
        n_tasks, TASK
    )


def repartition_by_range(samples: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition samples by ``order_by``. Grouping by all of those columns needs no further shuffle.

    For small inputs, adaptive query execution is left to coalesce the partitions, so that writes produce few files.
    """
    n_samples = _estimate_sample_count(samples)
    if n_samples <= SAMPLES_PER_TASK:
        return samples.repartitionByRange(*order_by)
    return samples.repartitionByRange(
        estimate_task_count(samples.sparkSession, n_samples), *order_by
    )


def explode_time_blocks(
    samples: DataFrame, back: float = 0, ahead: float = 0
) -> DataFrame:
    """Replicate each sample into every time block from ``back`` seconds before it to ``ahead`` seconds after it."""
    first_block = time_block(col("datetime") - timedelta(seconds=back))
    last_block = time_block(col("datetime") + timedelta(seconds=ahead))
    return samples.withColumn(TIME_BLOCK, explode(sequence(first_block, last_block)))


def salt_hot_groups(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the groups in ``rows`` that are too large for one task, and replicate matching ``other`` rows per salt."""
    required_salts = least(ceil(count("*") / MIN_HOT_ROWS), lit(MAX_SALTS))
    salt_counts = rows.groupBy(*keys).agg(required_salts.cast("int").alias("_pieces"))
    # Salt only the largest groups to bound the broadcast size; the remaining groups are not split.
    largest_groups = (
        salt_counts.filter(col("_pieces") > 1)
        .orderBy(desc("_pieces"))
        .limit(MAX_BROADCAST_ROWS)
    )
    hot_groups = broadcast(materialize(largest_groups))
    salt_count = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_groups, list(keys), "left")
            .withColumn(SALT, salt)
            .drop("_pieces")
        )

    # Hashing the input partition ID spreads duplicate rows and, unlike a random salt, is stable across task retries.
    hashed = rows.withColumn(SALT, F.hash(spark_partition_id(), *rows.columns))
    return add_salt(hashed, pmod(SALT, salt_count)), add_salt(
        other, explode(sequence(lit(0), salt_count - 1))
    )


def join_with_skew_salting(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], n_salts: int
) -> DataFrame:
    """Inner join within trips, using up to ``n_salts`` salts for trips with over half a task's share of ``rows``."""
    trip_sizes = materialize(rows.groupBy(*TRIP_KEYS).count())
    n_rows = trip_sizes.agg(F.sum("count")).first()[0] or 0
    n_tasks = estimate_task_count(rows.sparkSession, 2 * n_rows)
    hot_trips = trip_sizes.filter(col("count") > n_rows / n_tasks / 2)
    hot_trips = hot_trips.select(
        *TRIP_KEYS, lit(min(n_salts, n_tasks)).alias("_pieces")
    )
    salt_count = coalesce("_pieces", lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_trips), list(TRIP_KEYS), "left")
        # Add the salt to the hash instead of hashing it, so a key's salts never share a partition.
        partition_id = pmod(
            F.hash(*join_keys).cast("bigint") + col(SALT), lit(n_tasks)
        ).cast("int")
        return (
            joined.withColumn(SALT, salt)
            .withColumn(SALT, partition_id)
            .drop("_pieces")
            .repartitionById(n_tasks, SALT)
        )

    salted = salt_and_repartition(
        rows.withColumn(SALT, F.hash(spark_partition_id(), *rows.columns)),
        pmod(SALT, salt_count),
    )
    return salted.join(
        salt_and_repartition(other, explode(sequence(lit(0), salt_count - 1))),
        [*join_keys, SALT],
    ).drop(SALT)


def mark_first(
    rows: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a flag that is true for exactly one row per key, the first in ``order_by`` order.

    To avoid skew, rows are first ranked within salted subsets of their input partition. Only the top row of each
    subset goes on to the key's final ranking in a single task.
    """
    salted_window = Window.partitionBy(*keys, SALT).orderBy(*order_by)
    return (
        rows.withColumn(
            SALT, F.hash(spark_partition_id(), pmod(F.hash(*rows.columns), 8))
        )
        .withColumn(SALT, when(row_number().over(salted_window) > 1, col(SALT)))
        .withColumn(name, col(SALT).isNull() & (row_number().over(salted_window) == 1))
        .drop(SALT)
    )
