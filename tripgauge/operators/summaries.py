"""Per-trip summaries of paired samples, computed without joining the samples.

A *moment* is a (vehicle, trip, timestamp) key. Joining its m speed and n engine samples would produce m * n pairs,
repeating each speed n times and leaving minimums and maximums unchanged. Both tables are therefore pre-aggregated to
one row per moment, which keeps the cost linear regardless of duplicates, and then rolled up into trip *totals*. Totals
are mergeable partial aggregates, so late-arriving samples can update a trip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tripgauge.columns import SAMPLE_KEYS, SENSOR_FEATURES, TRIP_KEYS, TRIP_TIMES
from tripgauge.operators.partitioning import (
    TASK,
    Step,
    repartition_by_range,
    repartition_by_trip_hour,
)
from tripgauge.operators.samples import ENGINE_COLUMNS, SPEED_COLUMNS

SAMPLE_DATE = "sample_date"
VARIANT = "_variant"

_EXTREMES = {
    "max_velocity": (F.max, "velocity"),
    "max_coolant_temp": (F.max, "engine_coolant_temp"),
    "max_eng_load": (F.max, "eng_load"),
    "max_fuel_level": (F.max, "fuel_level"),
    "min_fuel_level": (F.min, "fuel_level"),
    "max_iat": (F.max, "iat"),
    "min_iat": (F.min, "iat"),
    "max_rpm": (F.max, "rpm"),
}

# Maps each trip-level sum over pairs to the per-moment speed aggregate it is derived from.
_PAIR_SUMS = {
    "n_samples": "speed_rows",
    "velocity_count": "velocity_count",
    "velocity_sum": "velocity_sum",
}


def _merge_extremes() -> list[Column]:
    return [agg_fn(name).alias(name) for name, (agg_fn, _) in _EXTREMES.items()]


def union_samples(speed: DataFrame, engine: DataFrame) -> DataFrame:
    """Union batch or streaming speed and engine samples, flagging the source with ``is_speed``."""
    return speed.select(*SPEED_COLUMNS, lit(True).alias("is_speed")).unionByName(
        engine.select(*ENGINE_COLUMNS, lit(False).alias("is_speed")),
        allowMissingColumns=True,
    )


def _variant_key(rows: DataFrame) -> list[str]:
    return [VARIANT] if VARIANT in rows.columns else []


def _group_by_sample_keys(
    partitioned: DataFrame, partition_key: str, variants: Step | None
) -> GroupedData:
    rows = variants(partitioned) if variants else partitioned
    return rows.groupBy(partition_key, *SAMPLE_KEYS, *_variant_key(rows))


def _group_by_moment(rows: DataFrame, variants: Step | None = None) -> GroupedData:
    return _group_by_sample_keys(repartition_by_trip_hour(rows), TASK, variants)


def _group_by_date_and_moment(
    rows: DataFrame, variants: Step | None = None
) -> GroupedData:
    with_date = rows.withColumn(SAMPLE_DATE, to_date("datetime"))
    return _group_by_sample_keys(
        repartition_by_range(
            with_date, [SAMPLE_DATE, "trip_id", "vehicle_id", "datetime"]
        ),
        SAMPLE_DATE,
        variants,
    )


def aggregate_by_moment(
    samples: DataFrame, by_date: bool = False, variants: Step | None = None
) -> DataFrame:
    """Aggregate unioned samples to one row per moment, including moments with null keys.

    ``by_date`` adds ``sample_date`` and range-partitions the result by date and trip ID, ready to write in that layout.
    With ``variants`` (see :func:`summarise_trips`), the result has one row per moment and variant.
    """
    moments = (_group_by_date_and_moment if by_date else _group_by_moment)(
        samples, variants
    ).agg(
        count_if("is_speed").alias("speed_rows"),
        count_if(~col("is_speed")).alias("engine_rows"),
        count("velocity").alias("velocity_count"),
        zeroifnull(F.sum("velocity")).alias("velocity_sum"),
        *[agg_fn(reading).alias(name) for name, (agg_fn, reading) in _EXTREMES.items()],
    )
    return (
        moments.select(*moments.drop(SAMPLE_DATE).columns, SAMPLE_DATE)
        if by_date
        else moments.drop(TASK)
    )


def _has_keys() -> Column:
    return (
        col("vehicle_id").isNotNull()
        & col("trip_id").isNotNull()
        & col("datetime").isNotNull()
    )


def is_paired() -> Column:
    """Return whether a moment has both speed and engine samples. Null keys never match."""
    return _has_keys() & (col("speed_rows") > 0) & (col("engine_rows") > 0)


def _aggregate_pair_totals(
    moments: DataFrame, pair_sum_fn: Callable[[str], Column]
) -> DataFrame:
    return (
        moments.filter(is_paired())
        .groupBy(*TRIP_KEYS, *_variant_key(moments))
        .agg(
            *[
                F.sum(pair_sum_fn(measure)).alias(total)
                for total, measure in _PAIR_SUMS.items()
            ],
            F.min("datetime").alias("min_time"),
            F.max("datetime").alias("max_time"),
            *_merge_extremes(),
        )
    )


def compute_totals_from_moments(moments: DataFrame) -> DataFrame:
    """Compute per-trip sums, minimums and maximums over sample pairs. The input must have one row per moment."""
    return _aggregate_pair_totals(
        moments, lambda measure: col(measure) * col("engine_rows")
    )


def compute_trip_totals(samples: DataFrame, variants: Step | None = None) -> DataFrame:
    """Compute per-trip sums, minimums and maximums over sample pairs from unioned samples."""
    return compute_totals_from_moments(aggregate_by_moment(samples, variants=variants))


def compute_incremental_totals(
    new_moments: DataFrame, prior_moments: DataFrame
) -> DataFrame:
    """Compute totals over only the pairs that include at least one new sample."""
    measures = ["engine_rows", *_PAIR_SUMS.values()]
    is_new = col("is_new")
    combined = new_moments.withColumn("is_new", lit(True)).unionByName(
        prior_moments.withColumn("is_new", lit(False))
    )
    moments = _group_by_moment(combined).agg(
        *[F.sum(measure).alias(measure) for measure in measures],
        *[
            F.sum(when(is_new, col(measure)).otherwise(0)).alias(f"new_{measure}")
            for measure in measures
        ],
        *_merge_extremes(),
    )
    new_engine_rows = col("new_engine_rows")
    prior_engine_rows = col("engine_rows") - new_engine_rows
    changed = moments.filter(col("new_speed_rows") + new_engine_rows > 0)
    return _aggregate_pair_totals(
        changed,
        lambda measure: col(measure) * new_engine_rows
        + col(f"new_{measure}") * prior_engine_rows,
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals by trip. The partial totals must cover disjoint sets of pairs."""
    return totals.groupBy(*TRIP_KEYS).agg(
        *[F.sum(total).alias(total) for total in _PAIR_SUMS],
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        *_merge_extremes(),
    )


def totals_to_summaries(totals: DataFrame) -> DataFrame:
    """Convert fully merged totals to trip summaries."""
    with_mean = totals.withColumn(
        "avg_velocity", try_divide("velocity_sum", "velocity_count")
    )
    return with_mean.select(
        *TRIP_KEYS, "n_samples", *TRIP_TIMES, *SENSOR_FEATURES, *_variant_key(totals)
    )


def create_empty_summaries(speed: DataFrame, engine: DataFrame) -> DataFrame:
    """Return an empty trip summary DataFrame, which jobs use to derive the schemas of their stored tables."""
    return totals_to_summaries(compute_trip_totals(union_samples(speed, engine))).limit(
        0
    )


def summarise_trips(
    speed: DataFrame, engine: DataFrame, variants: Step | None = None
) -> DataFrame:
    """Return one summary per vehicle and trip with paired samples. Null readings are ignored; no cleaning is applied.

    Each table is scanned and shuffled once. Null keys are filtered at the scan, and partitioning by hour distributes
    large trips across tasks. All samples for a moment stream through one task, which holds a single row for them.

    ``variants`` is a transform that replicates the unioned samples with a ``VARIANT`` column, and may filter them or
    modify their readings. Each variant gets its own summaries. The transform runs after the shuffle, so all variants
    share one shuffle.
    """
    return totals_to_summaries(
        compute_trip_totals(union_samples(speed, engine).filter(_has_keys()), variants)
    )
