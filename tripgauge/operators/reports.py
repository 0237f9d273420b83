"""Reports over labelled and scored trips."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    row_number,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tripgauge.columns import SCORE, TRIP_KEYS
from tripgauge.operators.labels import get_score_band
from tripgauge.operators.ranking import with_descending_rank


def union_with_names(
    name_column: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, adding a leading column with the name of each row's source."""
    tagged_dfs = [
        df.select(lit(name).alias(name_column), "*") for name, df in dfs_by_name.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def aggregate_by_day(labelled: DataFrame) -> DataFrame:
    """Aggregate fleet trips, hours, braking, fuel and mean label by day. ``brakes_10`` must hold the raw count."""
    has_rate = col("rate_10").isNotNull()
    brake_rate = try_divide(
        F.sum(when(has_rate, col("brakes_10"))), F.sum(when(has_rate, col("duration")))
    )
    return labelled.groupBy(to_date("min_time").alias("trip_date")).agg(
        count("*").alias("n_rows"),
        count_distinct("vehicle_id").alias("n_vehicles"),
        F.sum("duration").alias("total_hours"),
        brake_rate.alias("brakes_10_per_hour"),
        avg(col("max_fuel_level") - col("min_fuel_level")).alias("mean_fuel_drop"),
        avg(SCORE).alias("mean_score"),
    )


def aggregate_by_vehicle(scored: DataFrame) -> DataFrame:
    """Aggregate trips, labels and predictions by vehicle, and rank the fleet by mean label."""
    vehicle_stats = scored.groupBy("vehicle_id").agg(
        count("*").alias("n_rows"),
        count_distinct("trip_id").alias("n_trips"),
        F.sum("duration").alias("total_hours"),
        avg(SCORE).alias("mean_score"),
        avg("prediction").alias("mean_prediction"),
        F.max("prediction").alias("max_prediction"),
    )
    return with_descending_rank(vehicle_stats, "fleet_rank", "mean_score")


def get_top_trips(scored: DataFrame, top_n: int) -> DataFrame:
    """Return each vehicle's ``top_n`` trips by prediction. Spark applies the limit per partition before the shuffle."""
    trips = scored.groupBy(*TRIP_KEYS, "min_time", "max_velocity").agg(
        F.max("prediction").alias("prediction")
    )
    rank = row_number().over(
        Window.partitionBy("vehicle_id").orderBy(desc("prediction"), "trip_id")
    )
    return (
        trips.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .select(
            "vehicle_id", "place", "trip_id", "min_time", "max_velocity", "prediction"
        )
    )


def aggregate_scores_by_call(calls: DataFrame, scored: DataFrame) -> DataFrame:
    """Aggregate the predictions matching each call's arguments, treating a null argument as a wildcard.

    Scored trips have non-null vehicle and trip IDs, so a cube over those keys covers every possible call, with its
    subtotal nulls corresponding to the wildcards. Each call then joins to a single row, even a fleet-wide call.
    """
    agg_fns = {"min_prediction": F.min, "mean_prediction": avg, "max_prediction": F.max}
    score_cube = scored.cube(*TRIP_KEYS).agg(
        count("*").alias("n_rows"),
        *[agg_fn("prediction").alias(name) for name, agg_fn in agg_fns.items()],
    )
    distinct_calls = calls.select("call_id", *TRIP_KEYS).distinct()
    join_conditions = [
        distinct_calls[key].eqNullSafe(score_cube[key]) for key in TRIP_KEYS
    ]
    joined = distinct_calls.join(score_cube, join_conditions, "left")
    return joined.select("call_id", zeroifnull("n_rows").alias("n_rows"), *agg_fns)


def compute_weekly_trends(
    scored: DataFrame, lookback_weeks: int, min_trips: int, min_increase: float
) -> DataFrame:
    """Compare each vehicle's weekly mean prediction with its mean over the preceding weeks, and flag increases.

    Duplicate trips count once, with their highest prediction. Trips are pre-aggregated to one row per vehicle and week
    before the window is applied.
    """
    week_start = trunc(to_date("min_time"), "week").alias("week_start")
    trips = scored.groupBy(*TRIP_KEYS, week_start).agg(
        F.max("prediction").alias("worst")
    )
    weekly = trips.groupBy("vehicle_id", "week_start").agg(
        count("*").alias("n_trips"), F.sum("worst").alias("total")
    )
    lookback = (
        Window.partitionBy("vehicle_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    trends = weekly.withColumns(
        {
            "mean_prediction": col("total") / col("n_trips"),
            "n_earlier": zeroifnull(F.sum("n_trips").over(lookback)),
            "earlier_mean": F.sum("total").over(lookback)
            / F.sum("n_trips").over(lookback),
        }
    )
    has_increased = col("mean_prediction") - col("earlier_mean") >= min_increase
    alert = (least("n_trips", "n_earlier") >= min_trips) & coalesce(
        has_increased, lit(False)
    )
    return trends.withColumn("alert", alert).drop("total")


def compute_label_shifts(comparison: DataFrame) -> DataFrame:
    """Aggregate the differences between ``raw_`` and ``clean_`` trip labels by vehicle."""
    raw = col(f"raw_{SCORE}")
    clean = col(f"clean_{SCORE}")
    return comparison.groupBy("vehicle_id").agg(
        count("*").alias("n_rows"),
        count_if(~col("kept")).alias("n_dropped"),
        count_if(col("kept") & raw.isNotNull() & clean.isNull()).alias("n_label_lost"),
        count_if(get_score_band(raw) != get_score_band(clean)).alias("n_band_changed"),
        avg(clean - raw).alias("mean_shift"),
        F.max(F.abs(clean - raw)).alias("max_abs_shift"),
    )
