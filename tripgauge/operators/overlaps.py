"""Detect overlapping trips of a vehicle with a sweep line over start and end times, avoiding a pairwise self-join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, floor, posexplode, struct, when

from tripgauge.columns import SAMPLE_KEYS, TRIP_KEYS
from tripgauge.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros
from tripgauge.sources.storage import materialize


def _with_running_sums(events: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    """Add the running sum of each term per vehicle, up to and including each event's ``time``.

    Sums are computed within each hour and offset by earlier hours' totals, so even a skewed vehicle is distributed
    across many tasks.
    """
    hour_keys = ["vehicle_id", "hour"]
    df = materialize(
        events.withColumns({**terms, "hour": floor(col("time") / MICROS_PER_HOUR)})
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("hour")
    hour_window = Window.partitionBy(*hour_keys).orderBy("time")
    hourly_totals = df.groupBy(hour_keys).agg(
        *[F.sum(name).alias(name) for name in terms]
    )
    offsets = struct(
        *[(F.sum(name).over(vehicle_window) - col(name)).alias(name) for name in terms]
    )
    partial_sums = df.withColumns(
        {name: F.sum(name).over(hour_window) for name in terms}
    )
    joined = partial_sums.join(
        hourly_totals.select(*hour_keys, offsets.alias("carried")), hour_keys
    )
    return joined.withColumns(
        {name: col(name) + col("carried")[name] for name in terms}
    ).drop("carried")


def compute_overlaps(samples: DataFrame) -> DataFrame:
    """Compute each trip's time span, how many trips of the same vehicle overlap it, and the time overlapped by any.

    Touching endpoints and zero-length trips don't count as overlaps. Samples with a null key are ignored.
    """
    by_trip = samples.dropna(subset=list(SAMPLE_KEYS)).groupBy(*TRIP_KEYS)
    trips = materialize(
        by_trip.agg(
            F.min("datetime").alias("start_time"), F.max("datetime").alias("end_time")
        )
    )
    endpoint = posexplode(
        array(epoch_micros(col("start_time")), epoch_micros(col("end_time")))
    )
    endpoints = trips.filter(col("start_time") < col("end_time")).select(
        *TRIP_KEYS, endpoint.alias("closes", "time")
    )
    is_end = col("closes") == 1
    events = endpoints.groupBy("vehicle_id", "time").agg(
        count_if(~is_end).alias("ups"), count_if(is_end).alias("downs")
    )
    events = _with_running_sums(events, {"begun": col("ups"), "ended": col("downs")})

    # Cumulative overlap duration is the sum of overlap end times minus the sum of overlap start times.
    n_active = col("begun") - col("ended")
    is_overlap, was_overlap = (
        (n > 1).cast("long") for n in (n_active, n_active - col("ups") + col("downs"))
    )
    events = _with_running_sums(
        events, {"balance": (was_overlap - is_overlap) * col("time")}
    )
    cumulative_overlap = col("balance") + is_overlap * col("time")

    # A trip's overlap count is the trips started before its end, minus those ended by its start, minus itself.
    count_term = when(is_end, col("begun") - col("ups")).otherwise(-col("ended") - 1)
    duration_term = when(is_end, cumulative_overlap).otherwise(-cumulative_overlap)
    overlaps = endpoints.join(events, ["vehicle_id", "time"]).groupBy(*TRIP_KEYS)
    overlaps = overlaps.agg(
        F.sum(count_term).alias("n_overlapping"),
        (F.sum(duration_term) / MICROS_PER_SECOND).alias("shared_seconds"),
    )
    return trips.join(overlaps, list(TRIP_KEYS), "left").fillna(
        0, ["n_overlapping", "shared_seconds"]
    )
