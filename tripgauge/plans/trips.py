"""Jobs that aggregate raw samples into trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct

from tripgauge.columns import (
    BRAKE_COUNTS,
    EVENT_COUNTS,
    SAMPLE_KEYS,
    SCORE,
    TRIP_KEYS,
    TRIP_TABLE_COLUMNS,
)
from tripgauge.operators.labels import with_label
from tripgauge.operators.motion import count_events, measure_distance
from tripgauge.operators.overlaps import compute_overlaps
from tripgauge.operators.quality import drop_unset_clock_samples, nullify_fault_codes
from tripgauge.operators.ranking import ROW_ID, with_row_ids
from tripgauge.operators.samples import pair_nearest, pair_samples
from tripgauge.operators.summaries import VARIANT, summarise_trips
from tripgauge.operators.trips import (
    with_hourly_rates,
    is_moving,
    build_trip_table,
    with_brake_rates,
)
from tripgauge.plans import fleet
from tripgauge.sources.storage import materialize
from tripgauge.sources.tables import write_csv
from tripgauge.workspace import SettingsOrPath, Workspace


def load_trips(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    vehicle_id: int | None = None,
    trip_id: str | None = None,
    environment: str = "dev",
) -> DataFrame:
    """Build and write the trip table: summaries of moving trips joined with their hard-brake counts."""
    workspace = Workspace(spark, data, environment)
    return workspace.publish(
        fleet.build_trips(workspace, vehicle_id, trip_id), "trips", vehicle_id, trip_id
    )


def load_vehicle_trips(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    vehicle_id: int | None = None,
    trip_id: str | None = None,
    environment: str = "dev",
) -> DataFrame:
    """Return the trip table without writing it, optionally filtered by ``vehicle_id``, ``trip_id`` or both."""
    return fleet.build_trips(Workspace(spark, data, environment), vehicle_id, trip_id)


def clean_trip_table(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Build and write the labelled trip table, nullifying fault codes and dropping samples with an unset clock.

    Returns every row of the uncleaned table as ``raw_`` columns, left-joined with its ``clean_`` columns.
    ``kept`` flags the rows that remain after cleaning.
    """
    workspace = Workspace(spark, data)
    value_cols = [name for name in TRIP_TABLE_COLUMNS if name not in TRIP_KEYS]
    is_raw = col(VARIANT)

    def explode_variants(samples: DataFrame) -> DataFrame:
        variants = samples.withColumn(VARIANT, explode(lit([True, False])))
        return nullify_fault_codes(
            drop_unset_clock_samples(variants, spare=is_raw), spare=is_raw
        )

    def label_trips(trips: DataFrame) -> DataFrame:
        trip_rates = with_brake_rates(trips.withColumn("values", struct(*value_cols)))
        return with_label(trip_rates).select(ROW_ID, *TRIP_KEYS, "values.*", SCORE)

    def prefix_columns(prefix: str) -> list[Column]:
        return [col(name).alias(prefix + name) for name in (*value_cols, SCORE)]

    summaries = materialize(
        summarise_trips(
            fleet.read_speed_samples(workspace),
            fleet.read_engine_samples(workspace),
            explode_variants,
        )
    )
    raw = with_row_ids(
        build_trip_table(summaries.filter(is_raw), fleet.counts(workspace))
    )
    counts = nullify_fault_codes(raw.select(ROW_ID, *TRIP_KEYS, *BRAKE_COUNTS))
    clean = materialize(
        label_trips(
            materialize(
                summaries.filter(~is_raw & is_moving()).join(counts, [*TRIP_KEYS])
            )
        )
    )
    workspace.publish(clean.drop(ROW_ID), "clean_trips")

    raw_labelled = label_trips(raw).select(ROW_ID, *TRIP_KEYS, *prefix_columns("raw_"))
    joined = raw_labelled.join(
        clean.select(ROW_ID, *prefix_columns("clean_")), ROW_ID, "left"
    ).drop(ROW_ID)
    return joined.select(
        *TRIP_KEYS,
        col("clean_min_time").isNotNull().alias("kept"),
        *joined.drop(*TRIP_KEYS).columns,
    )


def join_telemetry(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Join speed and engine samples on vehicle, trip and exact timestamp for sample-level analysis."""
    workspace = Workspace(spark, data)
    return pair_samples(
        fleet.read_speed_samples(workspace), fleet.read_engine_samples(workspace)
    )


def nearest_time_join(
    spark: SparkSession, data: SettingsOrPath = None, *, tolerance_seconds: float = 2.0
) -> DataFrame:
    """Join each speed sample to the engine sample nearest in time, tolerating slight clock skew between the sources."""
    workspace = Workspace(spark, data)
    return pair_nearest(
        fleet.read_speed_samples(workspace), workspace.table("drive"), tolerance_seconds
    )


def trip_summary(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Summarise every trip with paired samples, even if stationary or missing event counts, and flag moving trips."""
    return fleet.build_summaries(Workspace(spark, data)).withColumn(
        "moving", is_moving()
    )


def extra_event_rates(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Convert all eight braking and acceleration metrics to hourly rates, comparable across trip durations."""
    workspace = Workspace(spark, data)
    trips = build_trip_table(
        fleet.build_summaries(workspace), fleet.counts(workspace, EVENT_COUNTS)
    )
    return with_hourly_rates(trips, EVENT_COUNTS).select(
        *TRIP_KEYS, "duration", *EVENT_COUNTS
    )


def derive_event_counts(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Derive braking and acceleration counts from speed samples, for loggers that don't report them.

    The result is written as CSV so that the output directory can be used as an environment's ``accel`` source.
    """
    workspace = Workspace(spark, data)
    counts = materialize(count_events(fleet.read_speed_samples(workspace)))
    write_csv(counts, workspace.output("event_counts.csv"))
    return counts


def time_weighted_speed(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Compute each trip's distance and time-weighted mean speed, which is robust to irregular sampling."""
    return measure_distance(fleet.read_speed_samples(Workspace(spark, data)))


def trip_overlaps(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Find trips of the same vehicle that overlap in time, to detect vehicle IDs shared by multiple loggers."""
    return compute_overlaps(
        drop_unset_clock_samples(Workspace(spark, data).table("trip", *SAMPLE_KEYS))
    )
