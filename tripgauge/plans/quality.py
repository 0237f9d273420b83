"""Data quality jobs that validate and profile the raw sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tripgauge.columns import ENGINE_READINGS
from tripgauge.operators import quality, statistics
from tripgauge.operators.reports import union_with_names
from tripgauge.operators.samples import pair_nearest
from tripgauge.plans import fleet
from tripgauge.sources.storage import write_table
from tripgauge.workspace import SettingsOrPath, Workspace


def _load_pairing_counts(workspace: Workspace) -> DataFrame:
    return quality.compute_pairing_counts(
        fleet.read_speed_samples(workspace), fleet.read_engine_samples(workspace)
    )


def source_profile(
    spark: SparkSession, data: SettingsOrPath = None, *, environment: str = "dev"
) -> DataFrame:
    """Count rows, nulls and distinct values in every source column, and register the sources as temp views."""
    sources = fleet.register_sources(Workspace(spark, data, environment))
    return union_with_names(
        "source_name",
        {name: statistics.compute_column_counts(df) for name, df in sources.items()},
    )


def validate_telemetry(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Quarantine invalid and duplicate samples, and count the validation results per vehicle.

    A single pass over each source writes both ``validated/<source>/part=clean`` and ``.../part=quarantine``.
    """
    workspace = Workspace(spark, data)

    def validate_source(name: str) -> DataFrame:
        partition = when(col("verdict") == "clean", "clean").otherwise("quarantine")
        validated = quality.with_verdict(workspace.table(name)).withColumn(
            "part", partition
        )
        return write_table(
            validated, workspace.output(f"validated/{name}"), ["part"]
        ).select("vehicle_id", "verdict")

    verdicts = union_with_names(
        "source_name", {name: validate_source(name) for name in ("trip", "drive")}
    )
    return verdicts.groupBy("source_name", "vehicle_id", "verdict").agg(
        count("*").alias("n_rows")
    )


def trip_outcomes(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Report whether each trip in the raw samples reaches the trip table and, if not, which step drops it."""
    workspace = Workspace(spark, data)
    return quality.classify_trip_outcomes(
        _load_pairing_counts(workspace), fleet.counts(workspace)
    )


def join_coverage(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Count the samples per vehicle that the exact-timestamp join drops or duplicates, to find faulty loggers."""
    return quality.compute_pairing_coverage(
        _load_pairing_counts(Workspace(spark, data))
    )


def count_conflicts(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Find trip ids whose count rows are duplicated, conflict, match multiple vehicles or match no samples."""
    workspace = Workspace(spark, data)
    return quality.find_count_conflicts(
        fleet.counts(workspace), fleet.read_speed_samples(workspace)
    )


def sensor_faults(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Count trips per vehicle and sensor with features corrupted by fault codes, or with only null or zero readings."""
    workspace = Workspace(spark, data)
    return quality.count_sensor_faults(fleet.read_speed_samples(workspace)).unionByName(
        quality.count_sensor_faults(fleet.read_engine_samples(workspace))
    )


def clock_offsets(
    spark: SparkSession, data: SettingsOrPath = None, *, tolerance_seconds: float = 5.0
) -> DataFrame:
    """Find trips where engine clock skew makes the exact-timestamp join drop most samples, and report the offset."""
    workspace = Workspace(spark, data)
    return quality.offsets(
        pair_nearest(
            fleet.read_speed_samples(workspace),
            workspace.table("drive"),
            tolerance_seconds,
        )
    )


def approx_sensor_quantiles(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate each sensor's percentiles over all raw samples, to distinguish plausible readings from fault values."""
    workspace = Workspace(spark, data)
    speed_percentiles = statistics.approximate_percentiles(
        fleet.read_speed_samples(workspace), ["velocity"], percents
    )
    engine_percentiles = statistics.approximate_percentiles(
        fleet.read_engine_samples(workspace), ENGINE_READINGS, percents
    )
    return speed_percentiles.unionByName(engine_percentiles).withColumnRenamed(
        "name", "sensor"
    )


def approx_daily_activity(
    spark: SparkSession, data: SettingsOrPath = None
) -> DataFrame:
    """Estimate daily active vehicles and trips, and active vehicles over the trailing week."""
    return statistics.estimate_daily_activity(
        fleet.read_speed_samples(Workspace(spark, data))
    )
