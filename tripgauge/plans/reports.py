"""Reporting jobs for fleet managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripgauge.columns import BRAKES_10, RATES, TRIP_KEYS
from tripgauge.models.scoring import with_prediction
from tripgauge.operators import reports
from tripgauge.operators.labels import with_label
from tripgauge.operators.trips import with_brake_rates
from tripgauge.plans import fleet
from tripgauge.plans.trips import clean_trip_table
from tripgauge.workspace import SettingsOrPath, Workspace


def _build_scored_trips(workspace: Workspace) -> DataFrame:
    return with_prediction(
        fleet.build_rated_trips(workspace), fleet.load_registered_model(workspace)
    )


def fleet_daily_report(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Report the fleet's daily trips, driving hours, hard braking, fuel use and mean aggressiveness."""
    trips = with_brake_rates(
        fleet.build_trips(Workspace(spark, data)).withColumn(
            "brakes_10", col(BRAKES_10)
        )
    )
    required_columns = [
        "min_time",
        "duration",
        "brakes_10",
        "max_fuel_level",
        "min_fuel_level",
    ]
    return reports.aggregate_by_day(
        with_label(trips.select(*TRIP_KEYS, *RATES, *required_columns))
    )


def vehicle_scorecard(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Rank vehicles by their mean trip label, and include the current model's predictions for comparison."""
    scored_trips = _build_scored_trips(Workspace(spark, data))
    return reports.aggregate_by_vehicle(
        with_label(scored_trips.select(*TRIP_KEYS, *RATES, "duration", "prediction"))
    )


def top_aggressive_trips(
    spark: SparkSession, data: SettingsOrPath = None, *, per_vehicle: int = 3
) -> DataFrame:
    """List each vehicle's most aggressive trips, as scored by the current model, for driver coaching."""
    return reports.get_top_trips(
        _build_scored_trips(Workspace(spark, data)), per_vehicle
    )


def vehicle_trend_alerts(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    earlier_weeks: int = 4,
    min_trips: int = 3,
    min_rise: float = 20.0,
) -> DataFrame:
    """Flag weeks in which a vehicle's aggressiveness score rose sharply over its recent baseline, to plan coaching.

    A week triggers an alert if its mean score is at least ``min_rise`` above that of the preceding ``earlier_weeks``
    weeks, and both means are based on at least ``min_trips`` trips.
    """
    return reports.compute_weekly_trends(
        _build_scored_trips(Workspace(spark, data)), earlier_weeks, min_trips, min_rise
    )


def clean_label_shift(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Measure how much fault codes and unset clocks distort each vehicle's labels, before using them to assess drivers.

    Builds and writes the cleaned trip table, then counts the rows that are dropped, lose their label, or move to a
    different score band. A shift is the cleaned label minus the raw label; shift metrics are null if no row has both.
    """
    return reports.compute_label_shifts(clean_trip_table(spark, data))
