"""Jobs that score a trip's hard braking relative to the fleet's other trips."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripgauge.columns import BUCKETS, RATES, RECORD_KEYS, SCORE, TRIP_KEYS
from tripgauge.functions.times import month_start
from tripgauge.operators import labels
from tripgauge.operators.ranking import ROW_ID, with_row_ids
from tripgauge.operators.trips import with_brake_rates
from tripgauge.plans import fleet
from tripgauge.sources.requests import explode_request_records
from tripgauge.workspace import SettingsOrPath, Workspace


def _label_by_cuts(
    workspace: Workspace, compute_cuts: Callable[[DataFrame], labels.Cuts], score: str
) -> DataFrame:
    rates_df = with_row_ids(
        fleet.build_rated_trips(workspace).select(*TRIP_KEYS, *RATES)
    )
    return labels.with_label_from_cuts(
        rates_df.drop(ROW_ID), compute_cuts(rates_df), ("bucket_10", "bucket_3"), score
    )


def label_trips(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Label each trip with its hourly brake rates, exact fleet-wide percentile buckets, and the sum of the buckets."""
    labelled_df = fleet.build_labelled_trips(Workspace(spark, data), "duration")
    return labelled_df.select(*TRIP_KEYS, "duration", *RATES, *BUCKETS, SCORE)


def bucket_bounds(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Write the brake rate bounds of each percentile bucket so that labels can be mapped back to rates."""
    workspace = Workspace(spark, data)
    return workspace.publish(
        labels.compute_bucket_bounds(fleet.build_labelled_trips(workspace)),
        "bucket_bounds",
    )


def label_requests(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Label requested trips using the fleet's bucket bounds. A single trip ranked in isolation would always score 2."""
    workspace = Workspace(spark, data)
    records_df = with_brake_rates(
        explode_request_records(fleet.load_validated_requests(workspace))
    ).select(*RECORD_KEYS, *RATES)
    return labels.with_label_from_bounds(
        records_df, labels.compute_bucket_bounds(fleet.build_labelled_trips(workspace))
    )


def monthly_labels(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Label trips within each month and include the all-time score to show how labels depend on the batch."""
    all_time_df = fleet.build_labelled_trips(
        Workspace(spark, data), "min_time"
    ).withColumnRenamed(SCORE, "fleet_score")
    trips_with_month_df = all_time_df.withColumn(
        "trip_month", month_start(col("min_time"))
    ).drop("min_time", *BUCKETS)
    monthly_labels_df = labels.with_label(trips_with_month_df, batch_by=["trip_month"])
    return monthly_labels_df.select(
        *TRIP_KEYS,
        "trip_month",
        *BUCKETS,
        col(SCORE).alias("month_score"),
        "fleet_score",
    )


def tie_fair_score(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Label trips so that equal brake rates share a bucket instead of breaking ties by ID."""
    return _label_by_cuts(Workspace(spark, data), labels.fair_cuts, "fair_score")


def approx_label_trips(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Label a very large fleet without a global sort. Results are within about one bucket of the exact assignment."""
    return _label_by_cuts(
        Workspace(spark, data), labels.approximate_cuts, "approx_score"
    )
