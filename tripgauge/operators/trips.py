"""The trip table: one row per moving trip and matching event count record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tripgauge.columns import BRAKE_COUNTS, RATES, SUMMARY_COLUMNS
from tripgauge.functions.times import hours_between


def filter_by_values(rows: DataFrame, **filters: object) -> DataFrame:
    """Keep rows whose columns equal the given literal values. Filters set to ``None`` are ignored."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.filter(col(name) == lit(value))
    return rows


def is_moving() -> Column:
    """Return whether a trip summary has a maximum speed above 0."""
    return coalesce(col("max_velocity") > 0, lit(False))


def build_trip_table(
    summaries: DataFrame, counts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Inner-join moving trips to their event counts on ``trip_id``, since the counts have no vehicle ID.

    Trips without counts are dropped, and duplicate count records fan out. Both sides grow with the number of trips,
    so the broadcast decision is left to Spark's size statistics.
    """
    measures = [name for name in counts.columns if name != "trip_id"]
    return (
        summaries.filter(is_moving())
        .join(counts, "trip_id")
        .select(*SUMMARY_COLUMNS, *measures, *keep)
    )


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration``, the hours between the first and last paired samples."""
    return trips.withColumn("duration", hours_between(col("min_time"), col("max_time")))


def with_hourly_rates(trips: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``duration`` and replace each measure with its hourly rate, or null if the duration is zero or null."""
    return with_duration(trips).withColumns(
        {name: try_divide(name, "duration") for name in measures}
    )


def with_brake_rates(trips: DataFrame) -> DataFrame:
    """Convert both hard-brake counts to the rates the model expects, and copy them to ``rate_10`` and ``rate_3``."""
    rate_aliases = {rate: col(name) for rate, name in zip(RATES, BRAKE_COUNTS)}
    return with_hourly_rates(trips, BRAKE_COUNTS).withColumns(rate_aliases)
