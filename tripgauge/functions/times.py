"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``timestamp_diff`` and ``date_trunc`` convert through the session time zone and give incorrect results around DST
transitions. Interval arithmetic does not, so this module uses it throughout.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def utc_literal(value: date) -> Column:
    """Build a timestamp literal from a date or naive datetime. ``lit`` would apply the Python process's time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    return (_exact_seconds(start, end) * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    return _exact_seconds(start, end).cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours. Integer microseconds are divided only once, so equal durations give equal doubles."""
    return micros_between(start, end) / float(MICROS_PER_HOUR)


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (timestamp - _epoch()).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * micros


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(unix_micros(instant))


def hour_start(timestamp: Column) -> Column:
    return to_date(timestamp).cast("timestamp_ntz") + expr("INTERVAL '1' HOUR") * hour(
        timestamp
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(to_date(timestamp), "month")
