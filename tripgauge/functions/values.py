"""General-purpose column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    spark_partition_id,
    when,
    xxhash64,
)


def zero_as_null(value: Column) -> Column:
    """Replace 0 with null, since the model treats both as missing."""
    return when(value != 0, value)


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def seeded_sort_key(seed: int, *keys: str) -> Column:
    """Hash the seed and keys into a pseudorandom sort key that is deterministic across retries and reruns."""
    return xxhash64(lit(seed), *keys)


def format_decimal(value: Column, decimals: int) -> Column:
    """Format a number as a string, rounded half away from zero, without an exponent or trailing zeros."""
    return regexp_replace(
        value.cast(f"decimal(38,{decimals})").cast("string"),
        r"\.0*$|(\.\d*[1-9])0+$",
        "$1",
    )


def prevent_filter_pushdown(value: Column) -> Column:
    """Mark an expression as non-deterministic so that Spark evaluates it before downstream filters.

    Predicate pushdown inlines every expression a filter depends on, which would repeat expensive parsing or lookups.
    Spark never pushes a filter past a non-deterministic expression.
    """
    return when(spark_partition_id() >= 0, value)
