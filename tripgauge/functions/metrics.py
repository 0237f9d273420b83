"""Aggregate metrics for evaluating predictions. Rows where either value is null are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, sqrt, stddev_pop, try_divide, when


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error, or null if there are no rows."""
    error = actual.cast("double") - predicted
    return sqrt(avg(error * error))


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either input is constant (where ``corr`` raises or returns noise)."""
    both_non_null = x.isNotNull() & y.isNotNull()
    x = when(both_non_null, x)
    y = when(both_non_null, y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
