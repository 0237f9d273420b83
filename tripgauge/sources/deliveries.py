"""Deduplicate deliveries and split stored tables into batches by arrival time (``received_at``)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tripgauge.functions.times import epoch_seconds, month_start, utc_literal
from tripgauge.sources.storage import file_version

# Row counts by file and arrival month.
FILE_ARRIVALS_SCHEMA = """file struct<file_path: string, file_size: bigint, file_modification_time: timestamp_ltz>,
    month date, n_rows bigint"""


def deduplicate_deliveries(deliveries: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, repartitioning batch input across the cores for parsing.

    Adaptive query execution sizes partitions by bytes, which yields far too few for CPU-intensive parsing.
    Streams keep every key in state, since a duplicate may arrive at any time.
    """
    if not deliveries.isStreaming:
        n_partitions = max(
            deliveries.sparkSession.sparkContext.defaultParallelism,
            deliveries.rdd.getNumPartitions(),
        )
        deliveries = deliveries.repartition(n_partitions, key)
    return deliveries.dropDuplicates([key])


def _union_arrival_times(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [table.select("received_at") for table in tables])


def bucket_by_arrival_time(
    tables: Sequence[DataFrame], min_buckets: int, rows_per_bucket: float = math.inf
) -> tuple[int, Column]:
    """Assign rows to equal-width arrival-time buckets that average at most ``rows_per_bucket`` rows.

    Returns the number of buckets and a column with each row's zero-based bucket. Null arrival times go to bucket 0.
    """
    arrival = col("received_at")
    bounds = [epoch_seconds(F.min(arrival)), epoch_seconds(F.max(arrival))]
    start, end, n_rows = _union_arrival_times(tables).agg(*bounds, count("*")).first()
    if start is None:
        return 1, lit(0)
    n_buckets = max(min_buckets, math.ceil(n_rows / rows_per_bucket), 1)
    return n_buckets, zeroifnull(
        floor((epoch_seconds(arrival) - start) * n_buckets / (end - start + 1))
    ).cast("int")


def count_arrivals_by_file(
    table: DataFrame, files: DataFrame, arrivals: DataFrame
) -> DataFrame | None:
    """Return ``arrivals`` updated for the table's current ``files``, or ``None`` if the files are unchanged.

    The result follows :data:`FILE_ARRIVALS_SCHEMA`. Only files at least as recent as the oldest uncounted one are read.
    """
    mtime = unix_micros("file.file_modification_time")
    listed = files.withColumn("listed", lit(True))
    counted = arrivals.select("file", lit(True).alias("counted"))
    changes = listed.join(counted, "file", "full").filter(
        col("listed").isNull() | col("counted").isNull()
    )
    n_changes, min_mtime = changes.agg(
        count("*"), F.min(when(col("listed"), mtime))
    ).first()
    if not n_changes:
        return None
    if min_mtime is not None:
        recent_rows = table.filter(
            col("_metadata.file_modification_time") >= timestamp_micros(lit(min_mtime))
        )
        months = recent_rows.select(
            file_version(), month_start(col("received_at")).alias("month")
        )
        arrivals = arrivals.filter(mtime < min_mtime).union(
            months.groupBy("file", "month").count()
        )
    return files.join(arrivals, "file", "left")


def get_cumulative_counts_by_month(arrivals: DataFrame) -> dict[date | None, int]:
    """Return cumulative row counts in arrival-month order, given the output of :func:`count_arrivals_by_file`.

    Each month is keyed by its first day. Rows with a null arrival time come first, under ``None``.
    """
    row_counts = dict(
        arrivals.dropna(subset="n_rows").groupBy("month").agg(F.sum("n_rows")).collect()
    )
    months = sorted(row_counts, key=lambda month: month or date.min)
    return dict(zip(months, accumulate(row_counts[month] for month in months)))


def arrived_before(cutoff: datetime) -> Column:
    """Return a predicate matching rows whose arrival time is null or before ``cutoff``."""
    arrival = col("received_at")
    return arrival.isNull() | (arrival < utc_literal(cutoff))


def filter_by_arrival_month(
    month: date | None, table: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return the rows that arrived in ``month``, a key from :func:`get_cumulative_counts_by_month`.

    Files outside the modification-time range of that month's files are skipped.
    """
    mtime = unix_micros("file.file_modification_time")
    bounds = (
        arrivals.filter(col("month").eqNullSafe(month))
        .agg(F.min(mtime), F.max(mtime))
        .first()
    )
    min_mtime, max_mtime = (
        timestamp_micros(lit(micros).cast("bigint")) for micros in bounds
    )
    rows = table.filter(
        col("_metadata.file_modification_time").between(min_mtime, max_mtime)
    )
    return rows.filter(month_start(col("received_at")).eqNullSafe(month))
