"""Apply brake count corrections to stored counts, with last-write-wins semantics per trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tripgauge.columns import BRAKE_COUNTS

_LINE_ORDER = ("received_at", "file_id", "line_no")
_LINE_TYPE = "struct<received_at: timestamp_ntz, file_id: bigint, line_no: int>"


def with_null_line(counts: DataFrame) -> DataFrame:
    """Conform counts to the :func:`get_latest_counts` schema, with a null ``line`` that any correction supersedes."""
    return counts.select(
        "trip_id", *BRAKE_COUNTS, lit(None).cast(_LINE_TYPE).alias("line")
    )


def get_latest_counts(lines: DataFrame) -> DataFrame:
    """Return the latest brake counts for each trip, with their delivery ordering key as ``line``."""
    versioned_counts = struct(struct(*_LINE_ORDER).alias("line"), *BRAKE_COUNTS)
    return (
        lines.groupBy("trip_id")
        .agg(F.max(versioned_counts).alias("latest"))
        .select("trip_id", "latest.*")
    )


def filter_unapplied_counts(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the counts whose ``line`` is newer than any already applied to their trip's stored rows."""
    applied = (
        stored.filter(col("line").isNotNull())
        .groupBy("trip_id")
        .agg(F.max("line").alias("applied"))
    )
    is_newer = col("applied").isNull() | (col("line") > col("applied"))
    return latest.join(applied, "trip_id", "left").filter(is_newer).drop("applied")
