"""Parsing and validation of event-count CSV files, each stored as a single string value."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    lit,
    nullif,
    posexplode_outer,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from tripgauge.columns import BRAKE_COUNTS, EVENT_COUNTS
from tripgauge.functions import csv_text
from tripgauge.functions.values import prevent_filter_pushdown
from tripgauge.sources.deliveries import deduplicate_deliveries

_KNOWN_COLUMNS = ("trip_id", *EVENT_COUNTS)
_REQUIRED_COLUMNS = ("trip_id", *BRAKE_COUNTS)


def _explode_data_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line.

    ``width`` is the header's column count, and ``places`` holds the 1-based positions of the known columns.
    """
    header_line = regexp_replace(get("lines", 0), "\\A\ufeff", "")
    positions = [
        nullif(array_position("header", name), lit(0)).cast("int").alias(name)
        for name in _KNOWN_COLUMNS
    ]
    return (
        deduplicate_deliveries(files, "file_id")
        .withColumn("lines", csv_text.split_lines(col("content")))
        .withColumn(
            "header", transform(csv_text.split_cells(header_line), csv_text.unquote)
        )
        .withColumns({"width": array_size("header"), "places": struct(*positions)})
        .select(
            "file_id",
            "received_at",
            "width",
            "places",
            posexplode_outer("lines").alias("index", "line_text"),
        )
        .filter((col("index") > 0) & (col("line_text") != ""))
        .withColumn("line_no", col("index") + 1)
    )


def check_count_lines(files: DataFrame) -> DataFrame:
    """Parse and validate the data lines of each distinct file, resolving columns from that file's header.

    Returns ``file_id``, ``received_at``, ``line_no``, ``line_text``, ``trip_id``, the eight counts and ``reason``:
    null for a valid line, otherwise ``bad_header``, ``cell_count``, ``no_trip_id`` or ``bad_number``.
    """
    cells = {
        name: csv_text.parse_cell(try_element_at("cells", col("places")[name]))
        for name in _KNOWN_COLUMNS
    }
    parsed_counts = struct(
        *[csv_text.parse_decimal(col(name)).alias(name) for name in EVENT_COUNTS]
    )
    parse_failures = [
        col(name).isNotNull() & col("numbers")[name].isNull() for name in EVENT_COUNTS
    ]
    reason = (
        when(
            ~reduce(
                and_, [col("places")[name].isNotNull() for name in _REQUIRED_COLUMNS]
            ),
            "bad_header",
        )
        .when(~array_size("cells").eqNullSafe(col("width")), "cell_count")
        .when(col("trip_id").isNull(), "no_trip_id")
        .when(reduce(or_, parse_failures), "bad_number")
    )
    return (
        _explode_data_lines(files)
        .withColumn("cells", csv_text.split_cells(col("line_text")))
        .withColumns(cells)
        .withColumn("numbers", parsed_counts)
        .withColumn("reason", prevent_filter_pushdown(reason))
        .select(
            "file_id",
            "received_at",
            "line_no",
            "line_text",
            "trip_id",
            "numbers.*",
            "reason",
        )
    )


def get_valid_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that passed validation, with their parsed counts."""
    return checked.filter(col("reason").isNull()).drop("reason", "line_text")


def get_rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return checked.filter(col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", "line_text"
    )
