"""JSON handling for the scoring service: requests contain trip-table rows, and replies contain their scores.

Each request is validated and answered within a single row, which needs no shuffle and works for batch and streaming.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    forall,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from tripgauge.columns import (
    BRAKE_COUNTS,
    SENSOR_FEATURES,
    TRIP_TABLE_COLUMNS,
    TRIP_TIMES,
)
from tripgauge.functions import json_text
from tripgauge.functions.values import prevent_filter_pushdown, format_decimal
from tripgauge.sources.deliveries import deduplicate_deliveries

REPLY_DECIMALS = 4
# Each payload is built in a single task and takes about 100 MB at this limit.
MAX_PAYLOAD_RECORDS = 200_000

# Maps each declared record field to the parser for its only allowed JSON type.
RECORD_FIELDS = {
    "vehicle_id": json_text.as_integer,
    "trip_id": json_text.as_text,
    **dict.fromkeys(TRIP_TIMES, json_text.as_time),
    **dict.fromkeys((*SENSOR_FEATURES, *BRAKE_COUNTS), json_text.as_number),
}
_RAW_RECORD_TYPE = "struct<{}>".format(
    ", ".join(f"{name}: variant" for name in RECORD_FIELDS)
)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming requests by ``request_id``."""
    return deduplicate_deliveries(requests, "request_id")


def check_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate payloads containing a single JSON object or an array of objects.

    An accepted request gets ``records``, an array of typed records. A rejected one keeps its ``payload`` and gets a
    ``reason``: ``no_payload``, ``malformed``, ``bad_shape`` or ``bad_field``. Any invalid record rejects the request.
    """
    payload = col("payload")
    as_array = when(
        json_text.first_non_whitespace_char(payload) == "{",
        concat(lit("["), payload, lit("]")),
    )
    parsed = requests.withColumn(
        "json",
        json_text.read_json(as_array.otherwise(payload), f"array<{_RAW_RECORD_TYPE}>"),
    )
    has_only_objects = forall("json.value", lambda record: record.isNotNull())
    return _validate_records(parsed, when(has_only_objects, col("json.value")))


def check_column_requests(requests: DataFrame) -> DataFrame:
    """Like :func:`check_requests`, but for columnar payloads: a JSON object with an array in a declared field.

    All declared fields present in the object must be arrays of equal length. Non-columnar requests are filtered out.
    """
    fields = {name: col("json.value")[name] for name in RECORD_FIELDS}
    arrays = {name: col(f"all_{name}") for name in RECORD_FIELDS}
    invalid_size = lit(-1)
    sizes = [
        when(fields[name].isNotNull(), coalesce(array_size(arrays[name]), invalid_size))
        for name in fields
    ]
    parsed = (
        requests.filter(json_text.first_non_whitespace_char(col("payload")) == "{")
        .withColumn(
            "json",
            prevent_filter_pushdown(
                json_text.read_json(col("payload"), _RAW_RECORD_TYPE)
            ),
        )
        .withColumns(
            {
                f"all_{name}": field.try_cast("array<variant>")
                for name, field in fields.items()
            }
        )
        .withColumn("sizes", prevent_filter_pushdown(F.array(*sizes)))
        .filter(array_max("sizes") >= 0)
    )
    sizes_match = (array_min("sizes") >= 0) & (array_min("sizes") == array_max("sizes"))
    empty_array = F.array().cast("array<variant>")
    zipped = arrays_zip(
        *[coalesce(array, empty_array).alias(name) for name, array in arrays.items()]
    )
    return _validate_records(parsed, when(sizes_match, zipped)).filter(
        ~col("reason").eqNullSafe("malformed")
    )


def _cast_record(raw: Column) -> Column:
    return struct(
        *[parse(raw[name]).alias(name) for name, parse in RECORD_FIELDS.items()]
    )


def _has_cast_failure(raw: Column, typed: Column) -> Column:
    return reduce(
        or_,
        [
            typed[name].isNull() & json_text.is_present(raw[name])
            for name in RECORD_FIELDS
        ],
    )


def _validate_records(parsed: DataFrame, raw_records: Column) -> DataFrame:
    """Cast each request's records and set any rejection reason. ``raw_records`` is null for an invalid shape."""
    payload = col("payload")
    bad_field = (
        array_contains(zip_with("raw", "typed", _has_cast_failure), True)
        | col("json.misfit").isNotNull()
    )
    reason = (
        when(
            payload.isNull() | (json_text.first_non_whitespace_char(payload) == ""),
            "no_payload",
        )
        .when(~json_text.is_json(payload), "malformed")
        .when(col("raw").isNull(), "bad_shape")
        .when(bad_field, "bad_field")
    )
    return (
        parsed.withColumn("raw", raw_records)
        .withColumn("typed", transform("raw", _cast_record))
        .withColumn("reason", prevent_filter_pushdown(reason))
        .select(
            "request_id",
            "received_at",
            "reason",
            when(col("reason").isNotNull(), payload).alias("payload"),
            when(col("reason").isNull(), col("typed")).alias("records"),
        )
    )


def explode_request_records(checked: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode accepted requests into one row per record, with its position in the payload as ``record_no``."""
    return (
        checked.select(
            "request_id",
            *extra_cols,
            posexplode_outer("records").alias("record_no", "record"),
        )
        .filter(col("record_no").isNotNull())
        .select("request_id", "record_no", "record.*", *extra_cols)
    )


def rejected_requests(checked: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their raw payload and rejection reason."""
    return checked.filter(col("reason").isNotNull()).select(
        "request_id", "received_at", "reason", "payload"
    )


def build_replies(scored: DataFrame) -> DataFrame:
    """Return each request's acceptance flag and, if accepted, a JSON array of its predictions in payload order."""
    predictions = transform(
        "records.prediction",
        lambda prediction: format_decimal(prediction, REPLY_DECIMALS),
    )
    return scored.select(
        "request_id",
        col("reason").isNull().alias("accepted"),
        array_size("records").alias("n_records"),
        concat(lit("["), array_join(predictions, ","), lit("]")).alias("reply"),
    )


def to_payloads(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Serialise each group of stored trip-table rows into one request payload, ordered by start time and trip ID.

    Raises ``ValueError`` before collecting any records if a group is too large for a single task.
    """
    if (
        oversized := trips.groupBy(*group_cols)
        .count()
        .filter(col("count") > MAX_PAYLOAD_RECORDS)
        .first()
    ):
        raise ValueError(
            f"The payload {oversized.asDict()} is too large. Give max_records, at most {MAX_PAYLOAD_RECORDS}, "
            "to have it cut into parts."
        )
    record_json = to_json(
        struct(*TRIP_TABLE_COLUMNS),
        {
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
            "ignoreNullFields": "true",
        },
    )
    records = sort_array(
        collect_list(struct("min_time", "trip_id", record_json.alias("text")))
    )
    return (
        trips.groupBy(*group_cols)
        .agg(records.alias("records"))
        .select(
            *group_cols,
            array_size("records").alias("n_records"),
            element_at("records", 1)["trip_id"].alias("first_trip_id"),
            element_at("records", -1)["trip_id"].alias("last_trip_id"),
            concat(lit("["), array_join("records.text", ","), lit("]")).alias(
                "payload"
            ),
        )
    )
