"""Source table schemas. All columns are nullable, and any table may contain duplicate rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripgauge.columns import ENGINE_READINGS, EVENT_COUNTS

ID = LongType()
INDEX = IntegerType()
NUMBER = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _numeric_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, NUMBER)


TREE_NODE = _struct(
    tree_no=INDEX,
    node_no=INDEX,
    feature=TEXT,
    threshold=NUMBER,
    if_less=INDEX,
    if_not_less=INDEX,
    if_missing=INDEX,
    weight=NUMBER,
)

SCHEMAS = {
    "trip": _struct(
        vehicle_id=ID, trip_id=TEXT, datetime=TIME, velocity=NUMBER, received_at=TIME
    ),
    "drive": _struct(
        vehicle_id=ID,
        trip_id=TEXT,
        datetime=TIME,
        **_numeric_fields(ENGINE_READINGS),
        received_at=TIME,
    ),
    "accel": _struct(trip_id=TEXT, **_numeric_fields(EVENT_COUNTS)),
    "accel_files": _struct(file_id=ID, received_at=TIME, content=TEXT),
    "scoring_requests": _struct(request_id=ID, received_at=TIME, payload=TEXT),
    "scoring_calls": _struct(call_id=ID, received_at=TIME, vehicle_id=ID, trip_id=TEXT),
    "saved_models": _struct(
        model_version=ID,
        registered_at=TIME,
        base_score=NUMBER,
        features=ArrayType(TEXT),
        nodes=ArrayType(TREE_NODE),
    ),
}
