"""Read source tables, validating their columns and types before processing starts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from tripgauge.functions.times import from_instant
from tripgauge.sources.schemas import ID, NUMBER, SCHEMAS, TIME

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "nullValue": "NA",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_columns(df: DataFrame, columns: Sequence[str], label: str) -> None:
    """Raise :class:`SchemaError` if ``df`` is missing any of ``columns``. Names are case-sensitive."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{label} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def read_source(
    spark: SparkSession, name: str, path: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read the given columns of a source (all declared columns by default), cast to their declared types.

    Paths ending in ``.csv`` or ``.csv.gz`` are read as CSV with a header, all others as Parquet. Columns are resolved
    by name. All files in a CSV directory must have the same header; a mismatch fails instead of misaligning columns.
    """
    fields = [SCHEMAS[name][column] for column in columns or SCHEMAS[name].names]
    is_csv = path.rstrip("/").lower().endswith((".csv", ".csv.gz"))
    df = (
        spark.read.csv(path, enforceSchema=False, **_CSV_DIALECT)
        if is_csv
        else spark.read.parquet(path)
    )
    label = f"Source {name!r} at {path}"
    require_columns(df, [field.name for field in fields], label)
    if is_csv:
        return df.select(*[col(field.name).cast(field.dataType) for field in fields])
    return df.select(
        *[
            _cast_to_declared_type(field, df.schema[field.name].dataType, label)
            for field in fields
        ]
    )


def _cast_to_declared_type(field: StructField, actual: DataType, label: str) -> Column:
    """Cast a column from a compatible type (narrower numeric, zoned timestamp or epoch seconds), or raise."""
    column = col(field.name)
    expected = field.dataType
    if actual.simpleString() == expected.simpleString():
        return column
    if (expected == NUMBER and isinstance(actual, NumericType)) or (
        expected == ID and isinstance(actual, IntegralType)
    ):
        return column.cast(expected)
    if expected == TIME and isinstance(actual, TimestampType):
        return from_instant(column).alias(field.name)
    if expected == TIME and isinstance(actual, NumericType):
        return from_instant(timestamp_seconds(column)).alias(field.name)
    raise SchemaError(
        f"{label} holds {field.name} as {actual.simpleString()}, not as {expected.simpleString()}"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV directory in the dialect that :func:`read_source` expects."""
    df.write.csv(path, mode="overwrite", **_CSV_DIALECT)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from sequences or mappings. Uses Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
