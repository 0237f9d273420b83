"""Strict JSON parsing for string columns. Values are read as variants to avoid the type coercion of ``from_json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    substring_index,
    unix_micros,
    when,
    xxhash64,
)

from tripgauge.functions.times import MICROS_PER_SECOND, from_epoch_micros
from tripgauge.functions.values import finite_or_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

_LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Supported range in epoch seconds, covering the years 1 to 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def first_non_whitespace_char(text: Column) -> Column:
    """Return the first character that isn't JSON whitespace, or an empty string if there is none."""
    return regexp_extract(text, r"[^ \t\r\n]", 0)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON value.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel, which must parse as the second and last element. The sentinel is a hash of the text, so
    the input can't spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    values = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(values, 2, 2).eqNullSafe(array(sentinel))


def read_json(text: Column, data_type: str) -> Column:
    """Parse valid JSON into a struct of ``value`` and ``misfit``, the corrupt record (null if the schema matches)."""
    return from_json(
        concat(lit('{"value":'), text, lit("}")),
        f"value {data_type}, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def is_present(value: Column) -> Column:
    """Check that a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def _is_number(value: Column) -> Column:
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def as_integer(value: Column) -> Column:
    """Cast a JSON integer to bigint. Return null for any other variant."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Return null on overflow or for any other variant."""
    return when(_is_number(value), finite_or_null(value.try_cast("double")))


def as_text(value: Column) -> Column:
    """Extract a JSON string. Return null for any other variant."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_time(value: Column) -> Column:
    """Parse epoch seconds or ISO-8601 text as a UTC timestamp. Return null for other variants and invalid dates."""
    seconds = value.try_cast("decimal(18,6)")
    numeric_micros = when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        (seconds * MICROS_PER_SECOND).cast("bigint"),
    )

    text = value.try_cast("string")
    is_naive = text.rlike(rf"\A{_LOCAL_TIME_PATTERN}\z")
    has_tz = text.rlike(rf"\A{_LOCAL_TIME_PATTERN}{_TIMEZONE_PATTERN}\z")
    text_with_tz = when(is_naive, concat(text, lit("Z"))).when(has_tz, text)
    text_micros = unix_micros(text_with_tz.try_cast("timestamp_ltz"))
    return from_epoch_micros(
        when(_is_number(value), numeric_micros).otherwise(text_micros)
    )
