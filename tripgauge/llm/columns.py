"""Column expressions shared by several operators. They all run in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    from_json,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, matching ``bytes.split``."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark doesn't reuse subexpressions in higher-order functions."""
    return transform(array(value), lambda x: func(x))[0]


def nested_literal(value: object, schema: str) -> Column:
    """Build a single literal from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), schema)


def draw(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)
