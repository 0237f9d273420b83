"""Lookups in small sorted lists embedded in the query plan, with no join or shuffle."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, from_json, lit, try_element_at, when
from pyspark.sql.types import ArrayType, DataType, DoubleType


def array_literal(items: Sequence[object], item_type: DataType) -> Column:
    """Build an array literal from JSON-serializable items. Unlike ``lit``, it takes structs and is fast on long lists."""
    return from_json(lit(json.dumps(list(items))), ArrayType(item_type))


def find_partition_point(
    items: Sequence[object], item_type: DataType, predicate: Callable[[Column], Column]
) -> Column:
    """Count the items that match ``predicate`` using binary search. All matching items must come first."""
    if not items:
        return lit(0)
    array = array_literal(items, item_type)
    steps = [2**power for power in reversed(range(len(items).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            predicate(try_element_at(array, index + step)), index + step
        ).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)


def count_thresholds_below(value: Column, thresholds: Sequence[float]) -> Column:
    """Count the ``thresholds`` (sorted ascending) strictly below the value. Return null for a null value."""
    return when(
        value.isNotNull(),
        find_partition_point(
            thresholds, DoubleType(), lambda threshold: threshold < value
        ),
    )


def is_in_integers(column: str, values: Iterable[int]) -> Column:
    """Build the equivalent of ``isin`` for a long list of integers."""
    in_list = ", ".join(f"{value:d}L" for value in values)
    return expr(f"`{column}` IN ({in_list})") if in_list else lit(False)
