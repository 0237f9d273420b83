"""Exact table-wide ranks, buckets and quantiles without a global sort.

A window runs one task per partition, which scales poorly when it is unpartitioned or has a few large partitions. This
module range-partitions rows using a bounded sample of sort keys, then counts each range exactly so that ranges can be
numbered independently. Buckets and quantiles need only the keys at a few positions: only the ranges containing those
positions are shuffled, and rows are bucketed by comparison with the boundary keys. Sampling affects how work is
distributed, never the result.

These functions trigger Spark jobs and scan their input several times, so it should be materialized. ``groups`` are
non-null, low-cardinality columns such as months or strata; a group can be any size, as it can span many ranges.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import LongType

from tripgauge.functions.search import (
    array_literal,
    find_partition_point,
    is_in_integers,
)
from tripgauge.functions.values import prevent_filter_pushdown
from tripgauge.operators.partitioning import broadcast_if_small
from tripgauge.sources.storage import materialize

ROW_ID = "_row_id"
POSITION = "position"
_COPIES = "_copies"

# Inputs of up to ONE_RANGE_ROWS rows use a single range. Larger inputs use many small ranges to minimize shuffled rows.
ONE_RANGE_ROWS = 50_000
ROWS_PER_RANGE = 1_000
MAX_RANGES = 10_000

Order = Sequence[Column | str]


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique row ID and materialize the result. Return the input unchanged if it already has row IDs.

    As the final sort key, the ID orders duplicate rows consistently across rankings and lets a large set of
    duplicates span several ranges.
    """
    if ROW_ID in rows.columns:
        return rows
    return materialize(rows.withColumn(ROW_ID, monotonically_increasing_id()))


def _key(order: Order) -> Column:
    fields = [col(field) if isinstance(field, str) else field for field in order]
    return struct(*[field.alias(f"k{index}") for index, field in enumerate(fields)])


class _RangePartitions:
    """Rows range-partitioned by ``_key``, whose first ``n_group_fields`` fields identify the group.

    If a ``_copies`` column is present, each row occupies that many positions.
    """

    def __init__(self, rows: DataFrame, n_group_fields: int = 0) -> None:
        groups = [f"_key.k{index}" for index in range(n_group_fields)]
        self._has_copies = _COPIES in rows.columns
        if (n_rows := self._divide(rows, [], groups)) > ONE_RANGE_ROWS:
            sample = rows.sample(min(1 / ROWS_PER_RANGE, MAX_RANGES / n_rows), seed=0)
            bounds = (
                sample.orderBy("_key")
                .limit(2 * MAX_RANGES)
                .select(to_json("_key"))
                .collect()
            )
            self._divide(rows, [json.loads(key_json) for (key_json,) in bounds], groups)

    def _divide(self, rows: DataFrame, bounds: list[dict], groups: list[str]) -> int:
        """Partition rows at ``bounds``, count the positions in each range, and return the total row count."""
        self.key_type = rows.schema["_key"].dataType
        range_index = find_partition_point(
            bounds, self.key_type, lambda bound: bound <= col("_key")
        )
        self._rows = rows.withColumn("_range", prevent_filter_pushdown(range_index))
        range_sizes, self.group_sizes = [0] * (len(bounds) + 1), Counter()
        n_positions = F.sum(_COPIES) if self._has_copies else count("*")
        range_counts = (
            self._rows.groupBy("_range", *groups).agg(n_positions, count("*")).collect()
        )
        for index, *group, size, _ in range_counts:
            range_sizes[index] += size
            self.group_sizes[tuple(group)] += size
        self._rows_before = list(accumulate(range_sizes, initial=0))
        return sum(n_rows for *_, n_rows in range_counts)

    def numbered(self) -> DataFrame:
        """Return the rows with their 1-based global position. A row with ``_copies`` gets its last position."""
        range_offset = get(array_literal(self._rows_before, LongType()), "_range")
        window = (
            Window.partitionBy("_range")
            .orderBy("_key")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        local_position = (F.sum(_COPIES) if self._has_copies else row_number()).over(
            window
        )
        return self._rows.withColumn(POSITION, range_offset + local_position)

    def keys_at(
        self, positions_fn: Callable[[int], Sequence[int]]
    ) -> dict[tuple, list[dict]]:
        """Return the keys at ``positions_fn(group_size)`` for each group, in group order.

        Positions past the end of a group overflow into the next group.
        """
        positions_by_group, offset = {}, 0
        for group, size in sorted(self.group_sizes.items()):
            positions_by_group[group] = [
                offset + pos
                for pos in positions_fn(size)
                if offset + pos <= self._rows_before[-1]
            ]
            offset += size
        all_positions = {
            pos for positions in positions_by_group.values() for pos in positions
        }
        range_indexes = {
            bisect_left(self._rows_before, pos) - 1 for pos in all_positions
        }
        matched = self.numbered().filter(
            is_in_integers("_range", range_indexes)
            & self._takes_any(sorted(all_positions))
        )
        key_by_end = dict(matched.select(POSITION, to_json("_key")).collect())
        ends = sorted(key_by_end)
        key_by_position = {
            pos: json.loads(key_by_end[ends[bisect_left(ends, pos)]])
            for pos in all_positions
        }
        return {
            group: [key_by_position[pos] for pos in positions]
            for group, positions in positions_by_group.items()
        }

    def _takes_any(self, places: Sequence[int]) -> Column:
        """Return whether a numbered row occupies any position in ``places``, which must be sorted ascending."""
        if not self._has_copies:
            return is_in_integers(POSITION, places)

        def count_up_to(position: Column) -> Column:
            return find_partition_point(
                places, LongType(), lambda target: target <= position
            )

        return count_up_to(col(POSITION)) > count_up_to(col(POSITION) - col(_COPIES))


def _stack_rankings(
    rows: DataFrame, orders: Sequence[Order], groups: Sequence[str]
) -> tuple[list[Column], DataFrame]:
    """Combine several rankings as groups of one sort order so that they share scans.

    A row is excluded from a ranking if its first sort field is null.
    """
    keys = [_key([lit(index), *groups, *order]) for index, order in enumerate(orders)]
    keys = [when(key[f"k{1 + len(groups)}"].isNotNull(), key) for key in keys]
    return keys, rows.select(explode(array(*keys)).alias("_key")).filter(
        col("_key").isNotNull()
    )


def assign_parts(
    rows: DataFrame,
    orders: Sequence[Order],
    sizes_fn: Callable[[int], Sequence[int]],
    groups: Sequence[str] = (),
) -> list[Column]:
    """Split each group into consecutive parts and return a 0-based part index column for each sort order.

    Args:
        rows: Materialized input.
        orders: Unique ascending sort keys, all with the same types. Rows whose first key is null get a null index.
        sizes_fn: Maps a group's row count to its part sizes. Must always return the same number of sizes, which may
            be zero.
        groups: Grouping columns. Each group is split independently.
    """
    keys, stacked = _stack_rankings(rows, orders, groups)
    ranges = _RangePartitions(stacked, 1 + len(groups))
    bounds_by_group = ranges.keys_at(
        lambda n_rows: list(accumulate(sizes_fn(n_rows)[:-1], initial=1))
    )
    lower_bounds = [
        key for group_bounds in bounds_by_group.values() for key in group_bounds
    ]

    def get_part_index(key: Column) -> Column:
        insertion_point = find_partition_point(
            lower_bounds, ranges.key_type, lambda bound: bound <= key
        )
        return prevent_filter_pushdown(
            when(key.isNotNull(), (insertion_point - 1) % len(sizes_fn(1)))
        )

    return [get_part_index(key) for key in keys]


def assign_ntiles(
    rows: DataFrame, orders: Sequence[Order], n_buckets: int, groups: Sequence[str] = ()
) -> list[Column]:
    """Return the 1-based ``ntile`` bucket for each sort order. Sizes differ by at most one, larger buckets first."""

    def get_bucket_sizes(n_rows: int) -> list[int]:
        return [
            n_rows // n_buckets + (bucket < n_rows % n_buckets)
            for bucket in range(n_buckets)
        ]

    return [
        part_index + 1
        for part_index in assign_parts(rows, orders, get_bucket_sizes, groups)
    ]


def get_values_at_positions(
    rows: DataFrame,
    columns: Sequence[str],
    positions_fn: Callable[[int], Sequence[int]],
) -> dict[str, list]:
    """Return each column's values at the 1-based positions ``positions_fn(n)`` among its n ascending non-null values.

    Duplicates are counted and ranked once, so the number of bounds collected to the driver scales with cardinality.
    """
    _, stacked = _stack_rankings(
        rows, [[col(name).cast("double")] for name in columns], ()
    )
    value_counts = (
        stacked.select("_key.*").groupBy("k0", "k1").agg(count("*").alias(_COPIES))
    )
    keys_by_group = _RangePartitions(
        materialize(value_counts.select(struct("k0", "k1").alias("_key"), _COPIES)), 1
    ).keys_at(positions_fn)
    return {
        name: [float(key["k1"]) for key in keys_by_group.get((index,), [])]
        for index, name in enumerate(columns)
    }


def compute_exact_quantiles(
    rows: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return each column's values at positions ``ceil(i * n / n_bins)`` for i from 1 to ``n_bins - 1``.

    A value with k of the n values strictly below it has ``floor(n_bins * k / n)`` cut points strictly below it.
    """
    return get_values_at_positions(
        rows,
        columns,
        lambda n_rows: [(i * n_rows + n_bins - 1) // n_bins for i in range(1, n_bins)],
    )


def with_position(rows: DataFrame, order: Order) -> DataFrame:
    """Add each row's 1-based ``position`` in ascending order, equivalent to a global ``row_number``."""
    return (
        _RangePartitions(rows.withColumn("_key", _key(order)))
        .numbered()
        .select(*rows.columns, POSITION)
    )


def with_descending_rank(rows: DataFrame, name: str, value: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a higher ``value``. Null values get a null rank."""
    rows_with_ids = with_row_ids(rows)
    numbered = with_position(
        rows_with_ids.select(value, ROW_ID).dropna(), [-col(value), ROW_ID]
    )
    ranks = materialize(numbered.groupBy(value).agg(F.min(POSITION).alias(name)))
    return rows_with_ids.join(broadcast_if_small(ranks), value, "left").select(
        *rows.columns, name
    )


def with_part_no(
    rows: DataFrame, keys: Sequence[str], order: Order, size: int
) -> DataFrame:
    """Split the sorted rows of each non-null key into chunks of ``size`` and add the 0-based index as ``part_no``."""
    numbered = materialize(with_position(with_row_ids(rows), [*keys, *order, ROW_ID]))
    start_positions = materialize(
        numbered.groupBy(*keys).agg(F.min(POSITION).alias("start"))
    )
    part_no = floor((col(POSITION) - col("start")) / size)
    return numbered.join(start_positions, list(keys)).select(
        *rows.columns, part_no.alias("part_no")
    )
