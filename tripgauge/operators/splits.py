"""Deterministic random sampling: stratified splits, folds grouped by vehicle and column permutations.

Rows are ordered by a seeded hash of their IDs, so results are independent of input order and partitioning, and stable
across task retries.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, struct

from tripgauge.columns import SCORE, TRIP_KEYS
from tripgauge.functions.search import count_thresholds_below
from tripgauge.functions.values import seeded_sort_key
from tripgauge.operators.ranking import (
    POSITION,
    ROW_ID,
    Order,
    assign_parts,
    compute_exact_quantiles,
    assign_ntiles,
    with_position,
    with_row_ids,
)
from tripgauge.sources.storage import materialize

N_STRATA = 10
MAX_HISTOGRAM_VALUES = 10_000
SPLIT_SHARES = {"train": 60, "valid": 20, "test": 20}


def _random_order(rows: DataFrame, seed: int, *keys: str) -> Order:
    """Build a seeded random sort order on ``keys``, breaking ties by the other columns and finally by row ID."""
    return [
        seeded_sort_key(seed, *keys),
        seeded_sort_key(seed, *sorted(rows.drop(ROW_ID).columns)),
        ROW_ID,
    ]


def with_stratum(
    rows: DataFrame, target: str = SCORE, n_strata: int = N_STRATA
) -> DataFrame:
    """Drop rows with a null target and add its 0-based quantile bin as ``stratum``. Equal targets share a bin.

    Bins are derived from the target's histogram, falling back to ranking only for high-cardinality targets.
    """
    labelled = with_row_ids(rows.filter(col(target).isNotNull()))
    histogram = sorted(labelled.groupBy(target).count().head(MAX_HISTOGRAM_VALUES + 1))
    if len(histogram) > MAX_HISTOGRAM_VALUES:
        cut_points = compute_exact_quantiles(labelled, [target], n_strata)[target]
    else:
        scaled_cumsum = list(accumulate(count * n_strata for _, count in histogram))
        scaled_ranks = (
            [scaled_cumsum[-1] * i // n_strata for i in range(1, n_strata)]
            if histogram
            else []
        )
        cut_points = [
            float(histogram[bisect_left(scaled_cumsum, rank)][0])
            for rank in scaled_ranks
        ]
    return labelled.withColumn(
        "stratum", count_thresholds_below(col(target), cut_points)
    )


def with_split(
    rows: DataFrame,
    seed: int,
    target: str = SCORE,
    weights: Mapping[str, int] = SPLIT_SHARES,
) -> DataFrame:
    """Drop rows with a null target and add ``stratum`` and ``split``, with exact split proportions per stratum."""

    def get_split_sizes(n_rows: int) -> list[int]:
        bounds = [
            n_rows * cumulative // sum(weights.values())
            for cumulative in accumulate(weights.values(), initial=0)
        ]
        return [end - start for start, end in pairwise(bounds)]

    stratified = with_stratum(rows, target)
    (split_index,) = assign_parts(
        stratified,
        [_random_order(rows, seed, *TRIP_KEYS, target)],
        get_split_sizes,
        ["stratum"],
    )
    return stratified.withColumn("split", get(lit(list(weights)), split_index))


def with_vehicle_fold(rows: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Assign all rows of each vehicle to one 0-based ``fold``. Vehicle counts per fold differ by at most one."""
    vehicles = materialize(rows.select("vehicle_id").distinct())
    (bucket,) = assign_ntiles(
        vehicles, [[seeded_sort_key(seed, "vehicle_id"), "vehicle_id"]], n_folds
    )
    return rows.withColumn("fold", bucket - 1)


def with_donor(rows: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    """Add ``donor``, a struct of ``columns`` randomly permuted across the table. Each row is used exactly once."""
    rows = with_row_ids(rows)
    numbered = materialize(with_position(rows, _random_order(rows, seed, *TRIP_KEYS)))
    donors = numbered.select(
        col(POSITION).alias("number"), struct(*columns).alias("donor")
    )
    permuted = with_position(donors, [seeded_sort_key(seed, "number"), "number"])
    return numbered.join(permuted, POSITION).select(*rows.columns, "donor")
