"""The aggressiveness label: the sum of a trip's percentile buckets for its two hard-brake rates, from 2 to 200."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

from tripgauge.columns import BUCKETS, RATES, SCORE, TRIP_KEYS
from tripgauge.functions.search import count_thresholds_below
from tripgauge.operators.ranking import (
    ROW_ID,
    compute_exact_quantiles,
    assign_ntiles,
    with_row_ids,
)
from tripgauge.operators.statistics import approximate_percentiles

N_BUCKETS = 100

Cuts = Mapping[str, Sequence[float]]


def _with_sum(
    df: DataFrame, buckets: Mapping[str, Column], score_col: str
) -> DataFrame:
    first, second = buckets
    return df.withColumns(dict(buckets)).withColumn(score_col, col(first) + col(second))


def with_label(
    trips: DataFrame, batch_by: Sequence[str] = (), n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Add exact ntile buckets for both rates and their sum, ranking within each ``batch_by`` group.

    IDs break ties, so equal rates may get different buckets. A null rate gives a null bucket and score.
    """
    trips = with_row_ids(trips)
    orderings = [
        [rate, *TRIP_KEYS, isnull(other), other, ROW_ID]
        for rate, other in zip(RATES, reversed(RATES))
    ]
    return _with_sum(
        trips,
        dict(zip(BUCKETS, assign_ntiles(trips, orderings, n_buckets, batch_by))),
        SCORE,
    )


def with_label_from_cuts(
    df: DataFrame, cuts: Cuts, bucket_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Label rows without a shuffle: a rate's bucket is 1 plus the number of cut points below it."""
    return _with_sum(
        df,
        {
            name: count_thresholds_below(col(rate), cuts[rate]) + 1
            for name, rate in zip(bucket_cols, RATES)
        },
        score_col,
    )


def fair_cuts(trips: DataFrame) -> Cuts:
    """Compute exact percentile cut points for both rates, so that equal rates get the same bucket."""
    return compute_exact_quantiles(trips, RATES, N_BUCKETS)


def approximate_cuts(trips: DataFrame) -> Cuts:
    """Estimate percentile cut points for both rates from mergeable sketches, in one pass and without a sort."""
    percentiles = (
        approximate_percentiles(trips, RATES, range(1, N_BUCKETS)).dropna().collect()
    )
    return {
        rate: sorted(row.estimate for row in percentiles if row.name == rate)
        for rate in RATES
    }


def compute_bucket_bounds(labelled: DataFrame) -> DataFrame:
    """Compute the row count and the minimum and maximum rate of each bucket. Returns at most 200 rows."""
    bucket_structs = [
        struct(
            lit(rate).alias("rate_name"),
            col(bucket).alias("bucket"),
            col(rate).alias("rate"),
        )
        for rate, bucket in zip(RATES, BUCKETS)
    ]
    return (
        labelled.select(inline(array(*bucket_structs)))
        .filter(col("rate").isNotNull())
        .groupBy("rate_name", "bucket")
        .agg(
            count("*").alias("n_rows"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
    )


def with_label_from_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Label rows using a fleet's bucket bounds.

    Each rate gets the lowest bucket whose upper bound is at least that rate, or the highest bucket if there is none.
    """
    upper_bounds = bounds.select("rate_name", "max_rate").collect()

    def assign_bucket(rate: str) -> Column:
        cuts = sorted(
            bound.max_rate for bound in upper_bounds if bound.rate_name == rate
        )
        return (
            count_thresholds_below(col(rate), cuts[:-1]) + 1
            if cuts
            else lit(None).cast("int")
        )

    return _with_sum(
        df, {name: assign_bucket(rate) for name, rate in zip(BUCKETS, RATES)}, SCORE
    )


def get_score_band(score: Column) -> Column:
    """Classify a score as ``low``, ``mid`` or ``high``, each covering a third of the label's range."""
    return (
        when(score <= 67, "low")
        .when(score <= 134, "mid")
        .when(score.isNotNull(), "high")
    )
