"""Column profiling: distinct counts, quantiles, correlations, drift and activity."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    log,
    posexplode,
    regr_count,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripgauge.columns import SAMPLE_KEYS, TRIP_KEYS
from tripgauge.functions.metrics import pearson
from tripgauge.functions.search import array_literal, count_thresholds_below
from tripgauge.functions.values import zero_as_null
from tripgauge.operators.features import replace_zeros_with_null
from tripgauge.operators.ranking import (
    compute_exact_quantiles,
    get_values_at_positions,
    with_row_ids,
)
from tripgauge.sources.tables import create_small_dataframe

QUANTILE_SKETCH_SIZE = 16_384  # A rank error of 0.02 percent.
DISTINCT_SKETCH_BITS = 14  # A standard error of 0.8 percent.
SKETCH_MERGE_GROUPS = 256

DRIFT_BINS = 10
DRIFT_DECIMALS = 6
DRIFT_SMOOTHING = 0.5

_COLUMN_PAIR = "i int, j int, name_a string, name_b string"


def _aggregate_to_rows(
    df: DataFrame, agg_specs: Sequence[dict[str, Column]]
) -> DataFrame:
    """Compute several sets of identically named aggregates in one pass. Return one row per set, even on empty input."""
    structs = [
        struct(*[expr.alias(name) for name, expr in spec.items()]) for spec in agg_specs
    ]
    return df.agg(array(*structs).alias("reports")).select(inline("reports"))


def compute_column_counts(df: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count for every column."""
    agg_specs = [
        {
            "column_name": lit(name),
            "n_rows": F.count("*"),
            "n_null": F.count("*") - F.count(name),
            "n_distinct": count_distinct(name),
        }
        for name in df.columns
    ]
    return _aggregate_to_rows(df, agg_specs)


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles with KLL sketches, returning one row per column and percentile.

    Sketches are merged in two stages so that no single task receives all of them.
    """
    sketches = df.groupBy(
        (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("group")
    ).agg(
        *[
            kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)
            for name in columns
        ]
    )
    agg_specs = [
        {"name": lit(name), "sketch": kll_merge_agg_double(name, QUANTILE_SKETCH_SIZE)}
        for name in columns
    ]
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    return (
        _aggregate_to_rows(sketches, agg_specs)
        .withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .select(
            "name", "n_values", when(col("n_values") > 0, estimates).alias("estimates")
        )
        .select("*", posexplode(lit(list(percentiles))).alias("index", "pct"))
        .select("name", "pct", "n_values", get("estimates", "index").alias("estimate"))
    )


def estimate_daily_activity(speed: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Return daily sample counts and approximate distinct vehicle and trip counts.

    The trailing vehicle count is computed by merging the daily HLL sketches.
    """
    daily_stats = (
        speed.dropna(subset=list(SAMPLE_KEYS))
        .groupBy(to_date("datetime").alias("day"))
        .agg(
            F.count("*").alias("samples"),
            hll_sketch_agg("vehicle_id", DISTINCT_SKETCH_BITS).alias("vehicles"),
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64(*TRIP_KEYS), DISTINCT_SKETCH_BITS)
            ).alias("trips"),
        )
    )

    def get_same_day_value(value: Column) -> Column:
        return F.max(when(col("day") == col("sample_date"), value))

    return (
        daily_stats.withColumn(
            "sample_date", explode(sequence("day", date_add("day", trailing_days - 1)))
        )
        .groupBy("sample_date")
        .agg(
            get_same_day_value(col("samples")).alias("n_samples"),
            get_same_day_value(hll_sketch_estimate("vehicles")).alias(
                "approx_vehicles"
            ),
            get_same_day_value(col("trips")).alias("approx_trips"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias(
                f"approx_vehicles_{trailing_days}d"
            ),
        )
        .filter(col("n_samples").isNotNull())
    )


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's null and zero counts, and the min, max, mean and exact median of its remaining values."""
    df = with_row_ids(df.select(*features))
    middle_values = get_values_at_positions(
        replace_zeros_with_null(df, features),
        features,
        lambda n: [(n + 1) // 2, n // 2 + 1],
    )

    def build_agg_spec(name: str) -> dict[str, Column]:
        nonzero = zero_as_null(col(name))
        return {
            "feature": lit(name),
            "n_null": F.count("*") - F.count(name),
            "n_zero": F.count(name) - F.count(nonzero),
            "n_used": F.count(nonzero),
            "min_value": F.min(nonzero),
            "max_value": F.max(nonzero),
            "mean_value": avg(nonzero),
            "median_value": lit(
                sum(middle_values[name]) / 2 if middle_values[name] else None
            ).cast("double"),
        }

    return _aggregate_to_rows(df, [build_agg_spec(name) for name in features])


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null."""
    names = sorted(columns)
    values = df.select(array(*names).cast("array<double>").alias("values"))
    # Append a null row so that every pair appears in the result even when the input is empty.
    values = values.union(
        create_small_dataframe(df.sparkSession, [[None]], "values array<double>")
    )
    pairs = [
        {"i": i, "j": j, "name_a": a, "name_b": b}
        for (i, a), (j, b) in combinations(enumerate(names), 2)
    ]
    a, b = col("a"), col("b")
    return (
        values.select(
            "values", inline(array_literal(pairs, StructType.fromDDL(_COLUMN_PAIR)))
        )
        .withColumns({"a": get("values", "i"), "b": get("values", "j")})
        .groupBy("name_a", "name_b")
        .agg(regr_count(a, b).alias("n_pairs"), pearson(a, b).alias("pearson_r"))
    )


def compute_stability_indexes(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index (PSI) over exact baseline deciles and a missing-value bin."""
    rounded = [
        F.round(zero_as_null(col(name)), DRIFT_DECIMALS).alias(name)
        for name in features
    ]
    baseline = with_row_ids(baseline.select(*rounded))
    current = current.select(*rounded)
    cut_points = compute_exact_quantiles(baseline, features, DRIFT_BINS)
    bins = [
        coalesce(
            count_thresholds_below(col(name), cut_points[name]), lit(DRIFT_BINS)
        ).alias(name)
        for name in features
    ]

    def bin_and_tag(df: DataFrame, in_base: int, in_new: int) -> DataFrame:
        binned = df.select(*bins).unpivot([], list(features), "feature", "bin")
        return binned.withColumns({"in_base": lit(in_base), "in_new": lit(in_new)})

    all_bins = baseline.sparkSession.range(DRIFT_BINS + 1, numPartitions=1).select(
        explode(lit(list(features))).alias("feature"), col("id").alias("bin")
    )
    counts = (
        all_bins.withColumns({"in_base": lit(0), "in_new": lit(0)})
        .unionByName(bin_and_tag(baseline, 1, 0))
        .unionByName(bin_and_tag(current, 0, 1))
        .groupBy("feature", "bin")
        .agg(F.sum("in_base").alias("in_base"), F.sum("in_new").alias("in_new"))
    )

    def get_smoothed_share(count: Column, total_column: str) -> Column:
        return (count + DRIFT_SMOOTHING) / (
            col(total_column) + DRIFT_SMOOTHING * (DRIFT_BINS + 1)
        )

    def add_psi_term(acc: Column, bin_counts: Column) -> Column:
        expected = get_smoothed_share(bin_counts["in_base"], "n_base")
        actual = get_smoothed_share(bin_counts["in_new"], "n_new")
        return acc + (actual - expected) * log(actual / expected)

    histograms = counts.groupBy("feature").agg(
        F.sum("in_base").alias("n_base"),
        F.sum("in_new").alias("n_new"),
        sort_array(collect_list(struct("bin", "in_base", "in_new"))).alias("bins"),
    )
    psi = aggregate("bins", lit(0.0), add_psi_term)
    return histograms.select("feature", "n_base", "n_new", psi.alias("stability_index"))
