"""Evaluation of fitted models on prepared splits."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    sqrt,
    stddev,
    struct,
    when,
    zeroifnull,
)

from tripgauge.functions.metrics import pearson, rmse
from tripgauge.models.ensemble import TreeEnsemble
from tripgauge.models.scoring import compute_staged_errors, with_prediction
from tripgauge.operators.features import PreparedSplits
from tripgauge.operators.splits import with_donor

LOG_EVERY = 50

log = logging.getLogger(__name__)


def regression_metrics(label_col: str = "label") -> list[Column]:
    """Return aggregates for the label count and the Pearson correlation and RMSE of ``prediction``."""
    actual = col(label_col)
    predicted = col("prediction")
    return [
        count(actual).alias("n_rows"),
        pearson(actual, predicted).alias("pearson_r"),
        rmse(actual, predicted).alias("rmse"),
    ]


def evaluate_splits(splits: PreparedSplits, model: TreeEnsemble) -> DataFrame:
    """Compute correlation and RMSE per split, plus the baseline RMSE of predicting the mean training label."""
    train_mean = lit(splits.split("train").agg(avg("label")).first()[0])
    baseline = rmse(col("label"), train_mean).alias("baseline_rmse")
    return (
        with_prediction(splits.rows, model)
        .groupBy("split")
        .agg(*regression_metrics(), baseline)
    )


def compare_model_errors(
    labelled_df: DataFrame,
    label_col: str,
    current: TreeEnsemble,
    previous: TreeEnsemble,
) -> DataFrame:
    """Return one row with both models' RMSE on the same trips and a ``t_value``, positive if ``current`` is worse.

    ``t_value`` is the paired t statistic of the per-vehicle mean squared errors. A vehicle's trips are correlated, so
    vehicles are weighted equally. It is null for a single vehicle, and infinite for a constant nonzero difference.
    """
    scored_df = with_prediction(
        with_prediction(labelled_df, current, "current"), previous, "previous"
    )
    model_names = "current", "previous"
    squared_errors = [
        F.sum((col(label_col) - col(name)) ** 2).alias(name) for name in model_names
    ]
    vehicle_errors_df = scored_df.groupBy("vehicle_id").agg(
        count("*").alias("n_rows"), *squared_errors
    )
    mse_diff = (col("current") - col("previous")) / col("n_rows")
    mean_diff = avg(mse_diff)
    standard_error = stddev(mse_diff) / sqrt(count("*"))
    zero_variance_t = when(mean_diff != 0, mean_diff * math.inf).otherwise(0.0)
    return vehicle_errors_df.agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        count("*").alias("n_vehicles"),
        *[
            sqrt(F.sum(name) / F.sum("n_rows")).alias(f"{name}_rmse")
            for name in model_names
        ],
        when(standard_error == 0, zero_variance_t)
        .otherwise(mean_diff / standard_error)
        .alias("t_value"),
    )


def compute_error_curve(
    splits: PreparedSplits, model: TreeEnsemble, first: int = 1
) -> DataFrame:
    """Compute train and validation RMSE after each boosting round, starting at round ``first``."""
    stages = range(first, len(model.trees) + 1)
    train_df, valid_df = [
        compute_staged_errors(splits.split(name), model, "label", stages).withColumn(
            "split", lit(name)
        )
        for name in ("train", "valid")
    ]
    round_no = col("n_trees").alias("round_no")
    return (
        train_df.unionByName(valid_df)
        .filter(col("n_rows") > 0)
        .select(round_no, "split", "n_rows", "rmse")
    )


def pivot_error_curve(curve_df: DataFrame) -> DataFrame:
    """Pivot :func:`compute_error_curve` output to one row per round, with ``train_rmse`` and ``valid_rmse``."""
    rmse_cols = [
        F.max(when(col("split") == name, col("rmse"))).alias(f"{name}_rmse")
        for name in ("train", "valid")
    ]
    return curve_df.groupBy("round_no").agg(*rmse_cols)


def log_curve(curve_df: DataFrame) -> None:
    """Log the errors from :func:`compute_error_curve` every ``LOG_EVERY`` boosting rounds."""
    for row in sorted(
        pivot_error_curve(curve_df.filter(col("round_no") % LOG_EVERY == 0)).collect()
    ):
        log.info("Boosting round %d: train RMSE %s, validation RMSE %s", *row)


def permutation_importance(df: DataFrame, model: TreeEnsemble, seed: int) -> DataFrame:
    """Rank features by the increase in RMSE when their values are permuted across all rows."""

    def build_variant(permuted_feature: str | None) -> Column:
        values = [
            col(f"donor.{name}" if name == permuted_feature else name).alias(name)
            for name in model.features
        ]
        return struct(lit(permuted_feature).cast("string").alias("shuffled"), *values)

    def variant_rmse(permuted_feature: str | None) -> Column:
        return rmse(
            when(col("shuffled").eqNullSafe(permuted_feature), col("label")),
            col("prediction"),
        )

    variants = array(*[build_variant(name) for name in (None, *model.features)])
    scored_df = with_prediction(
        with_donor(df, model.features, seed).select("label", inline(variants)), model
    )
    feature_scores = [
        struct(
            (variant_rmse(None) - variant_rmse(name)).alias("gain"),
            lit(name).alias("feature"),
            variant_rmse(name).alias("rmse"),
        )
        for name in model.features
    ]
    summary_df = scored_df.agg(
        count_if(col("shuffled").isNull()).alias("n_rows"),
        variant_rmse(None).alias("base_rmse"),
        sort_array(array(*feature_scores)).alias("findings"),
    )
    return summary_df.select(
        "*", posexplode("findings").alias("index", "finding")
    ).select(
        "finding.feature",
        "n_rows",
        "base_rmse",
        col("finding.rmse").alias("shuffled_rmse"),
        (col("finding.rmse") - col("base_rmse")).alias("importance"),
        (col("index") + 1).alias("place"),
    )
