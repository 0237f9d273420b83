"""Model scoring on DataFrames.

Scoring needs no shuffle: the model is serialized with each task and applied to Arrow batches. As a Spark expression,
a thousand trees would be far too large to compile.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    get,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tripgauge.columns import BRAKE_COUNTS, TRIP_KEYS
from tripgauge.functions.times import hours_between, utc_literal
from tripgauge.functions.values import zero_as_null
from tripgauge.models.ensemble import TreeEnsemble, FeatureBatch
from tripgauge.sources.tables import require_columns, create_small_dataframe


def _build_feature_struct(df: DataFrame, model: TreeEnsemble) -> Column:
    require_columns(df, model.features, "The table to score")
    return struct(
        *[
            col(name).cast("double").alias(name)
            for name in dict.fromkeys(model.features)
        ]
    )


def predict(model: TreeEnsemble, feature_struct: Column) -> Column:
    """Return the model's prediction for a struct column of its features."""

    @arrow_udf("double")
    def predict_trips(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(FeatureBatch.of(features)))

    return predict_trips(feature_struct)


def with_prediction(
    df: DataFrame, model: TreeEnsemble, output_col: str = "prediction"
) -> DataFrame:
    """Add a non-null prediction column. Features are resolved by name; 0 and null are treated as missing."""
    feature_struct = _build_feature_struct(df, model)
    return df.withColumn(
        output_col,
        predict(model, feature_struct) if model.trees else lit(model.base_score),
    )


def with_model_version(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add a ``model_version`` column identifying the model used for scoring."""
    return df.withColumn("model_version", lit(model.version).cast("bigint"))


def with_record_predictions(
    validated_df: DataFrame,
    model: TreeEnsemble,
    model_schedule: Mapping[datetime, TreeEnsemble] | None = None,
) -> DataFrame:
    """Add a ``prediction`` field to every record of the validated requests, keeping one row per request.

    Each model in ``model_schedule`` takes effect for requests received at or after its UTC cutover time.
    ``model_version`` identifies the model that scored each request.
    """
    cutover_times = sorted(model_schedule or {})
    models = [model, *(model_schedule[time] for time in cutover_times)]
    features = list(
        dict.fromkeys(name for ensemble in models for name in ensemble.features)
    )
    require_columns(
        validated_df.select(inline("records")), features, "A request's record"
    )

    def build_features(record: Column) -> Column:
        hours = hours_between(record["min_time"], record["max_time"])
        rates = {name: try_divide(record[name], hours) for name in BRAKE_COUNTS}
        return struct(*[rates.get(name, record[name]).alias(name) for name in features])

    @arrow_udf("array<double>")
    def predict_records(
        requests: pa.Array, request_model_indices: pa.Array
    ) -> pa.Array:
        sizes = requests.value_lengths().fill_null(0).to_numpy()
        records = requests.flatten()
        model_indices = np.repeat(request_model_indices.to_numpy(), sizes)
        predictions = np.empty(len(records))
        for index in np.unique(model_indices):
            predictions[model_indices == index] = models[index].predict(
                FeatureBatch.of(records.filter(model_indices == index))
            )
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), predictions
        )

    model_index = sum(
        (
            when(col("received_at") >= utc_literal(time), 1).otherwise(0)
            for time in cutover_times
        ),
        lit(0),
    )
    version = get(
        array(*[lit(ensemble.version).cast("bigint") for ensemble in models]),
        model_index,
    )
    scored_records = zip_with(
        "records",
        "predictions",
        lambda record, value: record.withField("prediction", value),
    )
    return (
        validated_df.withColumn(
            "predictions",
            predict_records(transform("records", build_features), model_index),
        )
        .withColumns({"records": scored_records, "model_version": version})
        .drop("predictions")
    )


def explain(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return one row per trip and model feature, with contributions that sum to the prediction minus ``bias``."""

    @arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        offsets = pa.array(
            np.arange(len(features) + 1) * len(model.features), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, model.contributions(FeatureBatch.of(features)).ravel()
        )

    contribution_structs = [
        struct(
            lit(name).alias("feature"),
            zero_as_null(col(name)).alias("feature_value"),
            get("contributions", index).alias("contribution"),
        )
        for index, name in enumerate(model.features)
    ]
    contributions_df = df.withColumn(
        "contributions", compute_contributions(_build_feature_struct(df, model))
    )
    return contributions_df.select(
        *TRIP_KEYS, inline(array(*contribution_structs)), lit(model.bias).alias("bias")
    )


def compute_staged_errors(
    df: DataFrame, model: TreeEnsemble, label_col: str, stages: Sequence[int]
) -> DataFrame:
    """Compute the row count, mean prediction and RMSE of the model truncated to each tree count in ``stages``.

    All stages are evaluated in one pass, and each task pre-aggregates to one row per stage before the shuffle.
    """
    index_by_stage = {n_trees: index for index, n_trees in enumerate(stages)}

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(stages), 3))
        for batch in batches:
            labels = batch["label"].to_numpy()
            for n_trees, predictions in enumerate(
                model.staged(FeatureBatch.of(batch["inputs"]))
            ):
                if n_trees in index_by_stage:
                    sums[index_by_stage[n_trees]] += (
                        len(labels),
                        predictions.sum(),
                        np.square(labels - predictions).sum(),
                    )
        yield pa.record_batch(
            [pa.array(stages, pa.int32()), *sums.T],
            ["n_trees", "n", "total", "squared_error"],
        )

    labelled_df = df.select(
        _build_feature_struct(df, model).alias("inputs"),
        col(label_col).cast("double").alias("label"),
    )
    partial_sums_df = labelled_df.dropna(subset="label").mapInArrow(
        sum_errors, "n_trees int, n double, total double, squared_error double"
    )
    stages_df = create_small_dataframe(
        df.sparkSession, [(n_trees,) for n_trees in stages], "n_trees int"
    )
    return (
        partial_sums_df.unionByName(stages_df, allowMissingColumns=True)
        .groupBy("n_trees")
        .agg(
            zeroifnull(F.sum("n")).cast("bigint").alias("n_rows"),
            try_divide(F.sum("total"), F.sum("n")).alias("mean_prediction"),
            sqrt(try_divide(F.sum("squared_error"), F.sum("n"))).alias("rmse"),
        )
    )


def compute_partial_dependence(
    df: DataFrame, model: TreeEnsemble, grids: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Compute the mean prediction with one feature at a time set to each of its grid values; ``None`` means missing.

    Input rows are not duplicated: each task pre-aggregates to one row per grid value before the shuffle.
    """
    points = [
        (name, index, value)
        for name, grid in grids.items()
        for index, value in enumerate(grid)
    ]
    grid_arrays = {name: np.array(grid, np.float64) for name, grid in grids.items()}

    def sum_predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows, totals = 0, np.zeros(len(points))
        for batch in batches:
            n_rows += len(batch)
            totals += np.concatenate(
                list(
                    model.total_responses(
                        FeatureBatch.of(batch["inputs"]), grid_arrays
                    ).values()
                )
            )
        yield pa.record_batch(
            {
                "point": np.arange(len(points)),
                "n": np.full(len(points), n_rows),
                "total": totals,
            }
        )

    features_df = df.select(_build_feature_struct(df, model).alias("inputs"))
    partial_sums_df = features_df.mapInArrow(
        sum_predictions, "point bigint, n bigint, total double"
    )
    schema = "point bigint, feature string, grid_no int, grid_value double"
    points_df = create_small_dataframe(
        df.sparkSession, [(index, *point) for index, point in enumerate(points)], schema
    )
    by_point = points_df.join(partial_sums_df, "point", "left").groupBy(
        "feature", "grid_no", "grid_value"
    )
    mean = try_divide(F.sum("total"), F.sum("n"))
    return by_point.agg(
        zeroifnull(F.sum("n")).alias("n_rows"), mean.alias("mean_prediction")
    )
