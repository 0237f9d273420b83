"""Tests for feature selection, label encoding and dataset splitting."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, rand, when

from tests.support import (
    as_if_large,
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_sorted_rows,
)
from tripgauge import Settings
from tripgauge.columns import FEATURES, SCORE
from tripgauge.operators.features import (
    encode_features,
    resolve_features,
    prepare_model_input,
)
from tripgauge.operators.ranking import ROW_ID
from tripgauge.operators.splits import with_donor, with_split, with_vehicle_fold
from tripgauge.plans import features_sql
from tripgauge.plans.features import prepare_splits, stratified_split
from tripgauge.plans.steps import holdout_labels
from tripgauge.sources.tables import SchemaError, create_small_dataframe


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (1, "a", "train", 0.0, True, "rain", "mid"),
        (1, "b", "test", None, False, "fog", "low"),
        (2, "a", "test", -5.0, None, None, "mid"),
        (3, "a", "train", 7.0, True, "sun", "high"),
    ]
    schema = "vehicle_id long, trip_id string, split string, iat double, braked boolean, sky string, band string"
    return create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return labelled trips in which a third of the rows are duplicates of a single row."""
    trip_number = when(col("id") < 1000, col("id")).otherwise(0)
    return spark.range(1500).select(
        (trip_number % 23).alias("vehicle_id"),
        trip_number.cast("string").alias("trip_id"),
        (trip_number % 199).alias(SCORE),
    )


def test_features_default_to_all_remaining_columns(table):
    assert resolve_features(table, "band") == ["iat", "braked", "sky"]


@pytest.mark.parametrize(
    ("target", "features"), [("Band", None), ("band", ["iat", "IAT"])]
)
def test_unknown_columns_raise_schema_error(table, target, features):
    with pytest.raises(SchemaError):
        resolve_features(table, target, features)


def test_id_columns_are_rejected_as_features(table):
    with pytest.raises(ValueError, match="vehicle_id"):
        resolve_features(table, "band", ["vehicle_id"])


def test_target_is_dropped_from_features_with_warning(table):
    with pytest.warns(UserWarning, match="band"):
        assert resolve_features(table, "band", ["sky", "band", "iat"]) == ["sky", "iat"]


def test_boolean_and_categorical_features_are_encoded_as_numbers(table):
    encoded_df = encode_features(table, ["braked", "sky"]).select(
        "vehicle_id", "trip_id", "braked", "sky"
    )
    assert [row[2:] for row in collect_sorted_rows(encoded_df)] == [
        (1, 2),
        (0, 1),
        (None, None),
        (1, 3),
    ]


def test_splits_share_label_encoding_and_may_be_empty(table):
    splits = prepare_model_input(table, "band", ["iat"])
    rows = collect_sorted_rows(
        splits.rows.select("vehicle_id", "trip_id", "iat", "label")
    )
    assert [row[2:] for row in rows] == [(None, 0), (None, 1), (-5, 0), (7, 2)]
    assert collect_sorted_rows(splits.test_labels()) == [
        (1, "b", "low"),
        (2, "a", "mid"),
    ]
    assert splits.split("valid").count() == 0


def assert_exact_split_sizes(rows):
    sizes = Counter((row["stratum"], row["split"]) for row in rows)
    for stratum, size in Counter(row["stratum"] for row in rows).items():
        train_end = 6 * size // 10
        valid_end = 8 * size // 10
        assert [sizes[stratum, name] for name in ("train", "valid", "test")] == [
            train_end,
            valid_end - train_end,
            size - valid_end,
        ]


def test_split_depends_only_on_data_and_seed(labelled):
    split_df = with_split(labelled, 3451).drop(ROW_ID)
    assert_exact_split_sizes(collect_dicts(split_df))
    with as_if_large():
        assert_same_rows(
            with_split(labelled.orderBy(rand(1)).repartition(3), 3451).drop(ROW_ID),
            split_df,
        )
    assert collect_sorted_rows(
        with_split(labelled, 1).drop(ROW_ID)
    ) != collect_sorted_rows(split_df)


def test_stratified_split_is_uncorrelated_with_ids_and_scores(spark, sample_fleet):
    split_df = stratified_split(spark, sample_fleet)
    expected_sql = f"SELECT vehicle_id, trip_id, {SCORE}, stratum FROM ({features_sql.STRATIFIED_ROWS})"
    assert_matches_sql(split_df.drop("split"), expected_sql, sample_fleet)
    rows = collect_dicts(split_df)
    assert_exact_split_sizes(rows)
    for column in ("vehicle_id", "trip_id", SCORE):
        in_train = [
            row["split"] == "train"
            for row in sorted(rows, key=lambda row: (row[column], row["trip_id"]))
        ]
        assert abs(np.corrcoef(in_train, range(len(rows)))[0, 1]) < 0.1


def test_prepared_splits_match_stratified_split_with_zeros_as_null(
    spark, odd_fleet, tmp_path
):
    prepared_df = prepare_splits(spark, Settings(odd_fleet, output_dir=str(tmp_path)))
    feature_exprs = ", ".join(f"nullif({name}, 0) AS {name}" for name in FEATURES)
    expected_sql = f"SELECT vehicle_id, trip_id, {feature_exprs}, {SCORE}::DOUBLE AS label FROM ({features_sql.STRATIFIED_ROWS})"
    assert_matches_sql(prepared_df.drop("split"), expected_sql, odd_fleet)
    labels_df = prepared_df.select("vehicle_id", "trip_id", "label", "split")
    assert_same_rows(labels_df, stratified_split(spark, odd_fleet).drop("stratum"))
    assert_same_rows(
        holdout_labels(spark, odd_fleet),
        labels_df.filter("split = 'test'").drop("split"),
    )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "splits" / name))

    assert collect_sorted_rows(read_output("features")) == list(enumerate(FEATURES))
    assert_same_rows(
        read_output("test_labels"), labels_df.filter("split = 'test'").drop("split")
    )
    vectors = [
        (
            row.vehicle_id,
            row.trip_id,
            row.split,
            *[None if math.isnan(x) else x for x in row.features],
            row.label,
        )
        for row in read_output("vectors").collect()
    ]
    assert Counter(vectors) == Counter(collect_sorted_rows(prepared_df))


def test_folds_are_grouped_by_vehicle_and_balanced(labelled):
    folds = collect_sorted_rows(
        with_vehicle_fold(labelled, 5, 3451).select("vehicle_id", "fold").distinct()
    )
    assert len(folds) == 23
    assert Counter(fold for _, fold in folds) == {0: 5, 1: 5, 2: 5, 3: 4, 4: 4}


def test_donor_values_are_a_random_permutation(labelled):
    with as_if_large():
        original, permuted = zip(
            *collect_sorted_rows(
                with_donor(labelled, [SCORE], 3451).select(SCORE, col("donor")[SCORE])
            )
        )
    assert sorted(original) == sorted(permuted)
    assert abs(np.corrcoef(original, permuted)[0, 1]) < 0.1
