"""Jobs that build and profile the model's input features."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit, to_date

from tripgauge.columns import BRAKES_10, FEATURES, SCORE, TRIP_KEYS
from tripgauge.operators import statistics
from tripgauge.operators.features import (
    encode_features,
    resolve_features,
    build_feature_vector,
    build_label_dictionary,
    prepare_model_input,
    explode_feature_vector,
    with_codes,
    replace_zeros_with_null,
)
from tripgauge.operators.labels import get_score_band
from tripgauge.operators.trips import with_brake_rates
from tripgauge.plans import fleet
from tripgauge.sources.requests import explode_request_records
from tripgauge.sources.storage import materialize, write_table
from tripgauge.sources.tables import create_small_dataframe
from tripgauge.workspace import SettingsOrPath, Workspace

log = logging.getLogger(__name__)


def process_features(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Build the training table: the trip keys, the ten features and the label, which is null for an unrated trip."""
    return fleet.build_training_table(Workspace(spark, data))


def select_features(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    target: str = SCORE,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Select a validated list of features from the training table, defaulting to all of them.

    If the target is listed as a feature, it is removed from the list with a warning.
    """
    training_table = fleet.build_training_table(Workspace(spark, data))
    selected_features = resolve_features(training_table, target, features)
    return training_table.select(
        *TRIP_KEYS,
        *selected_features,
        target,
        lit(",".join(selected_features)).alias("features_used"),
    )


def stratified_split(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Split the labelled trips 60/20/20 into train, valid and test, deterministically and stratified by label."""
    return fleet.build_splits(Workspace(spark, data)).select(
        *TRIP_KEYS, SCORE, "stratum", "split"
    )


def prepare_splits(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    target: str = SCORE,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Prepare all splits for training, using a shared feature list and treating zeros as missing values.

    Writes each split's feature vectors and labels, the feature list, and the original test labels.
    """
    workspace = Workspace(spark, data)
    splits = prepare_model_input(
        materialize(fleet.build_splits(workspace, *FEATURES)), target, features
    )
    log.info("Features: %s", ", ".join(splits.features))
    feature_list = create_small_dataframe(
        spark, list(enumerate(splits.features)), "feature_no int, feature string"
    )
    workspace.publish(feature_list, "splits/features")
    workspace.publish(splits.test_labels(), "splits/test_labels")
    write_table(splits.vectors(), workspace.output("splits/vectors"), ["split"])
    return splits.rows.select(*TRIP_KEYS, "split", *splits.features, "label")


def encode_label(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Label-encode each trip's aggressiveness band in order of first appearance, and write the label dictionary."""
    workspace = Workspace(spark, data)
    trip_bands = (
        fleet.build_labelled_trips(workspace)
        .dropna(subset=SCORE)
        .withColumn("band", get_score_band(col(SCORE)))
    )
    dictionary = workspace.publish(
        build_label_dictionary(trip_bands, "band", [*TRIP_KEYS, SCORE]),
        "band_dictionary",
    )
    return with_codes(trip_bands, dictionary, "band").select(
        *TRIP_KEYS, "band", "label_code"
    )


def assemble_features(
    spark: SparkSession,
    data: SettingsOrPath = None,
    *,
    features: Sequence[str] = ("max_velocity", "min_iat", "braked", "weekday"),
) -> DataFrame:
    """Assemble and write a vector of numeric, boolean and categorical features per trip; return one row per entry.

    The derived features ``braked`` and ``weekday`` are available in addition to the trip table's columns.
    """
    workspace = Workspace(spark, data)
    derived_columns = {
        "braked": col(BRAKES_10) > 0,
        "weekday": date_format(to_date("min_time"), "EEEE"),
    }
    trips = materialize(
        fleet.build_trips(workspace)
        .withColumns(derived_columns)
        .select(*TRIP_KEYS, *features)
    )
    encoded = replace_zeros_with_null(encode_features(trips, features), features)
    vectors = encoded.select(
        *TRIP_KEYS, build_feature_vector(features).alias("features")
    )
    return explode_feature_vector(
        workspace.publish(vectors, "feature_vectors"), features
    )


def feature_profile(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Profile each feature: count nulls and zeros (treated as missing), and summarise the remaining values."""
    return statistics.profile_features(
        fleet.build_rated_trips(Workspace(spark, data)), FEATURES
    )


def feature_correlations(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Compute pairwise correlations among the features and the label, to detect redundant features and leakage."""
    labelled = fleet.build_training_table(Workspace(spark, data)).dropna(subset=SCORE)
    return statistics.compute_correlations(labelled, [*FEATURES, SCORE])


def request_drift(spark: SparkSession, data: SettingsOrPath = None) -> DataFrame:
    """Measure feature drift between the training table and scoring requests with the population stability index."""
    workspace = Workspace(spark, data)
    request_records = with_brake_rates(
        explode_request_records(fleet.load_validated_requests(workspace))
    )
    return statistics.compute_stability_indexes(
        fleet.build_rated_trips(workspace), request_records, FEATURES
    )
