"""Prepare model input from a training table: feature selection, categorical encoding and missing value handling."""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    isnan,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType

from tripgauge.columns import SCORE, TRIP_KEYS
from tripgauge.functions.values import zero_as_null
from tripgauge.operators.partitioning import broadcast_if_small
from tripgauge.operators.ranking import POSITION, ROW_ID, with_position
from tripgauge.sources.storage import materialize
from tripgauge.sources.tables import require_columns

_NON_FEATURE_COLUMNS = (*TRIP_KEYS, "stratum", "split", ROW_ID)


def resolve_features(
    table: DataFrame, target: str, features: Sequence[str] | None = None
) -> list[str]:
    """Validate a feature list against a table and return it without the target.

    Defaults to all columns except the target, ID and split columns. Raises ``SchemaError`` for unknown columns and
    warns if the target is listed as a feature.
    """
    require_columns(table, [target, *(features or ())], "The training table")
    if features is None:
        return [
            name
            for name in table.columns
            if name not in (target, *_NON_FEATURE_COLUMNS)
        ]
    if reserved_columns := [name for name in features if name in _NON_FEATURE_COLUMNS]:
        raise ValueError(
            f"Ids and split columns can't be features: {', '.join(reserved_columns)}"
        )
    if target in features:
        warnings.warn(
            f"The target {target!r} was listed as a feature and is left out",
            stacklevel=2,
        )
    return [name for name in dict.fromkeys(features) if name != target]


def replace_zeros_with_null(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace zeros in the feature columns with null, since a sensor with no data reports 0."""
    return df.withColumns({name: zero_as_null(col(name)) for name in features})


def build_label_dictionary(
    df: DataFrame, label: str, order_by: Sequence[str]
) -> DataFrame:
    """Map each categorical label value to a zero-based ``label_code``, by first appearance in ``order_by`` order."""
    first_seen = (
        df.filter(col(label).isNotNull())
        .groupBy(label)
        .agg(F.min(struct(*order_by)).alias("first_row"))
    )
    code = (col(POSITION) - 1).cast("int")
    return with_position(materialize(first_seen), ["first_row", label]).select(
        label, code.alias("label_code")
    )


def with_codes(df: DataFrame, dictionary: DataFrame, column: str) -> DataFrame:
    """Left join an encoding dictionary on ``column`` to add each row's code."""
    return df.join(broadcast_if_small(dictionary), column, "left")


def _is_categorical(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def encode_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Encode all features as doubles: booleans as 0 or 1, categories as their one-based alphabetical index."""
    encoded = df
    for name in features:
        if _is_categorical(df, name):
            dictionary = with_position(
                materialize(df.select(name).dropna().distinct()), [name]
            )
            encoded = (
                with_codes(encoded, dictionary, name)
                .drop(name)
                .withColumnRenamed(POSITION, name)
            )
    return encoded.withColumns(
        {name: col(name).cast("double") for name in features}
    ).select(*df.columns)


def build_feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric features into an MLlib vector, with NaN for missing values."""
    return array_to_vector(array(*[coalesce(name, lit(math.nan)) for name in features]))


def explode_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each trip's ``features`` vector into one row per feature."""
    entries = df.select(
        *TRIP_KEYS,
        posexplode(vector_to_array(col("features"))).alias("feature_no", "entry"),
    )
    return entries.select(
        *TRIP_KEYS,
        "feature_no",
        get(lit(list(features)), "feature_no").alias("feature"),
        when(~isnan("entry"), col("entry")).alias("feature_value"),
    )


@dataclass(frozen=True)
class PreparedSplits:
    """Model input for all splits.

    Attributes:
        rows: The split table with numeric features, null where missing, and the target as a double in ``label``.
        features: The feature names, in the order shared by all splits.
        target: The name of the original, unencoded target column.
        dictionary: The label encoding of a categorical target, shared by all splits; ``None`` for a numeric target.
    """

    rows: DataFrame
    features: list[str]
    target: str
    dictionary: DataFrame | None

    def split(self, *names: str) -> DataFrame:
        """Return the rows of the named splits."""
        return self.rows.filter(col("split").isin(*names))

    def fingerprint(self, name: str) -> str:
        """Return a split's row count and checksum for change detection.

        Features are cast to single precision to mask floating-point noise in means.
        """
        row_hash = xxhash64(
            *TRIP_KEYS,
            "label",
            *[zeroifnull(feature).cast("float") for feature in self.features],
        )
        return "{}:{}".format(
            *self.split(name)
            .agg(count("*"), F.sum(row_hash.cast("decimal(20,0)")))
            .first()
        )

    def vectors(self) -> DataFrame:
        """Return each row as an MLlib feature vector with its label."""
        return self.rows.select(
            *TRIP_KEYS,
            "split",
            build_feature_vector(self.features).alias("features"),
            "label",
        )

    def test_labels(self) -> DataFrame:
        """Return the original, unencoded target values of the test split."""
        return self.split("test").select(*TRIP_KEYS, self.target)


def prepare_model_input(
    table: DataFrame, target: str = SCORE, features: Sequence[str] | None = None
) -> PreparedSplits:
    """Prepare a table with a ``split`` column for model fitting. Empty splits are allowed."""
    feature_names = resolve_features(table, target, features)
    df = replace_zeros_with_null(encode_features(table, feature_names), feature_names)
    if not _is_categorical(table, target):
        return PreparedSplits(
            df.withColumn("label", col(target).cast("double")),
            feature_names,
            target,
            None,
        )
    dictionary = build_label_dictionary(table, target, TRIP_KEYS)
    encoded = with_codes(df, dictionary, target).withColumn(
        "label", col("label_code").cast("double")
    )
    return PreparedSplits(encoded.drop("label_code"), feature_names, target, dictionary)
