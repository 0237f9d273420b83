"""Classification with MLlib's random forest.

MLlib's trees don't support missing values, so each feature is included twice: once imputed with a very low sentinel
and once with a very high one. By choosing between the two copies, a node learns a direction for missing values (Twala,
Jones and Hand, "Good methods for coping with missing data in decision trees", 2008).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from tripgauge.columns import TRIP_KEYS
from tripgauge.models.registry import ModelError
from tripgauge.operators.ranking import POSITION, ROW_ID, with_position, with_row_ids
from tripgauge.sources.storage import materialize

_MISSING_SENTINEL = 1e30
_ROWS_PER_PARTITION = 50_000


def build_feature_stages(features: Sequence[str]) -> list:
    """Build pipeline stages that assemble both imputed copies of each feature into the ``inputs`` vector."""
    imputed_exprs = {
        f"{name}_{suffix}": f"coalesce(nullif(`{name}`, 0), {sentinel}D)"
        for name in features
        for suffix, sentinel in (
            ("low", -_MISSING_SENTINEL),
            ("high", _MISSING_SENTINEL),
        )
    }
    select_list = ", ".join(
        f"{expr} AS `{name}`" for name, expr in imputed_exprs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(imputed_exprs), outputCol="inputs"),
    ]


def _repartition_deterministically(
    train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Materialize the rows in balanced partitions whose contents and order depend only on the data.

    MLlib samples by partition and row position, so this is required for a seeded fit to be reproducible.
    """
    df = with_row_ids(train_df)
    if not (n_rows := df.count()):
        raise ModelError("There are no rows to train on")
    ranked_df = with_position(df, [*TRIP_KEYS, "label", *features, ROW_ID])
    partitioned_df = ranked_df.repartition(
        math.ceil(n_rows / _ROWS_PER_PARTITION) + 1, POSITION
    ).sortWithinPartitions(POSITION)
    return materialize(partitioned_df.select("label", *features))


def fit_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    classes: Sequence[str],
    seed: int,
    output_col: str,
) -> PipelineModel:
    """Fit a random forest to ``label``, an index into ``classes``. The model writes class names to ``output_col``."""
    forest = RandomForestClassifier(
        featuresCol="inputs",
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol=output_col, labels=list(classes)
    )
    return Pipeline(stages=[*build_feature_stages(features), forest, decoder]).fit(
        _repartition_deterministically(train_df, features)
    )
